"""Tests for number formatting, timestamp parsing, event IDs, magnitude classes and country statistics."""

import random
from datetime import datetime

from pyspark.sql.functions import col

from tests.samples import make_event, make_df, md5, rows
from tremorlake import schemas
from tremorlake.functions import events, numbers, times
from tremorlake.operators.country_stats import compute_country_stats, round_hundredths
from tremorlake.schemas import DOUBLE, TEXT, TIME, build_schema


def evaluate(spark, expression, values, data_type):
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


def test_number_formatting_matches_python_repr(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        7.0,
        0.001,
        0.0005,
        0.0001,
        5e-05,
        -2.5e-05,
        1e-10,
        1e7,
        1e14,
        1e15,
        1e16,
        1e20,
        2e23,
        1e100,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 15) for _ in range(2000)]
    values += [step / 10_000 for step in range(-20, 20)]
    assert evaluate(spark, numbers.shortest_text("value"), [*values, None], DOUBLE) == [
        *map(repr, values),
        None,
    ]


def test_non_finite_numbers_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, numbers.finite_or_null("value"), values, DOUBLE) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parses_timestamps_with_or_without_zero_padding(spark):
    expected = {
        "01-02-2020 03:04": datetime(2020, 2, 1, 3, 4),
        "1-2-2020 3:4": datetime(2020, 2, 1, 3, 4),
        "29-02-2020 23:59": datetime(2020, 2, 29, 23, 59),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
        "10-10-1582 00:00": datetime(1582, 10, 10),
    }
    assert evaluate(spark, times.parse_event_time("value"), expected, TEXT) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        *(
            "31-02-2020 03:04",
            "29-02-2021 03:04",
            "01-13-2020 03:04",
            "00-01-2020 03:04",
            "01-01-0000 00:00",
        ),
        *(
            "01-02-2020 24:00",
            "01-02-2020 03:60",
            "01-02-2020 03:04:05",
            "2020-02-01 03:04",
            "01-02-20 03:04",
        ),
        *(
            " 01-02-2020 03:04",
            "01-02-2020 03:04 ",
            "01-02-2020 03:04\n",
            "٠١-٠٢-٢٠٢٠ ٠٣:٠٤",
            "",
            None,
        ),
    ]
    assert evaluate(spark, times.parse_event_time("value"), invalid_values, TEXT) == [
        None
    ] * len(invalid_values)


def test_epoch_micros_and_time_buckets_handle_dst_and_pre_epoch_times(spark):
    timestamps = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    before_dst, after_dst, pre_epoch = evaluate(
        spark, times.epoch_micros("value"), timestamps, TIME
    )
    assert (after_dst - before_dst, pre_epoch) == (times.DAY, -1)
    assert evaluate(
        spark, times.time_bucket("value", times.DAY), [-1, 0, times.DAY], schemas.LONG
    ) == [-1, 0, 1]


def test_event_id_hashes_natural_key_even_in_dst_gap(spark):
    event = make_event(
        "any",
        magnitude=7.0,
        date_time=datetime(2024, 3, 10, 2, 30),
        latitude=0.0005,
        longitude=-5e-05,
    )
    ids_df = make_df(spark, [event], schemas.SILVER).select(events.event_id())
    assert rows(ids_df) == [(md5("7.0|2024-03-10 02:30|0.0005|-5e-05"),)]


def test_magnitude_class_lower_bounds_are_inclusive(spark):
    actual = evaluate(
        spark,
        events.magnitude_class(col("value")),
        [2.99, 3.0, 4.99, 5.0, 6.99, 7.0],
        DOUBLE,
    )
    assert actual == ["Minor", "light", "light", "Moderate", "Moderate", "Strong"]


def test_round_hundredths_scales_before_rounding_half_to_even(spark):
    assert evaluate(
        spark, round_hundredths(col("value")), [6.125, 4.015, 8.345], DOUBLE
    ) == [6.12, 4.01, 8.35]


def test_country_stats_group_by_exact_name_and_exclude_null_countries(spark):
    records = [
        make_event("a", country="Japan", magnitude=4.01),
        make_event("b", country="Japan", magnitude=4.02),
        make_event("c", country="japan ", tsunami=2),
        make_event("d", country=None, tsunami=1),
    ]
    stats_df = compute_country_stats(make_df(spark, records, schemas.SILVER))
    assert rows(stats_df) == [
        ("Japan", 2, 4.01, 4.02, 4.01, 0),
        ("japan ", 1, 5.0, 5.0, 5.0, 2),
    ]
