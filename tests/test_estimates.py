"""Tests for sketches, sampling and fuzzy matching, checked against exact computations."""

import math
from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.samples import make_event, make_df, report, rows
from tremorlake import schemas
from tremorlake.analytics import feed, maps, repairs, seismicity
from tremorlake.functions.times import time_literal
from tremorlake.operators.country_stats import with_magnitude_class
from tremorlake.plans import distinct_events
from tremorlake.sources.datasets import Dataset


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


def test_estimates_distinct_events_incrementally(data, names):
    is_old = col("ingest_timestamp") < time_literal(datetime(2025, 3, 9))
    distinct_events.store_sketches(data.reports.where(is_old), names.stats)
    sketches_df = distinct_events.store_sketches(
        data.reports.where(~is_old), names.stats
    )

    key_columns = list(schemas.NATURAL_KEY)
    valid_reports = (
        pd.read_parquet(data.reports_path)
        .replace([np.inf, -np.inf], np.nan)
        .dropna(subset=key_columns)
    )
    expected = []
    for load_time, delivery in valid_reports.groupby("ingest_timestamp"):
        cumulative = valid_reports[valid_reports.ingest_timestamp <= load_time]
        distinct_counts = (
            pytest.approx(len(subset.drop_duplicates(key_columns)), rel=0.05)
            for subset in (delivery, cumulative)
        )
        expected.append((load_time, len(delivery), *distinct_counts))
    assert rows(distinct_events.estimate_distinct_events(sketches_df)) == expected


def test_approx_quantiles_are_within_rank_error_bound(data):
    events_by_country = dict(
        list(pd.read_parquet(data.path("quake_catalog")).groupby("country"))
    )
    results = rows(seismicity.compute_approx_quantiles(data.catalog.repartition(5)))
    assert {country for country, *_ in results} == set(events_by_country)
    for country, measure, count, *estimates in results:
        values = np.sort(events_by_country[country][measure].dropna())
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_stratified_sample_matches_per_class_fractions(data):
    class_counts = dict(
        rows(with_magnitude_class(data.catalog).groupBy("mag_class").count())
    )
    sample_counts = rows(
        maps.stratified_sample(data.catalog).groupBy("mag_class", "weight").count()
    )
    assert {
        mag_class: 1 / weight for mag_class, weight, _ in sample_counts
    } == maps.SAMPLE_FRACTIONS
    for mag_class, weight, count in sample_counts:
        assert abs(count - class_counts[mag_class] / weight) <= 5 * math.sqrt(
            class_counts[mag_class] / weight * (1 - 1 / weight)
        )


def test_sample_membership_is_independent_of_other_events(data):
    is_northern = col("latitude") > 0
    subset_sample_df = maps.stratified_sample(
        data.catalog.where(is_northern).repartition(3)
    )
    assert rows(subset_sample_df) == rows(
        maps.stratified_sample(data.catalog).where(is_northern)
    )


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_spellings_match_closest_name_within_edit_distance_two(spark):
    def normalize(text: str) -> str:
        return " ".join(filter(None, text.lower().split(" ")))

    lookup = {
        "IQ": "Iraq",
        "IR": "Iran",
        "NZ": " New  Zealand",
        "PE": "Perú",
        "XX": "Ö",
        "YY": "İzmir",
    }
    spellings = [
        "Iran",
        "Ira",
        "IRAN ",
        "Iran\t",
        "new zeland",
        "NEW   ZEALAND",
        "Peru",
        "PERÚ",
        "🌋Perú🌋",
        "",
        "izmir",
    ]
    spellings += ["Irxxx", "Atlantis"]
    expected = []
    for spelling in sorted(spellings):
        distance, cc = min(
            (edits(normalize(spelling), normalize(name)), cc)
            for cc, name in lookup.items()
        )
        expected.append(
            (
                spelling,
                2,
                *((cc, lookup[cc], distance) if distance <= 2 else [None] * 3),
            )
        )

    reports = [
        report(report_id, country=text)
        for report_id, text in enumerate([*spellings, *spellings, None])
    ]
    countries_df = make_df(
        spark,
        [{"cc": cc, "country_name": name} for cc, name in lookup.items()],
        schemas.COUNTRIES,
    )
    assert (
        rows(
            feed.match_country_spellings(
                make_df(spark, reports, schemas.REPORTS), countries_df
            )
        )
        == expected
    )


def test_country_stats_are_grouped_by_canonical_name(spark):
    events = [
        make_event("a", country="Japan", magnitude=4.0),
        make_event("b", country=" JAPAN", magnitude=4.0, tsunami=1),
        make_event("c", country="Japn", magnitude=7.0),
        make_event("d", country="Atlantis"),
        make_event("e", country=None),
    ]
    stats_df = repairs.aggregate_by_canonical_name(
        make_df(spark, events, schemas.SILVER), samples.countries(spark)
    )
    assert rows(stats_df) == [
        ("Atlantis", 1, 5.0, 5.0, 5.0, 0),
        ("Japan", 3, 5.0, 7.0, 4.0, 1),
    ]
