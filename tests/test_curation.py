"""Tests for repairs, magnitude conversion and catalog curation, using synthetic events with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from tests import samples
from tests.samples import make_event, make_df, md5, report, rows
from tremorlake import schemas
from tremorlake.analytics.repairs import suggest_repairs
from tremorlake.models.magnitudes import convert_magnitudes
from tremorlake.plans.curation import curate
from tremorlake.queries import steps
from tremorlake.sources.datasets import Dataset

ORIGIN_TIME = datetime(2020, 2, 1, 3, 4)


def test_repaired_event_id_is_derived_from_corrected_values(spark):
    events = [
        make_event("a", magnitude=33.6, latitude=19.0, longitude=268.4758),
        make_event("b", latitude=125.3531, longitude=337.9827),
        make_event("c", latitude=-70.9, longitude=-33.1, location="town 2, Chile"),
        make_event("d", latitude=260.9, longitude=19.4),
        make_event("right", latitude=-33.1, longitude=-70.9, location="Town 2, Chile"),
        make_event("at sea", latitude=-70.9, longitude=-33.1, location="Weddell Sea"),
        make_event("placeholders", magnitude=999.0, latitude=200.0, longitude=-9999.0),
    ]
    expected = [
        ("a", "slipped_decimal,longitude_past_180", 3.36, 19.0, -91.5242),
        ("b", "swapped_coordinates,longitude_past_180", 5.0, -22.0173, 125.3531),
        ("c", "swapped_coordinates", 5.0, -33.1, -70.9),
        ("d", "swapped_coordinates,longitude_past_180", 5.0, 19.4, -99.1),
    ]
    repairs_df = suggest_repairs(
        make_df(spark, events, schemas.SILVER), samples.places(spark)
    )
    assert rows(repairs_df) == [
        (*row, md5("{}|2020-02-01 03:04|{}|{}".format(*row[2:]))) for row in expected
    ]


def test_every_event_gets_uniform_magnitude_or_failure_reason(spark):
    def make_solutions(day: int, **magnitudes_by_scale: float) -> list[dict]:
        return [
            make_event(
                f"{day}{scale}",
                date_time=ORIGIN_TIME + timedelta(days=day),
                net=scale,
                mag_type=scale,
                magnitude=magnitude,
            )
            for scale, magnitude in magnitudes_by_scale.items()
        ]

    events = [
        row
        for day in range(10)
        for row in make_solutions(day, mb=3 + day / 10, mww=3.5 + day / 5)
    ]
    events += [
        *make_solutions(20, ml=4.0, mww=4.5),
        *make_solutions(21, md=2.0, ml=2.25),
        *make_solutions(22, mb=5.0),
        *make_solutions(23, ms=6.0),
    ]
    events += [
        *make_solutions(24, mww=55.0),
        make_event("25", date_time=datetime(2021, 1, 1)),
    ]
    converted_df = convert_magnitudes(make_df(spark, events, schemas.SILVER))
    assert converted_df.count() == len(events)
    assert rows(
        converted_df.where("id RLIKE '^2[0-9]'"), "id", "uniform_magnitude", "method"
    ) == [
        ("20ml", 4.5, "mean_offset"),
        ("20mww", 4.5, "as_reported"),
        ("21md", 2.75, "indirect_mean_offset"),
        ("21ml", 2.75, "mean_offset"),
        ("22mb", pytest.approx(7.5), "fitted_line"),
        ("23ms", None, "no_pairs"),
        ("24mww", None, "implausible"),
        ("25", None, "no_scale"),
    ]


def test_curate_writes_preferred_events_and_quarantines_implausible_events(
    spark, tmp_path
):
    events = [
        make_event("main", magnitude=70.0, net="xa", nst=90),
        make_event(
            "twin", magnitude=6.9, net="xb", nst=10, latitude=140.0, longitude=36.01
        ),
        make_event("after", magnitude=4.0, date_time=ORIGIN_TIME + timedelta(hours=5)),
        make_event("lost", longitude=-9999.0),
    ]
    paths = str(tmp_path / "curated"), str(tmp_path / "quarantine")
    result = curate(
        make_df(spark, events, schemas.SILVER), samples.places(spark), *paths
    )
    assert rows(result.fates) == [
        ("after", "aftershock", "main", "main", 2),
        ("lost", "implausible", None, None, None),
        ("main", "independent", None, "main", 2),
        ("twin", "duplicate", "main", None, None),
    ]
    curated_df, quarantine_df = map(spark.read.parquet, paths)
    assert rows(curated_df, "id", "magnitude", "fate") == [
        ("after", 4.0, "aftershock"),
        ("main", 7.0, "independent"),
    ]
    assert rows(quarantine_df, "id") == [("lost",)]


def test_batch_metrics_are_computed_on_cleaned_batch(spark, tmp_path):
    data = Dataset(spark, str(tmp_path))
    reports = [
        report(1),
        report(2),
        report(3, magnitude=0.0),
        report(4, latitude=-77.0, longitude=166.0, country=None),
    ]
    make_df(spark, reports, schemas.REPORTS).write.parquet(data.reports_path)
    samples.places(spark).write.parquet(data.path("places"))
    samples.countries(spark).write.parquet(data.path("countries"))
    assert rows(steps.batch_metrics(spark, data.folder)) == [(2, 20, 1)]
