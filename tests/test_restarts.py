"""Tests for the cost of restarting a pipeline run."""

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from tests.samples import overwrite_bronze, make_df, report, rows
from tremorlake import schemas
from tremorlake.operators.cleaning import get_accepted_reports, get_latest_per_event
from tremorlake.plans import full_run, layers
from tremorlake.sources import tables


def test_restart_rewrites_only_its_delivery_even_above_broadcast_threshold(
    spark, tmp_path, geocoder, names, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    first_path = overwrite_bronze(
        spark,
        tmp_path / "first",
        [report(mag, 1, magnitude=float(mag)) for mag in (1, 2, 3)],
    )
    latest_path = overwrite_bronze(
        spark,
        tmp_path / "newest",
        [report(mag, 2, magnitude=float(mag)) for mag in (3, 4)],
    )
    for bronze_path in (first_path, latest_path, latest_path):
        full_run.run_from_bronze(spark, bronze_path, geocoder, names)
    silver, detail, stats = layers.get_all_tables(spark, names)
    for table in (silver, detail):
        assert rows(table.read(), "magnitude") == [(1.0,), (2.0,), (3.0,), (4.0,)]
        assert table.stored_rows().count() == 3 + 2 + 2
    assert rows(stats.read(), "country", "eq_count") == [("Japan", 4)]


def test_large_delivery_is_sorted_in_bounded_partitions_regardless_of_shuffle_setting(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", "1")
    range_df = spark.range(300_000).selectExpr(
        "id AS report_id", "1 + least(id, 249999) / 1e4 AS latitude"
    )
    reports_df = range_df.crossJoin(
        broadcast(make_df(spark, [report(1)], schemas.REPORTS).drop(*range_df.columns))
    )
    by_partition = (
        get_latest_per_event(get_accepted_reports(reports_df))
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    _, partition_sizes, max_report_ids = zip(
        *rows(by_partition.agg(count("*"), F.max("report_id")))
    )
    assert (sum(partition_sizes), max(max_report_ids)) == (250_000, 249_999)
    assert max(partition_sizes) <= 150_000


def test_deduplication_treats_negative_zero_as_zero_despite_different_event_ids(spark):
    reports = [
        report(1, latitude=0.0),
        report(2, latitude=-0.0),
        report(3, longitude=-0.0),
        report(4, longitude=0.0),
    ]
    assert rows(
        get_accepted_reports(make_df(spark, reports, schemas.REPORTS)), "report_id"
    ) == [(1,), (3,)]
