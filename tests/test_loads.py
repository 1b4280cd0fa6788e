"""Tests for the silver and gold loads, using deliveries with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests import samples
from tests.samples import (
    FIRST_DELIVERY,
    HEADER,
    SECOND_DELIVERY,
    overwrite_bronze,
    make_event,
    make_df,
    md5,
    report,
    rows,
    write_csv_files,
)
from tremorlake import schemas
from tremorlake.analytics import changes, feed
from tremorlake.operators.cleaning import MissingColumnsError
from tremorlake.plans import gold, layers, maintenance
from tremorlake.plans.full_run import run_and_report, run_from_bronze, run_from_csv
from tremorlake.plans.silver import BatchMetrics, load_silver
from tremorlake.queries import loads, storage


def test_two_daily_runs_from_csv_to_gold(spark, tmp_path, geocoder, names):
    bronze_path = str(tmp_path / "bronze")
    first_run = run_from_csv(
        spark,
        write_csv_files(tmp_path / "1", day1=FIRST_DELIVERY),
        bronze_path,
        geocoder,
        names,
    )
    assert first_run.detail.schema == schemas.GOLD_DETAIL
    assert rows(
        first_run.detail, "title", "id", "alert", "continent", "country", "mag_class"
    ) == [
        (
            "r01",
            md5("7.0|2022-11-22 02:03|35.5|139.5"),
            "green",
            "Asia",
            "Japan",
            "Strong",
        ),
        (
            "r04",
            md5("5.0|2020-02-01 03:04|36.0|140.0"),
            "yellow",
            "Asia",
            "Japan",
            "Moderate",
        ),
        (
            "r11",
            md5("2.9|2021-01-11 00:00|-33.0|-71.0"),
            "not available",
            "South America",
            "Chile",
            "Minor",
        ),
        (
            "r12",
            md5("3.0|2021-01-12 00:00|-8.6|125.6"),
            "green",
            "Oceania",
            "Timor Leste",
            "light",
        ),
        ("r13", md5("4.9|2021-01-13 00:00|-77.0|166.0"), "green", None, None, "light"),
        (
            "r14",
            md5("6.9|2021-01-14 00:00|19.0|-99.0"),
            "orange",
            "North America",
            "Mexico",
            "Moderate",
        ),
        (
            "r15",
            md5("6.0|2021-01-15 00:00|0.0005|100.0"),
            "green",
            "Asia",
            "Indonesia",
            "Moderate",
        ),
        (
            "r16",
            md5("6.25|2024-03-10 02:30|-6.0|107.0"),
            "green",
            "Asia",
            "Indonesia",
            "Moderate",
        ),
        (
            "r17",
            md5("7.5|2021-01-17 00:00|-17.0|-179.9"),
            "red",
            "Oceania",
            "Tonga",
            "Strong",
        ),
    ]
    assert rows(first_run.stats) == samples.STATS_AFTER_FIRST

    second_run = run_from_csv(
        spark,
        write_csv_files(tmp_path / "2", day2=SECOND_DELIVERY),
        bronze_path,
        geocoder,
        names,
    )
    assert rows(
        second_run.detail.where("magnitude = 2.9"), "title", "net", "country"
    ) == [("s01", None, "Peru")]
    assert rows(second_run.stats) == samples.STATS_AFTER_SECOND

    detail_rows = rows(second_run.detail)
    rerun = run_from_bronze(spark, bronze_path, geocoder, names)
    assert (len(detail_rows), rows(rerun.detail), rows(rerun.stats)) == (
        10,
        detail_rows,
        samples.STATS_AFTER_SECOND,
    )


def test_run_reports_rejected_files_and_loads_valid_files_in_order(
    spark, tmp_path, geocoder, names
):
    source = write_csv_files(
        tmp_path / "in",
        day1=SECOND_DELIVERY.replace("01-06-2023", "31-02-2020").replace("2.9", "1.1"),
        day2=SECOND_DELIVERY.replace("latitude", "lat"),
        day3=HEADER.replace("cdi,", "") + "\n",
        day4=SECOND_DELIVERY.replace("999", "many"),
        day9=SECOND_DELIVERY,
        day10=SECOND_DELIVERY.replace("s01", "later"),
    )
    result = run_from_csv(spark, source, str(tmp_path / "bronze"), geocoder, names)
    assert rows(result.rejected, "file_id", "reason") == [
        (1, "invalid date_time '31-02-2020 12:00'"),
        (2, "missing columns: latitude"),
        (3, "missing columns: cdi"),
        (4, "bad_number in sig in line 3"),
    ]
    assert rows(result.detail, "title") == [("later",), ("s02",)]


def test_rejected_delivery_leaves_silver_unchanged(
    spark, tmp_path, geocoder, names, caplog
):
    valid_reports = [
        report(1, depth=float("nan")),
        report(2, latitude=-77.0, longitude=166.0, continent=None),
    ]
    result = load_silver(
        spark,
        overwrite_bronze(spark, tmp_path / "good", valid_reports),
        names.silver,
        geocoder,
    )
    rows_before = rows(result.table)
    assert result.metrics == BatchMetrics(rows=2, columns=20, unresolved_locations=1)
    assert rows(result.table, "depth") == [(None,), (None,)]

    invalid_delivery = [
        report(3, day=2),
        report(4, day=2, date_time="2020-02-01 03:04"),
    ]
    result = load_silver(
        spark,
        overwrite_bronze(spark, tmp_path / "bad", invalid_delivery),
        names.silver,
        geocoder,
    )
    assert (rows(result.table), result.metrics.rows) == (rows_before, 0)
    assert rows(result.rejected) == [
        (datetime(2025, 3, 2), "invalid date_time '2020-02-01 03:04'")
    ]
    assert "1 locations could not be resolved" in caplog.text
    assert "Rejected 2025-03-02" in caplog.text
    assert rows(
        spark.table(f"{names.silver}_rejections"), "ingest_timestamp", "reason"
    ) == rows(result.rejected)


def test_missing_bronze_path_or_column_fails_without_creating_tables(
    spark, tmp_path, geocoder, names
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_from_bronze(spark, str(tmp_path / "absent"), geocoder, names)
    make_df(spark, [report(1)], schemas.REPORTS).drop("gap").write.parquet(
        str(tmp_path / "narrow")
    )
    with pytest.raises(MissingColumnsError, match="gap"):
        run_from_bronze(spark, str(tmp_path / "narrow"), geocoder, names)
    assert not any(map(spark.catalog.tableExists, names))


def test_silver_load_normalises_column_names_and_drops_extra_columns(
    spark, tmp_path, geocoder, names
):
    bronze_df = make_df(spark, [report(1, mag_type="mww")], schemas.REPORTS).selectExpr(
        "*", "1 AS `Felt Reports`"
    )
    bronze_df.withColumnsRenamed(
        {"mag_type": "magType", "date_time": "Date Time"}
    ).write.parquet(str(tmp_path / "in"))
    silver_df = load_silver(spark, str(tmp_path / "in"), names.silver, geocoder).table
    assert silver_df.schema == schemas.SILVER
    assert rows(silver_df, "mag_type", "date_time") == [
        ("mww", datetime(2020, 2, 1, 3, 4))
    ]


def test_run_log_records_outcome_of_every_input_file(spark, tmp_path, geocoder, names):
    source = write_csv_files(
        tmp_path / "in files",
        day1=FIRST_DELIVERY,
        day2=SECOND_DELIVERY.replace("01-06-2023", "31-02-2020"),
        day3=SECOND_DELIVERY.replace("latitude", "lat") + "\n",
        day4=SECOND_DELIVERY.replace("latitude", "lat") + '"',
        day5="",
        _day6=SECOND_DELIVERY,
        day7=HEADER,
    )
    outcomes_df = run_and_report(
        spark, source, str(tmp_path / "bronze"), geocoder, names
    )
    columns = (
        "file_id",
        "status",
        "record_count",
        "event_count",
        "message > ''",
        "run_failed",
    )
    assert rows(outcomes_df.selectExpr(*columns)) == [
        (1, "loaded", 17, 9, None, True),
        (2, "bad_date", 2, 0, True, True),
        (3, "missing_column", 2, 0, True, True),
        (4, "unreadable", 3, 0, True, True),
        (5, "unreadable", 0, 0, True, True),
        (6, "unreadable", 0, 0, True, True),
        (7, "loaded", 0, 0, None, True),
    ]
    assert rows(spark.table(f"{names.silver}_runs")) == rows(outcomes_df)
    assert rows(spark.table(names.stats)) == samples.STATS_AFTER_FIRST


def test_gold_loads_incrementally_from_silver(spark, names):
    silver, detail, _ = layers.get_all_tables(spark, names)
    for ids in ("abcdef", "ag", ""):
        silver.upsert(
            make_df(
                spark,
                [make_event(event_id, title=ids) for event_id in ids],
                schemas.SILVER,
            )
        )
        gold.load_gold(spark, names)
    assert detail.stored_rows().count() == 8
    assert rows(detail.read(), "id", "title") == rows(silver.read(), "id", "title")


def test_gold_serving_queries_do_not_affect_loads_into_default_tables(
    spark, tmp_path, geocoder, data_root
):
    data_dir, detail_table, stats_table = (
        str(data_root / "sf0.001"),
        *layers.DEFAULT_NAMES[1:],
    )
    event_count = spark.read.parquet(f"{data_dir}/quake_catalog.parquet").count()
    for _ in range(2):
        assert (
            loads.serve_gold_sql(spark, data_dir).count()
            == spark.table(detail_table).count()
            == event_count
        )

    daily_cases = [
        (FIRST_DELIVERY, samples.STATS_AFTER_FIRST),
        (SECOND_DELIVERY, samples.STATS_AFTER_SECOND),
    ]
    for day, (delivery, expected) in enumerate(daily_cases):
        run_from_csv(
            spark,
            write_csv_files(tmp_path / str(day), day=delivery),
            str(tmp_path / "bronze"),
            geocoder,
        )
        assert storage.serve_gold(spark, data_dir).count() == event_count
        assert rows(spark.sql(f"SELECT * FROM {stats_table}")) == expected
        assert (
            spark.sql(f"SELECT * FROM {detail_table}").columns
            == schemas.GOLD_DETAIL.names
        )


def test_lineage_assigns_first_matching_status_to_each_report(spark):
    reports = [
        report(1),
        report(2),
        report(3, date_time="1-2-2020 3:4"),
        report(4, latitude=float("nan")),
        report(5, latitude=None),
        report(6, magnitude=0.0, date_time="soon"),
        report(7, day=2),
        report(8, day=2, date_time="soon"),
    ]
    event_id = md5("5.0|2020-02-01 03:04|36.0|140.0")
    assert rows(feed.trace_lineage(make_df(spark, reports, schemas.REPORTS))) == [
        (1, "replaced", event_id, None),
        (2, "duplicate", None, 1),
        (3, "current", event_id, None),
        (4, "missing_key", None, None),
        (5, "duplicate", None, 4),
        (6, "nonpositive_magnitude", None, None),
        (7, "rejected_delivery", None, None),
        (8, "rejected_delivery", None, None),
    ]


def test_reverting_to_previous_alert_creates_new_version(spark):
    reports = [
        report(day, day, alert=alert)
        for day, alert in enumerate([None, None, "red", None], 1)
    ]
    history_df = changes.build_version_history(make_df(spark, reports, schemas.REPORTS))
    assert rows(
        history_df, "version_no", "alert", "valid_from", "valid_to", "delivery_count"
    ) == [
        (1, "not available", datetime(2025, 3, 1), datetime(2025, 3, 3), 2),
        (2, "red", datetime(2025, 3, 3), datetime(2025, 3, 4), 1),
        (3, "not available", datetime(2025, 3, 4), None, 1),
    ]


def test_every_report_is_either_valid_or_quarantined(spark, tmp_path):
    reports = [
        report(1),
        report(2, magnitude=-1.0, date_time=""),
        report(3, magnitude=float("nan"), longitude=None),
    ]
    output_paths = str(tmp_path / "valid"), str(tmp_path / "faulty")
    result = maintenance.quarantine_reports(
        make_df(spark, reports, schemas.REPORTS), *output_paths
    )
    assert rows(result.valid, "report_id") == [(1,)]
    assert rows(result.quarantined, "title", "reasons") == [
        ("report 2", "nonpositive_magnitude,bad_date"),
        ("report 3", "missing_magnitude,missing_longitude"),
    ]


def test_rekey_deduplicates_events_and_repairs_all_ids(spark, tmp_path):
    mag5_id, mag6_id, mag7_id = (
        md5(f"{magnitude}|2020-02-01 03:04|36.0|140.0") for magnitude in (5.0, 6.0, 7.0)
    )
    events = [
        make_event(mag5_id, title="right"),
        make_event("0-copy", title="copy"),
        make_event("1-low", title="low", magnitude=6.0),
        make_event("2-high", title="high", magnitude=6.0),
        make_event(mag6_id, title="squatter", magnitude=7.0),
    ]
    result = maintenance.rekey(
        make_df(spark, events, schemas.SILVER),
        str(tmp_path / "new"),
        str(tmp_path / "ids"),
    )
    assert rows(result.repaired, "title", "id") == [
        ("low", mag6_id),
        ("right", mag5_id),
        ("squatter", mag7_id),
    ]
    assert set(rows(result.mapping)) == {
        ("0-copy", mag5_id, "dropped"),
        ("1-low", mag6_id, "rekeyed"),
        ("2-high", mag6_id, "dropped"),
        (mag6_id, mag7_id, "rekeyed"),
    }
    assert maintenance.find_id_repairs(result.repaired).isEmpty()


def test_export_overwrites_all_existing_year_partitions(spark, tmp_path):
    for year in (2019, 2020):
        events_df = make_df(
            spark,
            [make_event("a", date_time=datetime(year, 12, 31, 23, 59))],
            schemas.SILVER,
        )
        exported = maintenance.export_by_year(
            events_df, str(tmp_path / "new" / "export")
        )
    assert rows(maintenance.describe_export(exported), "event_year", "event_count") == [
        (2020, 1)
    ]
