"""Tests for upserts, versioning and compaction of keyed Parquet tables."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.samples import unregister_tables, make_df, rows
from tremorlake.operators.joins import measure
from tremorlake.plans.maintenance import compact_table
from tremorlake.schemas import TEXT, TIME, build_schema
from tremorlake.sources import files, tables
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.table_log import ExpiredVersionError, TableLog
from tremorlake.sources.tables import KeyedTable

NOTES_SCHEMA = build_schema(id=TEXT, moment=TIME, note=TEXT)


def notes(spark, *entries):
    records = [
        {"id": key, "moment": datetime(year, 3, 10, 2, 30), "note": note}
        for key, year, note in entries
    ]
    return make_df(spark, records, NOTES_SCHEMA)


def collect_notes(df):
    return rows(df.select("id", F.year("moment"), "note"))


@pytest.fixture(params=["moment", None], ids=["clustered", "plain"])
def table(request, spark, names):
    table = KeyedTable(
        spark, names.silver, NOTES_SCHEMA, ("id",), request.param
    ).create()
    table.upsert(
        notes(spark, ("a", 2020, "old"), ("b", 2020, "old"), ("c", 2021, "old"))
    )
    return table


def test_upsert_replaces_entire_rows_and_keeps_unmatched_rows(spark, table):
    table.upsert(notes(spark, ("a", 2020, None), ("d", 2022, "new")))
    table.upsert(notes(spark))
    assert collect_notes(table.read()) == [
        ("a", 2020, None),
        ("b", 2020, "old"),
        ("c", 2021, "old"),
        ("d", 2022, "new"),
    ]


def test_upsert_moves_key_to_another_year_with_broadcast_disabled(
    spark, table, monkeypatch, setting
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table.upsert(notes(spark, ("a", 2023, "moved"), ("c", 2023, "moved")))
    assert collect_notes(table.read()) == [
        ("a", 2023, "moved"),
        ("b", 2020, "old"),
        ("c", 2023, "moved"),
    ]


def test_keys_over_byte_limit_are_not_broadcast(
    spark, table, monkeypatch, setting, capsys
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for key, is_broadcast in [("short", True), ("long" * 300, False)]:
        table.upsert(notes(spark, (key, 2023, "new")))
        table.read().explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert table.read().count() == 5


def test_failed_write_is_not_visible_even_after_reregistering_table(spark, table):
    table.upsert(notes(spark, ("c", 2021, "new")))
    expected = [("a", 2020, "old"), ("b", 2020, "old"), ("c", 2021, "new")]
    failing_df = (
        notes(spark, ("a", 2020, "x"))
        .repartition(2)
        .withColumn("note", raise_error("note").cast("string"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, regroup=False)
    assert collect_notes(table.read()) == expected
    unregister_tables(spark, table.name)
    assert collect_notes(table.create().read()) == expected


def test_replace_overwrites_all_rows(spark, table):
    table.replace(notes(spark, ("z", 2021, "only")))
    assert collect_notes(table.read()) == [("z", 2021, "only")]


def test_upsert_writes_only_delta_rows_and_base_is_read_without_shuffle(
    spark, names, capsys
):
    def make_multi_year_notes(step: int, note: str):
        timestamp_sql = "make_timestamp_ntz(2005 + id % 21, 1, 1, 0, 0, 0) AS moment"
        return spark.range(0, 20_000, step).selectExpr(
            "id", timestamp_sql, f"'{note}' AS note"
        )

    table = KeyedTable(spark, names.silver, NOTES_SCHEMA, ("id",), "moment").create()
    table.upsert(make_multi_year_notes(1, "old"))
    assert table.upsert(make_multi_year_notes(200, "new")) == 100
    assert table.stored_rows().count() == 20_100
    assert rows(spark.table(table.name).groupBy("note").count()) == [
        ("new", 100),
        ("old", 19_900),
    ]
    spark.table(table.name).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("table", ["moment"], indirect=True)
@pytest.mark.parametrize("share", [0.25, 100], ids=["into the base", "with each other"])
def test_auto_compaction_merges_deltas_and_preserves_row_versions(
    spark, table, monkeypatch, share
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    monkeypatch.setattr(tables, "MAX_DELTA_SHARE", share)
    first_version = table.log.latest().version
    table.upsert(
        notes(spark, ("a", 2020, "second")),
        deleted=notes(spark, ("b", 2020, None), ("c", 2021, None)),
    )
    second_version = table.log.latest().version
    for entry in [("c", 2021, "back"), ("d", 2022, "third"), ("d", 2022, "last")]:
        table.upsert(notes(spark, entry))
    assert len(table.log.latest().parts) <= 3
    assert collect_notes(table.read()) == [
        ("a", 2020, "second"),
        ("c", 2021, "back"),
        ("d", 2022, "last"),
    ]
    assert collect_notes(table.written_since(second_version)) == [
        ("c", 2021, "back"),
        ("d", 2022, "last"),
    ]
    keys = measure(notes(spark, ("b", 2020, None), ("d", 2020, None)).select("id"))
    assert collect_notes(table.lookup(keys)) == [("d", 2022, "last")]
    assert collect_notes(table.lookup(keys, since=first_version)) == [
        ("d", 2022, "last")
    ]
    assert [note for *_, note in collect_notes(table.read(first_version))] == [
        "old"
    ] * 3


@pytest.mark.parametrize("table", ["moment"], indirect=True)
@pytest.mark.parametrize(
    "write",
    [lambda table: table.upsert(table.read().replace("old", "lost")), compact_table],
)
def test_crash_between_write_and_commit_leaves_table_unchanged(
    spark, table, monkeypatch, write
):
    def fail_commit(*_args):
        raise InterruptedError

    table.upsert(notes(spark, ("a", 2020, "new")))
    rows_before = collect_notes(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableLog, "commit", fail_commit)
        write(table)
    assert collect_notes(spark.table(table.name)) == rows_before
    unregister_tables(spark, table.name)
    table.create().upsert(notes(spark, ("d", 2020, "later")))
    assert collect_notes(table.read()) == [*rows_before, ("d", 2020, "later")]


@pytest.mark.parametrize("table", ["moment"], indirect=True)
def test_compaction_deletes_files_unreferenced_by_retained_versions(spark, table):
    first_version = table.log.latest().version
    table.upsert(notes(spark, ("a", 2020, "new")))
    expected = collect_notes(table.read())
    assert (
        compact_table(table, retain=2),
        table.stored_rows().count(),
        table.read(first_version).count(),
    ) == ([], 7, 3)
    for _ in range(2):
        assert compact_table(table) == []
        assert (
            collect_notes(table.stored_rows())
            == collect_notes(spark.table(table.name))
            == expected
        )
    with pytest.raises(ExpiredVersionError):
        table.read(first_version)
    table.upsert(notes(spark, ("d", 2020, "later")))
    assert collect_notes(table.read()) == [*expected, ("d", 2020, "later")]


def make_numbered_notes(spark, ids: range, note: str):
    timestamp_sql = "make_timestamp_ntz(2005 + id % 21, 1, 1, 0, 0, 0) AS moment"
    return spark.range(ids.start, ids.stop, ids.step, 3).selectExpr(
        "id", timestamp_sql, f"'{note}' AS note"
    )


def test_upsert_and_compaction_write_sorted_files_without_shuffle(
    spark, names, monkeypatch, capsys
):
    def explain_and_write(df, path):
        df.explain()
        return write_parquet(df, path)

    monkeypatch.setattr(tables, "write_parquet", explain_and_write)
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    table = KeyedTable(spark, names.silver, NOTES_SCHEMA, ("id",), "moment").create()
    batches = {
        "old": range(30_000),
        "new": range(0, 40_000, 3),
        "last": range(0, 50_000, 7),
    }
    for note, ids in batches.items():
        table.upsert(make_numbered_notes(spark, ids, note))
    compact_table(table)
    assert "hashpartitioning" not in capsys.readouterr().out
    expected = {str(row_id): note for note, ids in batches.items() for row_id in ids}
    stored_rows = table.stored_rows().collect()
    assert sorted((row.id, row.note) for row in stored_rows) == sorted(expected.items())
    assert len(table.stored_rows().inputFiles()) == 1
    assert [row.moment for row in stored_rows] == sorted(
        row.moment for row in stored_rows
    )


@pytest.mark.parametrize("table", ["moment"], indirect=True)
def test_compaction_lists_but_does_not_delete_directories_from_previous_runs(
    spark, table, monkeypatch
):
    monkeypatch.setattr(files, "_OWN_PATHS", set())
    table.upsert(notes(spark, ("a", 2020, "new")))
    assert compact_table(table) == [table.log.part_folder(1)]
    assert table.log.stored_parts() == [1, 3]


@pytest.mark.parametrize("table", ["moment"], indirect=True)
def test_writer_with_wider_schema_can_share_table(spark, table):
    wider_table = replace(
        table, schema=build_schema(NOTES_SCHEMA, sender=TEXT)
    ).create()
    wider_table.upsert(
        notes(spark, ("a", 2020, "new")).withColumn("sender", lit("stream"))
    )
    table.upsert(notes(spark, ("b", 2020, "new")))
    actual = rows(wider_table.read(), "id", "note", "sender")
    assert actual == [("a", "new", "stream"), ("b", "new", None), ("c", "old", None)]


def test_create_rejects_existing_table_with_incompatible_layout(spark, names):
    notes(spark, ("a", 2020, "old")).write.saveAsTable(names.silver)
    with pytest.raises(ValueError, match="another kind of table"):
        KeyedTable(spark, names.silver, NOTES_SCHEMA, ("id",), "moment").create()
