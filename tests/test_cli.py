"""Tests for the command-line interface."""

import pytest

from tests import samples
from tests.samples import (
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    unregister_tables,
    rows,
    write_csv_files,
)
from tremorlake.cli import EXIT_SOME_REJECTED, main


@pytest.fixture
def inputs(spark, tmp_path) -> list[str]:
    samples.places(spark).write.parquet(str(tmp_path / "places"))
    samples.countries(spark).write.parquet(str(tmp_path / "countries"))
    write_csv_files(tmp_path / "source", day1=FIRST_DELIVERY)
    return [
        f"--{name}={tmp_path / name}"
        for name in ("source", "bronze", "places", "countries")
    ]


@pytest.fixture
def tables(names) -> list[str]:
    return [f"--{layer}-table={name}" for layer, name in names._asdict().items()]


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_sql(statement: str, options: list[str]) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        main(["sql", statement, *options, f"--output={output_path}"])
        return rows(spark.read.parquet(str(output_path)))

    return run_sql


def test_run_output_is_queryable_from_new_catalog(spark, inputs, names, tables, ask):
    assert main(["run", *inputs, *tables, "--strict"]) == 0
    unregister_tables(spark, *names, f"{names.silver}_runs")
    assert ask(f"SELECT * FROM {names.stats}", tables) == samples.STATS_AFTER_FIRST
    assert ask(f"SELECT status, run_failed FROM {names.silver}_runs", tables) == [
        ("loaded", False)
    ]


def test_strict_mode_fails_on_rejected_file_but_loads_valid_files(
    spark, tmp_path, inputs, names, tables
):
    write_csv_files(tmp_path / "source", day2="")
    assert [main(["bronze", *inputs[:2], *flags]) for flags in ([], ["--strict"])] == [
        0,
        EXIT_SOME_REJECTED,
    ]
    assert main(["run", *inputs, *tables, "--strict"]) == EXIT_SOME_REJECTED
    assert rows(spark.table(names.stats)) == samples.STATS_AFTER_FIRST


def test_watch_records_one_status_per_file_including_empty_and_hidden(
    spark, tmp_path, inputs, tables
):
    command = [
        "watch",
        *inputs,
        *tables,
        *(f"--{name}={tmp_path / name}" for name in ("statuses", "checkpoint")),
    ]
    source = tmp_path / "source"
    write_csv_files(source, day7="", **{"day 8": SECOND_DELIVERY})
    main(command)
    write_csv_files(source, _day9=SECOND_DELIVERY)
    main(command)
    statuses_df = spark.read.parquet(str(tmp_path / "statuses"))
    assert statuses_df.count() == len(list(source.iterdir()))
    assert rows(statuses_df.where("file_id >= 7"), "file_id", "status", "reason") == [
        (7, "rejected", "empty file"),
        (8, "loaded", None),
        (9, "rejected", "name starts with _ or a dot"),
    ]


def test_withdraw_and_compact_remove_loaded_rows(spark, inputs, names, tables, capsys):
    main(["bronze", *inputs[:2]])
    main(["refresh", *inputs[1:], *tables])
    [(load_time,)] = rows(spark.table(f"{names.silver}_deliveries"), "ingest_timestamp")
    main(["withdraw", f"--load-time={load_time}", *tables])
    main(["compact", names.detail, "--retain=1", *tables])
    capsys.readouterr()
    main(["superseded", *tables])
    assert (
        spark.table(names.detail).isEmpty()
        and len(capsys.readouterr().out.splitlines()) == 2
    )


def test_bronze_supports_multiline_and_typed_extras_flags(spark, tmp_path):
    source = write_csv_files(
        tmp_path / "source", day1='title,Felt Reports\n"two\nlines",12\n'
    )
    command = [
        "bronze",
        f"--source={source}",
        f"--bronze={tmp_path / 'bronze'}",
        "--strict",
    ]
    assert main(command) == EXIT_SOME_REJECTED
    assert main([*command, "--multiline", "--typed-extras"]) == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "bronze")), "title", "felt_reports"
    ) == [("two\nlines", 12)]


def test_lists_and_runs_queries_by_name(spark, data_root, capsys):
    main(["list"])
    assert "strongest_per_country" in capsys.readouterr().out
    main(["query", "strongest_per_country", f"--data={data_root / 'sf0.001'}"])
    assert "event_rank" in capsys.readouterr().out
