"""Tests for CSV ingestion into the bronze layer. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import HEADER, make_df, rows, write_csv_files
from tremorlake import schemas
from tremorlake.analytics import csv_checks
from tremorlake.functions import csv_fields
from tremorlake.sources.csv_files import (
    numbered_lines,
    scan_folder,
    write_file_per_value,
)


def make_csv_lines_df(spark, *files: list[str]):
    records = [
        {"file_id": file_id, "line_no": 10 * position, "line_text": text}
        for file_id, lines in enumerate(files, 1)
        for position, text in enumerate(lines, 1)
    ]
    return make_df(spark, records, schemas.CSV_LINES)


def test_field_splitting_matches_python_csv_module(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('"",,a \\é', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    lines.append('"' + 'long "" field, ' * 20_000 + '",x')
    fields_expr = f"transform({csv_fields.split_fields('line_text')}, field -> {csv_fields.unescape_quotes('field')})"
    results = (
        make_csv_lines_df(spark, lines)
        .selectExpr("line_text", csv_fields.is_well_quoted("line_text"), fields_expr)
        .collect()
    )
    for text, well_quoted, fields in results[:-1]:
        assert well_quoted == bool(
            re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', text + ",")
        ), text
        assert not well_quoted or fields == next(csv.reader([text])), text
    assert results[-1][1:] == (True, ['long " field, ' * 20_000, "x"])


def test_line_numbers_are_stable_after_cached_blocks_are_lost(spark, tmp_path, setting):
    source = write_csv_files(
        tmp_path, day1="".join(f"{line_no}\n" for line_no in range(1, 5000))
    )
    setting("spark.sql.files.maxPartitionBytes", "4096")
    with numbered_lines(scan_folder(spark, source)) as lines_df:
        jsc = spark.sparkContext._jsc
        assert not any(
            rdd.getStorageLevel().useDisk() for rdd in jsc.getPersistentRDDs().values()
        )
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        # Simulate executor loss, after which Spark would plan different input splits for a new scan.
        setting("spark.sql.files.maxPartitionBytes", "10000")
        assert rows(lines_df, "line_no", "line_text") == [
            (line_no, str(line_no)) for line_no in range(1, 5000)
        ]


def test_writes_one_file_per_partition_value_without_sorting(
    spark, tmp_path, monkeypatch, names
):
    def capture_plan_and_write(writer, path):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {names.silver} SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )
        original_csv(writer, path)

    plans, original_csv = [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", capture_plan_and_write)
    # DataFrameWriter has no explain(), so capture the plan of an insert into a table with the same layout at write time.
    spark.sql(
        f"CREATE TABLE {names.silver} (id long, day long) USING csv PARTITIONED BY (day)"
    )
    df = spark.range(0, 3000, 1, 4).selectExpr("id", "id % 3 AS day")
    write_file_per_value(df, "day", str(tmp_path / "days"), header=True)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    for day in range(3):
        [file] = (tmp_path / "days" / f"day={day}").glob("*.csv")
        header, *records = file.read_text().splitlines()
        assert (header, sorted(map(int, records))) == ("id", list(range(day, 3000, 3)))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_infers_types_from_all_well_formed_records(spark):
    lines_df = make_csv_lines_df(
        spark,
        ["a,b,c,d,e", "1,1,1,NA,1", "-2,2.5,x,", "1,2,3,4,5,6", '"'],
        ["only"],
        ['"broken', "1"],
    )
    assert rows(csv_checks.infer_types(lines_df)) == [
        (1, 1, "a", 0, 2, "bigint"),
        (1, 2, "b", 0, 2, "double"),
        (1, 3, "c", 0, 2, "string"),
        (1, 4, "d", 2, 0, "double"),
        (1, 5, "e", 1, 1, "double"),
        (2, 1, "only", 0, 0, "string"),
    ]


def test_validates_headers_against_source_schema(spark):
    lines_df = make_csv_lines_df(
        spark,
        [HEADER, "", "x"],
        [HEADER.replace("magType", "MAGTYPE") + ",Felt Reports"],
    )
    result_df = csv_checks.check_headers(lines_df)
    assert rows(
        result_df,
        "file_id",
        "missing_columns",
        "extra_columns",
        "record_count",
        "complete",
    ) == [
        (1, "", "", 1, True),
        (2, "mag_type", "felt_reports,magtype", 0, False),
    ]
