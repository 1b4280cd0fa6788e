"""Tests for the daily job: interruption at any step, bulk file rejection and rollback of loaded deliveries."""

import re
from itertools import count

import pytest

from tests import samples
from tests.samples import make_event, make_df, md5, report, rows
from tremorlake import schemas
from tremorlake.plans import layers
from tremorlake.plans.rollback import roll_back_delivery
from tremorlake.queries import upkeep
from tremorlake.sources import tables
from tremorlake.sources.parquet import write_parquet

# Two events are reassigned from "Brief" to "Japan" in turn, so the final "Brief" statistics cover only the second.
COUNTRY_CHANGE_REPORTS = [
    report(1, day=1, country="Brief", magnitude=4.0),
    report(2, day=1, country="Brief", magnitude=6.0, tsunami=1),
    report(3, day=2, country="Japan", magnitude=4.0),
    report(4, day=3, country="Never", date_time="soon"),
    report(5, day=4, country="Japan", magnitude=6.0),
]
STATS_AFTER_COUNTRY_CHANGE = [
    ("Brief", 1, 6.0, 6.0, 6.0, 1),
    ("Japan", 2, 5.0, 6.0, 4.0, 0),
]


def get_table_versions(spark, names) -> list[int]:
    return [table.log.latest().version for table in layers.get_all_tables(spark, names)]


def test_upserts_before_compaction_use_partition_pruning(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(df, path):
        df.explain("formatted")
        return write_parquet(df, path)

    inputs = {
        "quake_catalog": make_df(spark, [make_event("stored")], schemas.SILVER),
        "quake_reports": make_df(spark, COUNTRY_CHANGE_REPORTS, schemas.REPORTS),
        "places": samples.places(spark),
        "countries": samples.countries(spark),
    }
    for name, input_df in inputs.items():
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(tables, "write_parquet", explain_and_write)
    counts = rows(
        upkeep.table_compaction(spark, str(tmp_path)),
        "row_count",
        "stored_before",
        "stored_after",
    )
    assert counts == [(3, 5, 3)] * 2
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*ingest_timestamp#\d+ = ", capsys.readouterr().out
            )
        )
        == 3
    )
