"""Compare the tiled searches, which process each tile in one task, with brute-force SQL on synthetic events."""

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from tests.compare import assert_matches_sql
from tests.samples import make_event, make_df
from tests.test_crowds import make_dense_events, make_scattered_solutions
from tremorlake import schemas
from tremorlake.analytics.duplicates import ORIGIN_COLUMNS, merge_duplicates
from tremorlake.analytics.sequences import decluster, sequence_clusters
from tremorlake.operators import joins
from tremorlake.queries import relations
from tremorlake.sources import scratch
from tremorlake.sources.datasets import Dataset

SQL_BY_OPERATOR = {
    merge_duplicates: relations.MERGE_DUPLICATE_EVENTS_SQL,
    decluster: relations.DECLUSTER_CATALOG_SQL,
    sequence_clusters: relations.EVENT_SEQUENCE_CLUSTERS_SQL,
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build the dense catalog plus a chain of events that extends from its hotspot across many tiles.

    Consecutive events in the chain are at most one minute apart, except for a single two-minute gap.
    """
    rng = random.Random(3)
    events = make_dense_events()
    minute = 0
    for step in range(300):
        minute += 2 if step == 200 else rng.choice([-1, 0, 1])
        origin = dict(
            zip(
                ORIGIN_COLUMNS,
                (
                    datetime(2011, 1, 1) + timedelta(minutes=minute),
                    10.0,
                    20.1 + step / 5,
                ),
            )
        )
        events.append(
            make_event(
                f"chain {step}",
                **origin,
                net=f"x{step % 2}",
                magnitude=rng.choice([3.0, 4.0, 5.0]),
            )
        )
    data = Dataset(spark, str(tmp_path_factory.mktemp("tiled")))
    make_df(spark, events, schemas.SILVER).coalesce(2).write.parquet(
        data.path("quake_catalog")
    )
    return data


@pytest.mark.parametrize(
    "crowd", [10_000, 200], ids=["ordinary tiles", "beside a crowded tile"]
)
@pytest.mark.parametrize("search", SQL_BY_OPERATOR)
def test_search_matches_sql_across_tile_boundaries(data, monkeypatch, search, crowd):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    assert_matches_sql(
        search(data.catalog, crowd=crowd), SQL_BY_OPERATOR[search], data.folder
    )


@pytest.mark.parametrize("search", SQL_BY_OPERATOR)
def test_materialization_count_does_not_grow_with_event_density(
    spark, monkeypatch, search
):
    def count_materializations(event_count: int) -> int:
        monkeypatch.setattr(
            scratch, "write_parquet", write_spy := Mock(wraps=scratch.write_parquet)
        )
        solutions = make_scattered_solutions(spark, event_count, "id % 3").drop("node")
        assert (
            search(
                solutions.selectExpr(
                    "*", "2 + int(id) % 40 / 10 AS magnitude", "1 AS nst"
                )
            ).count()
            == event_count
        )
        return write_spy.call_count

    assert count_materializations(5000) == count_materializations(5)
