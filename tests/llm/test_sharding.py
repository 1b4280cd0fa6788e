"""Tests for consistent-hash sharding: load balance, contiguous slots and limited data movement on resharding."""

import re
from collections import defaultdict

import pytest

from tests.llm.samples import (
    sort_records,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm.hash_ring import BoundedLoadHashRing
from tremorlake.llm.sharding import TOLERANCE, assign_shards, write_shards


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assert_balanced_and_contiguous(sharded_df, records, num_shards: int) -> list[tuple]:
    assignments = rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert sort_records(row[2:] for row in assignments) == sort_records(records)
    sizes = [size(text) for _, text in records]
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(size(row[3]) for row in shard_rows) <= (1 + TOLERANCE) * sum(
            sizes
        ) / num_shards + max(sizes)
    assert {row[0] for row in assignments} <= set(range(num_shards))
    return assignments


def test_full_shard_overflows_to_next_shard_clockwise():
    ring = BoundedLoadHashRing(3, virtual_nodes=4, capacity=10)
    shard_order = list(dict.fromkeys(ring.clockwise(12_345)))
    assert sorted(shard_order) == [0, 1, 2]
    assert [ring.place(12_345, weight) for weight in (6, 6, 4, 7, 9)] == [
        shard_order[i] for i in (0, 1, 0, 2, 1)
    ]


def test_assigns_edge_case_rows_and_colocates_duplicate_texts(spark, tmp_path):
    records = [
        *((seed, prose(seed % 300, 20 + seed % 300)) for seed in range(700)),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        table(spark, records), "shard", "size", "position", "part"
    )
    sharded_df = assign_shards(docs, 3)
    assignments = assert_balanced_and_contiguous(sharded_df, records, 3)
    shards_by_text = defaultdict(set)
    for shard, _, _, text in assignments:
        shards_by_text[text or ""].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())

    write_shards(assign_shards(docs.repartition(5), 3), str(tmp_path / "shards"))
    assert (
        rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "shard",
            "slot",
            "doc_id",
            "text",
        )
        == assignments
    )


def test_hot_key_overflows_and_shards_stay_balanced(spark):
    records = [(seed, prose(0 if seed % 3 == 0 else seed, 20)) for seed in range(3000)]
    assignments = assert_balanced_and_contiguous(
        assign_shards(table(spark, records), 8), records, 8
    )
    assert (
        len({shard for shard, _, _, text in assignments if text == prose(0, 20)}) == 3
    )


def test_adding_a_shard_moves_near_minimal_fraction_of_rows(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat(id || ' ', int(1 + id % 9)) AS text"
    )
    before, after = (
        rows(assign_shards(docs, num_shards), "doc_id", "shard")
        for num_shards in (8, 9)
    )
    assert 0.1 < sum(old != new for old, new in zip(before, after)) / len(before) < 0.16


def test_text_column_is_pruned_from_shuffle_when_not_selected(spark, tmp_path, capsys):
    table(spark, [(seed, prose(seed)) for seed in range(20)]).write.parquet(
        str(tmp_path / "docs")
    )
    sharded_df = assign_shards(spark.read.parquet(str(tmp_path / "docs")), 2)
    sharded_df.select("doc_id", "source", "shard", "slot").explain("formatted")
    [shuffled_columns] = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert not re.search(r"\b(row|text)#", shuffled_columns)


def test_handles_empty_corpus_and_rejects_invalid_shard_counts(spark):
    assert assign_shards(table(spark, []), 8).isEmpty()
    for num_shards in (0, 100_000):
        with pytest.raises(ValueError):
            assign_shards(table(spark, []), num_shards)
