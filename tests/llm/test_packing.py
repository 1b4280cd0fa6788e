"""Tests for bin completion against exhaustive search, and for packed sequences against the tokenizers library."""

import random
import struct
from collections import defaultdict
from functools import cache

from tests.llm.samples import (
    sort_records,
    edge_case_rows,
    prose,
    table,
    token_ids,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from tremorlake.llm.encoding import get_tokenizer_path
from tremorlake.llm.packing import assemble_sequences, pack_documents
from tremorlake.llm.queries import TOKENIZER_FILENAME


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(mask: int) -> tuple[int, int]:
        """Return the minimum (bin count, load of the last bin) for the subset of sizes selected by ``mask``."""
        candidates = []
        for i, size in enumerate(sizes):
            if mask >> i & 1:
                num_bins, load = solve(mask ^ 1 << i)
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve(2 ** len(sizes) - 1)[0]


def assert_valid_packing(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> None:
    assert sorted(size for bin_sizes in bins for size in bin_sizes) == sorted(sizes)
    assert all(0 < sum(bin_sizes) <= capacity for bin_sizes in bins)


def test_small_pools_are_packed_optimally():
    rng = random.Random(1)
    num_improved = 0
    num_above_bound = 0
    for _ in range(400):
        low, high = rng.choice([(1, 60), (12, 30), (12, 30), (16, 24), (8, 35)])
        sizes = [rng.randint(low, high) for _ in range(rng.choice([0, 1, 9, 10, 11]))]
        packing = pack(sizes, 60)
        assert_valid_packing(packing.bins, sizes, 60)
        assert packing.optimal and bin_count_lower_bound(sizes, 60) <= len(
            packing.bins
        ) == optimal_bin_count(sizes, 60)
        num_improved += len(packing.bins) < len(best_fit_decreasing(sizes, 60))
        num_above_bound += len(packing.bins) > bin_count_lower_bound(sizes, 60)
    assert num_improved >= 5 and num_above_bound >= 5


def test_step_limited_search_returns_valid_packing_not_marked_optimal():
    rng = random.Random(2)
    sizes = [rng.randint(1000, 1800) for _ in range(3000)]
    greedy_bins = best_fit_decreasing(sizes, 4096)
    assert pack(sizes, 4096, max_steps=0) == (greedy_bins, False)
    packing = pack(sizes, 4096)
    assert_valid_packing(packing.bins, sizes, 4096)
    assert len(packing.bins) < len(greedy_bins)


def test_every_token_is_packed_once_without_gaps(spark):
    capacity = 256
    boundary_rows = [
        (600, "a " * (capacity - 1)),
        (601, "a " * capacity),
        (602, "a " * (2 * capacity - 1)),
    ]
    records = [
        *((seed, prose(seed, seed % 150)) for seed in range(400)),
        *boundary_rows,
        *edge_case_rows(),
    ]
    records += [(7, "again")] * 300
    docs = with_conflicting_columns(table(spark, records), "pool", "offset", "length")

    def run_packing(df):
        return pack_documents(
            df, get_tokenizer_path(TOKENIZER_FILENAME), 1, capacity, pool_documents=150
        )

    expected = []
    for doc_id, text in records:
        ids = token_ids(text, 1)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_ids),
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids),
                )
            )
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
    )
    pieces = rows(run_packing(docs), *columns)
    assert sort_records(row[2:] for row in pieces) == sort_records(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, *_, ids in pieces:
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= 1.02 * bin_count_lower_bound(
        [row[3] for row in expected], capacity
    )
    assembled_df = assemble_sequences(run_packing(docs.repartition(5)))
    assert rows(assembled_df, "sequence_id", "token_ids") == sorted(sequences.items())


def test_empty_corpus_returns_no_sequences(spark):
    assert pack_documents(
        table(spark, []), get_tokenizer_path(TOKENIZER_FILENAME), 1
    ).isEmpty()
