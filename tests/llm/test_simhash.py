"""Tests for SimHash connected components against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    sort_records,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm import golay, simhash
from tremorlake.llm.hamming_links import find_spanning_edges
from tremorlake.schemas import LONG, build_schema


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_close_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_corpus() -> list[tuple]:
    """Return unrelated texts, duplicates, a chain of small edits with dissimilar endpoints, and edge-case rows."""
    words, revisions = prose(0, 600).split(), []
    for step in range(40):
        words[step * 15] = f"edit{step}"
        revisions.append(" ".join(words))
    texts = [
        *map(prose, range(1, 60)),
        *revisions,
        *[prose(7)] * 30,
        prose(8).upper().replace(" ", "\t "),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_words_at_hamming_distance_one_share_a_codeword():
    # The low 11 bits cover every syndrome, for several different codewords.
    words = np.concatenate(
        [np.arange(2**11) | high_bits << 11 for high_bits in (0, 1, 2047, 2048, 4095)]
    )
    indices, mask = golay.nearby_codewords(words)
    for bit in range(23):
        flipped_indices, flipped_mask = golay.nearby_codewords(words ^ 1 << bit)
        matches = (
            (indices[:, :, None] == flipped_indices[:, None, :])
            & mask[:, :, None]
            & flipped_mask[:, None, :]
        )
        assert matches.any(axis=(1, 2)).all()


def test_fingerprints_at_hamming_distance_four_share_an_lsh_key():
    original = np.array([signed(random.Random(2).getrandbits(64))])
    error_masks = np.bitwise_or.reduce(
        1 << np.array(list(combinations(range(64), 4))), axis=1
    )
    for batch in np.array_split(error_masks, 20):
        keys, fingerprint_indices = golay.compute_lsh_keys(original ^ batch)
        assert len(
            np.unique(
                fingerprint_indices[np.isin(keys, golay.compute_lsh_keys(original)[0])]
            )
        ) == len(batch)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 16_384), (4, 40), (2, 16_384)]
)
def test_spanning_edges_preserve_dense_components_without_emitting_all_pairs(
    spark, distance, block_size
):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    neighbours = (
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 5, 6])))
        for _ in range(1200)
    )
    fingerprints = sorted(
        {*map(signed, neighbours), *(signed(rng.getrandbits(64)) for _ in range(300))}
    )
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], build_schema(fingerprint=LONG)
    )
    edges = rows(find_spanning_edges(fingerprints_df, distance, block_size))
    pairs = brute_force_close_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 2


def test_components_and_deduplicated_rows_match_brute_force(spark):
    records = make_corpus()
    fingerprints = [reference_simhash(text) for _, text in records]
    roots = reference_components(
        fingerprints, brute_force_close_pairs(set(fingerprints))
    )
    rows_by_root = {
        root: [row for row, fp in zip(records, fingerprints) if roots[fp] == root]
        for root in roots.values()
    }
    component_ids = {
        root: min((row[0] for row in members if row[0] is not None), default=None)
        for root, members in rows_by_root.items()
    }
    assert len(rows_by_root) < len(set(fingerprints)) - 20

    docs = with_conflicting_columns(
        table(spark, records), "fingerprint", "component_id", "id_key"
    ).repartition(3)
    expected = sort_records(
        (doc_id, fp, component_ids[roots[fp]])
        for (doc_id, _), fp in zip(records, fingerprints)
    )
    assert (
        rows(
            simhash.find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = [
        (roots[reference_simhash(text)], doc_id)
        for doc_id, text in rows(deduped_df, "doc_id", "text")
    ]
    assert sort_records(representatives) == sort_records(component_ids.items())


def test_empty_corpus_has_no_components(spark):
    assert simhash.find_near_duplicates(table(spark, [])).isEmpty()


def test_rejects_max_distance_not_covered_by_lsh_keys(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_spanning_edges(spark.range(1).toDF("fingerprint"), 5)
