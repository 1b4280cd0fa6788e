"""Locality-sensitive hashing (LSH) keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Flipping one bit leaves
that codeword unchanged, unless the word is on the boundary of its Hamming sphere, where it can move to one of only
five others. Indexing a word by its own codeword and some of those five makes words at distance 1 share a key.

A fingerprint is split into three segments. If at most four bits differ, then either one segment is equal, or two
segments differ by one bit each. Each segment is therefore a key, as is each pair of codewords from two segments.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_SPHERES = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (bit + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Build a lookup table of XOR masks, indexed by syndrome, that map a word's top 12 bits to codeword indices.

    The first mask gives the word's own codeword and the rest give its neighbours. A word in the interior of its
    Hamming sphere has no neighbours, so its row repeats the first mask.
    """
    error_positions = [
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    errors = errors[np.argsort(_compute_syndromes(errors))]
    bit_flips = 1 << np.arange(_WORD_BITS)
    flip_corrections = (
        bit_flips ^ errors[_compute_syndromes(errors[:, None] ^ bit_flips)]
    ) >> _CHECK_BITS
    table = np.repeat(errors[:, None] >> _CHECK_BITS, _MAX_SPHERES, axis=1)
    for row, corrections in zip(table, flip_corrections):
        neighbours = np.setdiff1d(corrections, row[:1])
        row[1 : 1 + len(neighbours)] = neighbours
    return table


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six codeword indices per 23-bit word, its own first, and a mask of those to use as keys.

    Only one of two adjacent spheres needs to probe the other. A neighbour is selected if its index is at most
    half the index range ahead, with wraparound, which halves the number of keys and keeps the buckets balanced.
    """
    indices = (
        words[:, None] >> _CHECK_BITS
        ^ _build_correction_table()[_compute_syndromes(words)]
    )
    forward_distance = (indices - indices[:, :1]) % 2**_INDEX_BITS
    key_mask = (forward_distance > 0) & (forward_distance <= 2 ** (_INDEX_BITS - 1))
    key_mask[:, 0] = True
    return indices, key_mask


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of LSH keys and their fingerprints, with about 33 keys per fingerprint.

    Any two fingerprints within ``MAX_DISTANCE`` share at least one key.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    tables = [(segment, fingerprints) for segment in segments]
    for (left, left_mask), (right, right_mask) in combinations(
        map(nearby_codewords, segments), 2
    ):
        rows, left_cols, right_cols = np.nonzero(
            left_mask[:, :, None] & right_mask[:, None, :]
        )
        tables.append(
            (
                left[rows, left_cols] << _INDEX_BITS | right[rows, right_cols],
                fingerprints[rows],
            )
        )
    keys = [
        table_id << 2 * _INDEX_BITS | table_keys
        for table_id, (table_keys, _) in enumerate(tables)
    ]
    return np.concatenate(keys), np.concatenate(
        [table_fingerprints for _, table_fingerprints in tables]
    )
