"""Executor-side functions that compare the events within one size-bounded partition of tiles.

Each tile is recursively split into a k-d tree of bounding boxes. A box's bounds accept or prune all its events
at once, which avoids pairwise comparisons in dense sequences. Leaves hold identical events, so their bounds
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_AXES = ("x", "y", "z")

# Maximum number of comparisons per vectorized batch. The rest stay on the pending stack.
_STEP = 2**17


class _BoxTree(NamedTuple):
    """An array-backed k-d tree. Box i holds ``order[start[i]:end[i]]``, with children ``child[i]`` and ``child[i] + 1``."""

    order: np.ndarray
    top_of_row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    width: np.ndarray
    low: dict[str, np.ndarray]
    high: dict[str, np.ndarray]


def _build_box_tree(
    bucket: np.ndarray,
    columns: Mapping[str, np.ndarray],
    units: Mapping[str, float | None],
) -> _BoxTree:
    """Build one tree per bucket by splitting each box along its widest dimension, measured in ``units``.

    A column without a unit has a width of 0.5 if its values vary.
    """
    _, top_of_row, size = np.unique(bucket, return_inverse=True, return_counts=True)
    order = np.argsort(top_of_row)
    start = np.cumsum(size) - size
    levels, lows, highs, box_count = [], [], [], 0
    while len(size):
        box, offsets = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
        positions = (start - offsets)[box] + np.arange(len(box))
        rows = order[positions]
        values = {name: column[rows] for name, column in columns.items()}
        lows.append(
            low := {
                name: np.minimum.reduceat(value, offsets)
                for name, value in values.items()
            }
        )
        highs.append(
            high := {
                name: np.maximum.reduceat(value, offsets)
                for name, value in values.items()
            }
        )
        spans = {
            name: (high[name] - low[name]) / unit if unit else 0.5
            for name, unit in units.items()
        }
        widths = np.array(
            [np.where(low[name] < high[name], span, -1) for name, span in spans.items()]
        )
        width = widths.max(axis=0)
        split_dim = widths.argmax(axis=0)[box]
        is_upper = np.zeros(len(box), bool)
        for dim, name in enumerate(units):
            selected = np.flatnonzero(split_dim == dim)
            value, parent = values[name][selected], box[selected]
            is_upper[selected] = value - low[name][parent] > high[name][parent] - value
        order[positions] = rows[np.argsort(2 * box + is_upper, kind="stable")]
        is_split = width >= 0
        upper_size = np.add.reduceat(is_upper, offsets, dtype=np.int64)
        box_count = box_count + len(size)
        levels.append(
            (start, start + size, box_count + 2 * (np.cumsum(is_split) - 1), width)
        )
        start = np.column_stack([start, start + size - upper_size])[is_split].ravel()
        size = np.column_stack([size - upper_size, upper_size])[is_split].ravel()
    bounds = (
        {name: np.concatenate([level.pop(name) for level in side]) for name in columns}
        for side in (lows, highs)
    )
    return _BoxTree(order, top_of_row, *map(np.concatenate, zip(*levels)), *bounds)


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union rows ``a`` with rows ``b`` and return each row's root, the lowest index in its connected component."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _find_components(tree: _BoxTree, reach: float, window: int) -> np.ndarray:
    """Label each position in ``tree.order`` with the lowest position in its connected component."""
    order, top_of_row, start, end, child, width, low, high = tree
    root = np.arange(len(order))
    run_id = np.arange(len(order))
    pending = np.tile(np.flatnonzero(np.bincount(top_of_row) > 1), (2, 1))
    while pending.size:
        pending, (a, b) = pending[:, :-_STEP], pending[:, -_STEP:]
        # Skip pairs of boxes whose events are already all in the same component.
        active = (
            (root[start[a]] != root[start[b]])
            | (run_id[start[a]] < run_id[end[a] - 1])
            | (run_id[start[b]] < run_id[end[b] - 1])
        )
        a, b = a[active], b[active]
        gaps = {
            name: (low[name][a] - high[name][b], low[name][b] - high[name][a])
            for name in low
        }
        min_dist = {name: np.maximum(*gap).clip(0) for name, gap in gaps.items()}
        max_dist = {name: -np.minimum(*gap) for name, gap in gaps.items()}
        may_match, all_match = (
            (sum(dist[axis] ** 2 for axis in _AXES) <= reach) & (dist["time"] <= window)
            for dist in (min_dist, max_dist)
        )
        if "side" in gaps:
            may_match = may_match & (max_dist["side"] > 0)
            all_match = all_match & (min_dist["side"] > 0)
        if all_match.any():
            matched_boxes = np.append(a[all_match], b[all_match])
            start_counts, end_counts = (
                np.bincount(pos, minlength=len(order))
                for pos in (start[matched_boxes], end[matched_boxes] - 1)
            )
            linked = np.flatnonzero(np.cumsum(start_counts - end_counts))
            root = _union_components(
                root,
                np.append(linked, start[a[all_match]]),
                np.append(linked + 1, start[b[all_match]]),
            )
            run_id = np.cumsum(np.diff(root, prepend=0) != 0)
        a, b = a[may_match & ~all_match], b[may_match & ~all_match]
        left, (a, b) = (
            child[a[a == b]],
            np.where(width[a] < width[b], [b, a], [a, b])[:, a != b],
        )
        pending = np.hstack(
            [
                pending,
                [child[a], b],
                [child[a] + 1, b],
                [left, left + 1],
                [left, left],
                [left + 1, left + 1],
            ]
        )
    return root


def label_pieces(
    window: int,
    across: str | None,
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the local connected components of the tiles' home events and the replicas linked to them.

    Yields the ``kept`` columns, ``at_home``, ``piece`` and ``node``. ``piece`` identifies a component by one of
    its nodes and is null for an isolated event. ``node`` is null unless the component extends beyond its tile.
    """
    if not (batches := list(batches)):
        return
    tiles = pa.Table.from_batches(batches).combine_chunks()
    root = pc.index_in(tiles["node"], tiles["node"]).to_numpy().astype(np.int64)
    if len(rows := np.flatnonzero(tiles[across or "time"].is_valid().to_numpy())):
        reach = tiles["reach"][0].as_py()
        units = dict.fromkeys(_AXES, reach**0.5) | {"time": window}
        columns = {name: tiles[name].to_numpy()[rows] for name in units}
        if across:
            units["side"], columns["side"] = (
                None,
                pc.index_in(tiles[across], tiles[across]).to_numpy()[rows],
            )
        tree = _build_box_tree(tiles["bucket"].to_numpy()[rows], columns, units)
        rows = rows[tree.order]
        root = _union_components(
            root, rows, rows[_find_components(tree, reach, window)]
        )
    at_home = tiles["at_home"].to_numpy()
    home_count, replica_count = (
        np.bincount(root[mask], minlength=len(root))[root]
        for mask in (at_home, ~at_home)
    )
    labelled = (
        tiles.select([*kept, "at_home"])
        .append_column(
            "piece",
            tiles["node"].take(pa.array(root, mask=home_count + replica_count == 1)),
        )
        .append_column("node", pc.if_else(replica_count > 0, tiles["node"], None))
    )
    yield from labelled.filter(home_count > 0).to_batches(_STEP)


def find_mainshocks(
    units: Mapping[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``id``, ``independent`` flag and ``mainshock_id`` (null if independent) of each home event.

    The mainshock is the largest of the larger events whose ``reach`` and ``end`` cover the event, with ties
    broken by earliest time.
    """
    if not (batches := list(batches)):
        return
    sort_keys = [
        ("magnitude", "descending"),
        ("time", "ascending"),
        ("has_id", "ascending"),
        ("id", "ascending"),
    ]
    tiles = pa.Table.from_batches(batches).combine_chunks()
    tiles = tiles.append_column("has_id", tiles["id"].is_valid()).sort_by(sort_keys)
    columns = {
        name: tiles[name].to_numpy()
        for name in (*_AXES, "time", "magnitude", "end", "reach")
    }
    time = columns["time"]
    magnitude = columns["magnitude"]
    reach = columns["reach"]
    tree = _build_box_tree(
        tiles["bucket"].to_numpy(), columns | {"rank": np.arange(len(tiles))}, units
    )
    low, high = tree.low, tree.high
    home_rows = np.flatnonzero(tiles["at_home"].to_numpy())
    larger_count = np.searchsorted(-magnitude, -magnitude)
    best_rank = larger_count.copy()
    pending = np.array([home_rows, tree.top_of_row[home_rows]])[
        :, np.argsort(np.argsort(tree.order)[home_rows])
    ]
    while pending.size:
        pending, (row, box) = pending[:, :-_STEP], pending[:, -_STEP:]
        active = (
            (low["rank"][box] < best_rank[row])
            & (low["time"][box] <= time[row])
            & (time[row] <= high["end"][box])
        )
        row, box = row[active], box[active]
        candidate, point = low["rank"][box], {
            axis: columns[axis][row] for axis in _AXES
        }
        candidate_dist_sq = sum(
            (columns[axis][candidate] - coord) ** 2 for axis, coord in point.items()
        )
        box_dist_sq = sum(
            np.maximum(low[axis][box] - coord, coord - high[axis][box]).clip(0) ** 2
            for axis, coord in point.items()
        )
        covered = (
            (candidate_dist_sq <= reach[candidate])
            & (time[candidate] <= time[row])
            & (time[row] <= columns["end"][candidate])
        )
        np.minimum.at(best_rank, row[covered], candidate[covered])
        active = ~covered & (box_dist_sq <= high["reach"][box]) & (tree.width[box] >= 0)
        row, child = row[active], tree.child[box[active]]
        pending = np.hstack(
            [pending, [np.repeat(row, 2), np.column_stack([child, child + 1]).ravel()]]
        )
    independent = (best_rank == larger_count)[home_rows]
    output_cols = [
        tiles["id"].take(home_rows),
        independent,
        tiles["id"].take(pa.array(best_rank[home_rows], mask=independent)),
    ]
    yield from pa.table(
        output_cols, names=["id", "independent", "mainshock_id"]
    ).to_batches(_STEP)
