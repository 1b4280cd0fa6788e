"""Executor-side functions that index one bounded gazetteer shard into quadtree cells with short candidate lists.

A cell is subdivided until only a few places can be nearest to any point in it. Place ``a`` dominates (is closer
than) place ``p`` everywhere within ``r`` of a centre ``c`` if ``|c - p|^2 - |c - a|^2 > 2 r |p - a|``, so a place
dominated by all ``k`` places nearest to the centre can be pruned. This keeps candidate lists short in both
dense and sparse regions, and never prunes a true nearest neighbour.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Extent of the root cell, in degrees on both axes. It is wide enough for swapped coordinates and sentinel
# values like -999, and offset so that the globe fits in a single cell at level 3.
ORIGIN, SPAN = -1728.0, 3072.0
DEPTH = 20
LIST_LENGTH = 16

# Three special levels. OUTSIDE holds the eight regions around the root cell, in rows and columns 0 to 2. UNBOUNDED
# lists every place, for coordinates beyond FAR, where rounding makes distant places tie and any could be chosen.
# NOWHERE has no candidates, for points excluded from the search.
OUTSIDE, UNBOUNDED, NOWHERE = -1, -2, -3
FAR = 2.0**31

# A place dominated by this margin (in square degrees) on the root cell's border is still dominated by more
# than the rounding error for coordinates up to FAR.
_BORDER_MARGIN = 0.05


class _Cells(NamedTuple):
    """The cells of one quadtree level; ``members`` holds their concatenated candidate lists."""

    group: np.ndarray
    row: np.ndarray
    col: np.ndarray
    size: np.ndarray
    members: np.ndarray

    def where(self, mask: np.ndarray) -> _Cells:
        members = self.members[np.repeat(mask, self.size)]
        return _Cells(
            self.group[mask], self.row[mask], self.col[mask], self.size[mask], members
        )


def _to_coordinate_axes(
    lat: np.ndarray, lon: np.ndarray, spherical: bool
) -> list[np.ndarray]:
    if not spherical:
        return [lat, lon]
    phi, lam = np.radians(lat), np.radians(lon)
    return [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]


def _subdivide_cells(cells: _Cells, side: float, spherical: bool) -> _Cells:
    """Split each cell into four children that inherit its candidate list."""
    quadrant = np.repeat(np.arange(4), len(cells.size))
    group, row, col, size, members = (np.tile(values, 4) for values in cells)
    children = _Cells(
        group, 2 * row + quadrant // 2, 2 * col + quadrant % 2, size, members
    )
    if not spherical:
        return children
    lat, lon = _cell_centres(children, side)
    return children.where((abs(lat) - side / 2 <= 90) & (abs(lon) - side / 2 <= 180))


def _cell_centres(cells: _Cells, side: float) -> tuple[np.ndarray, np.ndarray]:
    return ORIGIN + (cells.row + 0.5) * side, ORIGIN + (cells.col + 0.5) * side


def _border_masks(cells: _Cells, side: float) -> np.ndarray:
    """Return masks for the cells in the root cell's first row, last row, first column and last column."""
    last = round(SPAN / side) - 1
    return np.array(
        [cells.row == 0, cells.row == last, cells.col == 0, cells.col == last]
    )


def _build_outer_regions(groups: np.ndarray, on_border: np.ndarray) -> _Cells:
    """Build the regions around the root cell, each with the candidates from the borders that face it.

    A nearest neighbour of a point is also one along the whole segment between them, including where that segment
    crosses the border. Only the gazetteer's outermost places are candidates there, so these lists are short.
    """
    regions = []
    for row, col in product(range(3), repeat=2):
        members = np.flatnonzero(
            on_border[[row == 0, row == 2, col == 0, col == 2]].any(axis=0)
        )
        group_ids, sizes = np.unique(groups[members], return_counts=True)
        regions.append(
            _Cells(
                group_ids,
                np.full_like(group_ids, row),
                np.full_like(group_ids, col),
                sizes,
                members,
            )
        )
    return _Cells(*map(np.concatenate, zip(*regions)))


def _prune_candidates(
    cells: _Cells, side: float, places: list[np.ndarray], spherical: bool, k: int
) -> _Cells:
    """Remove dominated candidates. Radius and margin are rounded up so rounding error never drops a valid one."""
    radius = 0.7072 * (np.radians(side) if spherical else side)
    offsets = np.cumsum(cells.size) - cells.size
    coords = [axis[cells.members] for axis in places]
    centres = _to_coordinate_axes(*_cell_centres(cells, side), spherical)
    centre_dist_sq = sum(
        (axis - np.repeat(centre, cells.size)) ** 2
        for axis, centre in zip(coords, centres)
    )
    margin = np.where(
        _border_masks(cells, side).any(axis=0) & (not spherical), _BORDER_MARGIN, 1e-15
    )
    lower_bound = centre_dist_sq * (1 - 1e-12) - np.repeat(margin, cells.size)
    remaining = centre_dist_sq.copy()
    keep = np.zeros(len(centre_dist_sq), bool)
    for _ in range(k):
        min_indices = np.flatnonzero(
            remaining == np.repeat(np.minimum.reduceat(remaining, offsets), cells.size)
        )
        nearest = min_indices[np.searchsorted(min_indices, offsets)]
        remaining[nearest] = np.inf
        dist_to_nearest = np.sqrt(
            sum((axis - np.repeat(axis[nearest], cells.size)) ** 2 for axis in coords)
        )
        keep |= (
            lower_bound - np.repeat(centre_dist_sq[nearest], cells.size)
            <= 2 * radius * dist_to_nearest
        )
    return cells._replace(
        size=np.add.reduceat(keep, offsets, dtype=np.int64), members=cells.members[keep]
    )


def _limit_colocated_places(shard: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` lowest place IDs per group and location, since the others can never be selected."""
    location_cols = ("place_group", "lat", "lon")
    shard = shard.sort_by(
        [(name, "ascending") for name in (*location_cols, "place_id")]
    )
    keep = np.arange(len(shard)) < k
    for values in (shard[name].to_numpy() for name in location_cols):
        keep[k:] |= values[k:] != values[:-k]
    return shard.filter(keep)


def list_candidates(shard: pa.Table, spherical: bool, k: int) -> pa.Table:
    """Build a quadtree per ``place_group`` and return its cells with their ``k``-nearest-neighbour candidates."""
    shard = _limit_colocated_places(shard, k)
    ids, lat, lon = (shard[name].to_numpy() for name in ("place_id", "lat", "lon"))

    def to_table(cells: _Cells, level: int) -> pa.Table:
        offsets = pa.array(np.append(0, np.cumsum(cells.size)), pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[cells.members])
            for values in (ids, lat, lon)
        ]
        columns = [
            cells.group,
            (level * 2**DEPTH + cells.row) * 2**DEPTH + cells.col,
            *list_arrays,
        ]
        return pa.table(columns, names=["place_group", "cell", "ids", "lats", "lons"])

    groups, sizes = np.unique(shard["place_group"].to_numpy(), return_counts=True)
    cells = _Cells(
        groups, np.zeros_like(groups), np.zeros_like(groups), sizes, np.arange(len(ids))
    )
    places = _to_coordinate_axes(lat, lon, spherical)
    zero = np.zeros(1, np.int64)
    tables = [
        to_table(cells, UNBOUNDED),
        to_table(_Cells(zero, zero, zero, zero, zero[:0]), NOWHERE),
    ]
    on_border = np.tile(
        (np.minimum(lat, lon) < ORIGIN) | (np.maximum(lat, lon) >= ORIGIN + SPAN),
        (4, 1),
    )
    for level in range(DEPTH + 1):
        is_leaf = (cells.size <= LIST_LENGTH + 4 * (k - 1)) | (level == DEPTH)
        tables.append(to_table(cells.where(is_leaf), level))
        for place_mask, cell_mask in zip(
            on_border, _border_masks(cells, SPAN / 2**level)
        ):
            place_mask[cells.where(is_leaf & cell_mask).members] = True
        if is_leaf.all():
            break
        side = SPAN / 2 ** (level + 1)
        cells = _prune_candidates(
            _subdivide_cells(cells.where(~is_leaf), side, spherical),
            side,
            places,
            spherical,
            k,
        )
    tables.append(
        to_table(
            _build_outer_regions(shard["place_group"].to_numpy(), on_border), OUTSIDE
        )
    )
    return pa.concat_tables(tables)
