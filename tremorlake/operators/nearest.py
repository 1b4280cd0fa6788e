"""An exact nearest-neighbour join between any number of points and a gazetteer.

The gazetteer is indexed into quadtree cells, each with a short list of candidate nearest places. Points
are equi-joined to their cell and compared only with its candidates, entirely inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    when,
)

from tremorlake.functions.numbers import is_finite
from tremorlake.functions.sphere import great_circle_sql, has_valid_coordinates
from tremorlake.operators import place_cells
from tremorlake.operators.joins import BROADCAST_BYTES, salted_join, size_aggregates
from tremorlake.operators.place_cells import (
    DEPTH,
    FAR,
    NOWHERE,
    ORIGIN,
    OUTSIDE,
    SPAN,
    UNBOUNDED,
    list_candidates,
)
from tremorlake.sources.scratch import materialize

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(place_cells)

# Maximum number of places indexed per task, and the limit for broadcasting the index (about 330 bytes per place).
SHARD_PLACES = 250_000

_CELLS = "place_group long, cell long, ids array<long>, lats array<double>, lons array<double>"
_SQUARED_DEGREES = (
    "(latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)"
)


@dataclass(frozen=True)
class PlaceIndex:
    """A spatial index over a gazetteer, used for nearest-neighbour joins."""

    cells: DataFrame
    shards: int
    place_bytes: int
    spherical: bool
    k: int
    grouped: bool

    @classmethod
    def build(
        cls,
        places: DataFrame,
        *,
        spherical: bool = False,
        k: int = 1,
        grouped: bool = False,
        shard_places: int = SHARD_PLACES,
    ) -> PlaceIndex:
        """Index ``places`` (place_id, lat, lon) for ``k``-nearest-neighbour search; ties go to the lower place_id.

        Distance is Euclidean in raw degrees without wraparound, or great-circle in km if ``spherical`` is
        set. If ``grouped`` is set, places and points need a numeric ``place_group`` column, and each point
        is matched only within its own group.
        """
        place_count, place_bytes = places.agg(*size_aggregates(places.schema)).first()
        num_shards = math.ceil(place_count / shard_places)

        def index_shard(shard: pa.Table) -> pa.Table:
            return list_candidates(shard, spherical, k)

        cells = (
            places.selectExpr(
                f"pmod(xxhash64(place_id), {max(num_shards, 1)}) AS shard",
                f"bigint({'place_group' if grouped else 0}) AS place_group",
                "bigint(place_id) AS place_id",
                "double(lat) AS lat",
                "double(lon) AS lon",
            )
            .repartition(max(num_shards, 1), "shard")
            .groupBy("shard")
            .applyInArrow(index_shard, _CELLS)
            .toDF("_group", "_cell", "_ids", "_lats", "_lons")
        )
        return cls(cells, num_shards, place_bytes, spherical, k, grouped)

    def stored(self) -> PlaceIndex:
        """Return a materialized copy of the index, for jobs that reuse it."""
        return replace(self, cells=materialize(self.cells, "place-cells"))

    def join_nearest(
        self,
        points: DataFrame,
        place_details: DataFrame,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join each point to its ``k`` nearest places, adding place_rank, distance and the ``place_details`` columns.

        ``place_details`` must have one row per place_id. A point yields a single row with null place columns if
        ``condition`` is not met, latitude or longitude is missing, there are no places, or ``place_group`` is
        null. Callers must set ``place_group`` to null for points whose group has no places.
        """
        should_search = is_finite("latitude") & is_finite("longitude")
        if condition is not None:
            should_search &= condition
        if self.grouped:
            should_search &= F.col("place_group").isNotNull()
        search = self._search_in_place if self.shards == 1 else self._search_by_shuffle
        return (
            search(points, should_search)
            .selectExpr("*", "posexplode_outer(_closest) AS (_position, _place)")
            .selectExpr(
                "* EXCEPT (_closest, _position, _place)",
                "_position + 1 AS place_rank",
                "_place.place_id",
                f"{'_place.measure' if self.spherical else 'sqrt(_place.measure)'} AS distance",
            )
            .join(self.gazetteer_side(place_details), "place_id", "left")
        )

    def gazetteer_side(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with at most one row per indexed place, if the gazetteer is small enough."""
        return (
            broadcast(rows)
            if self.shards <= 1 and self.place_bytes <= BROADCAST_BYTES
            else rows
        )

    @property
    def _cell_key(self) -> list[str]:
        return ["_cell", "_group"] if self.grouped else ["_cell"]

    def _search_in_place(self, points: DataFrame, should_search: Column) -> DataFrame:
        """Search by broadcasting the index. Points aren't shuffled, so spatial skew has no effect."""
        candidates = self._at_every_level(points, should_search).join(
            broadcast(self.cells), self._cell_key
        )
        return candidates.withColumn("_closest", self._closest_listed()).drop(
            *self.cells.columns
        )

    def _search_by_shuffle(self, points: DataFrame, should_search: Column) -> DataFrame:
        """Search every shard for each distinct point, then join the overall top ``k`` back to the points."""
        keys = ["latitude", "longitude", *(["place_group"] if self.grouped else [])]
        point_cells = self._at_every_level(
            points.where(should_search).select(*keys).distinct(), lit(True)
        )
        candidates = salted_join(
            point_cells, self.cells.hint("merge"), self._cell_key, "inner"
        )
        top_k = F.slice(
            sort_array(flatten(collect_list(self._closest_listed()))), 1, self.k
        )
        joined = salted_join(
            points, candidates.groupBy(*keys).agg(top_k.alias("_closest")), keys, "left"
        )
        return joined.withColumn("_closest", when(should_search, F.col("_closest")))

    def _at_every_level(self, points: DataFrame, should_search: Column) -> DataFrame:
        """Explode each point into its ``_cell`` at every quadtree level. Each shard contains exactly one of them."""
        row, col = (
            f"({name} - {ORIGIN}D) / {SPAN}D * {2**DEPTH}"
            for name in ("latitude", "longitude")
        )
        in_root_cell = expr(
            f"least({row}, {col}) >= 0 AND greatest({row}, {col}) < {2**DEPTH}"
        )
        in_grid = should_search & (
            has_valid_coordinates() if self.spherical else in_root_cell
        )
        near_grid = should_search & expr(
            "false"
            if self.spherical
            else f"greatest(abs(latitude), abs(longitude)) <= {FAR}D"
        )

        def to_grid_index(position: str) -> Column:
            region = expr(f"int({position} >= 0) + int({position} >= {2**DEPTH})")
            return (
                when(in_grid, expr(f"floor({position})"))
                .when(near_grid, region)
                .otherwise(0)
            )

        top_level = (
            when(in_grid, 0)
            .when(near_grid, OUTSIDE)
            .when(should_search, UNBOUNDED)
            .otherwise(NOWHERE)
        )
        grid_columns = {
            "_row": to_grid_index(row),
            "_col": to_grid_index(col),
            "_top": top_level,
        }
        shift = f"if(_level < 0, 0, {DEPTH} - _level)"
        cell_id = f"_level * {4**DEPTH}L + shiftright(_row, {shift}) * {2**DEPTH} + shiftright(_col, {shift})"
        if self.grouped:
            points = points.withColumn(
                "_group",
                when(should_search, F.col("place_group")).otherwise(0).cast("long"),
            )
        return (
            points.withColumns(grid_columns)
            .selectExpr(
                "*",
                f"explode(if(_top = 0, sequence(0, {DEPTH}), array(_top))) AS _level",
            )
            .selectExpr("* EXCEPT (_row, _col, _top, _level)", f"{cell_id} AS _cell")
        )

    def _closest_listed(self) -> Column:
        """Return the ``k`` nearest candidates in a point's cell as (measure, place_id), or null if there are none."""
        distance = (
            great_circle_sql("latitude", "longitude", "lat", "lon")
            if self.spherical
            else _SQUARED_DEGREES
        )
        candidates = (
            f"arrays_zip(zip_with(_lats, _lons, (lat, lon) -> {distance}), _ids)"
        )
        closest = (
            f"array(array_min({candidates}))"
            if self.k == 1
            else f"slice(sort_array({candidates}), 1, {self.k})"
        )
        return expr(
            f"if(size(_ids) > 0, cast({closest} AS array<struct<measure double, place_id long>>), NULL)"
        )
