"""Spatial partitioning into tiles: grid buckets plus replicas of the outside events whose windows overlap them.

A tile contains every row that its own events must be compared with, so a single shuffle is enough. Tiles that
are too large for one task are handled separately by a distributed search (see ``ProximitySearch``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.sphere import (
    AXES,
    has_valid_coordinates,
    squared_chord_length,
)
from tremorlake.operators import box_trees
from tremorlake.operators.graph import summarize_components
from tremorlake.operators.grid import Grid
from tremorlake.operators.joins import count_keys, get_partition_count
from tremorlake.operators.proximity import with_spacetime_coordinates
from tremorlake.sources.scratch import materialize

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(box_trees)

# Maximum number of rows in a tile that is processed by a single task.
MAX_TILE_ROWS = 500_000


@dataclass(frozen=True)
class TiledRows:
    """Rows with a ``bucket`` and whether they are ``at_home`` there: those of ordinary tiles, and of crowded ones."""

    ordinary: DataFrame
    crowded: DataFrame | None
    tasks: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        grid: Grid,
        km: float | str,
        window_start: int,
        window_end: int | str,
        crowd: int,
    ) -> TiledRows:
        """Replicate each timestamped event to every bucket in its window, as in ``Grid.around``."""
        replicated = grid.around(
            grid.home(points).withColumnRenamed("bucket", "home"),
            km,
            window_start,
            window_end,
        )
        tiled = replicated.selectExpr("* EXCEPT (home)", "bucket = home AS at_home")
        row_count, oversized = count_keys(tiled, "bucket", crowd)
        num_partitions = get_partition_count(tiled.sparkSession, row_count)
        if oversized.is_empty:
            return cls(tiled, None, num_partitions)
        return cls(
            *(
                oversized.join_to(tiled, ["bucket"], how)
                for how in ("left_anti", "left_semi")
            ),
            num_partitions,
        )

    def partitioned(self, *columns: Column | str) -> DataFrame:
        """The ordinary tiles with position, time and ``columns``, each whole in one partition."""
        return self.ordinary.select(
            "bucket", "at_home", *AXES, "time", *columns
        ).repartition(self.tasks, "bucket")


@dataclass(frozen=True)
class EventLinker:
    """Links events that are at most ``km`` kilometers and ``window`` microseconds apart.

    If ``across`` is set, the events must also have different, non-null values in that column. ``crowd_links``
    returns the edges (a, b) between the nodes of events in tiles with more than ``crowd`` rows.
    """

    km: float
    window: int
    grid: Grid
    crowd_links: Callable[[DataFrame], DataFrame]
    crowd: int = MAX_TILE_ROWS
    across: str | None = None

    def describe_groups(
        self,
        events: DataFrame,
        columns: Sequence[str],
        aggregates: Mapping[str, Column],
        if_alone: Sequence[Column | str],
    ) -> DataFrame:
        """Return each event's id with ``aggregates`` over its component's ``columns``, or ``if_alone`` if unlinked.

        Events that share a ``node`` are always linked, and must be within linking distance. Each task computes
        the connected components within its tiles, so only those that cross a tile boundary need merging.
        """
        selected_columns = ["id", *columns]
        across_columns = [self.across] if self.across else []
        points = with_spacetime_coordinates(
            events,
            *(name for name in events.columns if name not in ("latitude", "longitude")),
        )
        tiles = TiledRows.of(
            points, self.grid, self.km, -self.window, self.window, self.crowd
        )
        partitioned = tiles.partitioned(
            *selected_columns,
            *across_columns,
            "node",
            squared_chord_length(self.km).alias("reach"),
        )
        singleton_exprs = [
            *selected_columns,
            "true AS at_home",
            "node AS piece",
            "node",
        ]
        schema = f"{events.select(*selected_columns).schema.toNullable().toDDL()}, at_home boolean, piece string, node string"
        label_components = partial(
            box_trees.label_pieces, self.window, self.across, selected_columns
        )
        local_components = materialize(
            partitioned.mapInArrow(label_components, schema), "tile-pieces"
        )
        home_rows = local_components.where("at_home")
        oversized_edges = None
        if tiles.crowded is not None:
            oversized_rows = materialize(
                tiles.crowded.where("at_home").select(*points.columns), "crowds"
            )
            home_rows = home_rows.union(oversized_rows.selectExpr(*singleton_exprs))
            oversized_edges = self.crowd_links(oversized_rows)

        replicas = (
            local_components.where("NOT at_home")
            .selectExpr("node", "piece AS a")
            .distinct()
        )
        edges = (
            replicas.join(home_rows.selectExpr("node", "piece AS b").distinct(), "node")
            .select("a", "b")
            .distinct()
        )
        if oversized_edges is not None:
            edges = edges.union(oversized_edges)
        untiled = events.where(
            ~(has_valid_coordinates() & col("date_time").isNotNull()).eqNullSafe(True)
        )
        linked = home_rows.where("piece IS NOT NULL").union(
            materialize(untiled.selectExpr(*singleton_exprs), "untiled")
        )
        summarized = summarize_components(
            linked.selectExpr(*selected_columns, "piece AS node"), edges, aggregates
        )
        return summarized.union(
            home_rows.where("piece IS NULL").select("id", *if_alone)
        )
