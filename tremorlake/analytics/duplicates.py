"""Detect and merge earthquakes stored under multiple keys due to revisions or reports from different networks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import ge, gt, le, lt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tremorlake.functions.events import magnitude_class
from tremorlake.functions.sphere import AXES, great_circle_km, squared_chord_length
from tremorlake.functions.times import SECOND
from tremorlake.operators.graph import sparsify_edges
from tremorlake.operators.grid import Grid
from tremorlake.operators.joins import measure
from tremorlake.operators.knots import (
    DENSE_CELL_THRESHOLD,
    compute_dense_cell_bounds,
    dense_cell_key,
)
from tremorlake.operators.proximity import (
    MAX_BUCKET_SIZE,
    BoundCondition,
    ProximitySearch,
    with_spacetime_coordinates,
)
from tremorlake.operators.tiles import MAX_TILE_ROWS, EventLinker
from tremorlake.sources.scratch import materialize

ORIGIN_COLUMNS = ("date_time", "latitude", "longitude")

# Maximum distance and time difference between two networks' solutions for the same earthquake.
SAME_QUAKE_KM, SAME_QUAKE_TIME = 25.0, 60 * SECOND
_GRID = Grid(10 * SAME_QUAKE_KM, 30 * SAME_QUAKE_TIME)
_MICROCLUSTER_GRID = Grid(4 * SAME_QUAKE_KM, 4 * SAME_QUAKE_TIME)
_TILE_GRID = Grid(80 * SAME_QUAKE_KM, 240 * SAME_QUAKE_TIME)

# Microclusters with at most this many solutions have their pairs enumerated directly.
_SPARSE_MICROCLUSTER_SIZE = 8

# Express "a different network" as two net_no ranges: below and above the event's own value.
_OTHER_NETWORK_RANGES_SQL = (
    f"stack(2, {-(2**63)}L, net_no, net_no, {2**63 - 1}L) AS (after, before)"
)


def find_magnitude_revisions(events: DataFrame) -> DataFrame:
    """Return origins stored with multiple magnitudes, flagging those that span a magnitude class boundary."""
    min_magnitude = F.min("magnitude")
    max_magnitude = F.max("magnitude")
    return (
        events.groupBy(*ORIGIN_COLUMNS)
        .agg(
            count("*").alias("event_count"),
            count_distinct("magnitude").alias("magnitude_count"),
            min_magnitude.alias("min_magnitude"),
            max_magnitude.alias("max_magnitude"),
            (magnitude_class(min_magnitude) != magnitude_class(max_magnitude)).alias(
                "class_changed"
            ),
        )
        .where(col("magnitude_count") > 1)
    )


def _select_solutions(events: DataFrame, *columns: str) -> DataFrame:
    """Select located events with a non-null network, adding the hash ``net_no`` to order networks arbitrarily."""
    return with_spacetime_coordinates(
        events.where(col("net").isNotNull()), *columns, xxhash64("net").alias("net_no")
    )


def _same_quake_search(crowd: int, *conditions: BoundCondition) -> ProximitySearch:
    time = col("time")
    time_bounds = BoundCondition("time", ge, time - SAME_QUAKE_TIME), BoundCondition(
        "time", le, time + SAME_QUAKE_TIME
    )
    return ProximitySearch(
        squared_chord_length(SAME_QUAKE_KM),
        [*conditions, *time_bounds],
        crowd,
        slice_by="net_no",
    )


def _expand_to_neighbor_cells(solutions: DataFrame) -> DataFrame:
    return _GRID.around(solutions, SAME_QUAKE_KM, -SAME_QUAKE_TIME, SAME_QUAKE_TIME)


def _later_networks_search(crowd: int) -> ProximitySearch:
    """Build a search matching only higher ``net_no`` values, which finds each cross-network pair exactly once."""
    return _same_quake_search(crowd, BoundCondition("net_no", gt, col("net_no")))


def _other_networks_search(crowd: int) -> ProximitySearch:
    """Build a search across all other networks, for probe rows expanded with ``_OTHER_NETWORK_RANGES_SQL``."""
    return _same_quake_search(
        crowd,
        BoundCondition("net_no", gt, col("after")),
        BoundCondition("net_no", lt, col("before")),
    )


def aggregate_partner_magnitudes(
    events: DataFrame,
    partners: DataFrame,
    by: Sequence[str],
    *,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Aggregate the ``cross_network_pairs`` matches between two sets of events without materializing the pairs.

    Groups ``events`` by the ``by`` columns and returns the match count (``pairs``) along with the sum (``total``),
    minimum (``lowest``) and maximum (``highest``) of the matched partners' magnitudes.
    """
    aggregations = {"pairs": F.sum, "total": F.sum, "lowest": F.min, "highest": F.max}
    input_columns = dict.fromkeys(aggregations, col("magnitude")) | {
        "pairs": lit(1).cast("long")
    }
    return _other_networks_search(crowd).totals(
        _expand_to_neighbor_cells(_select_solutions(events, "id", *by)).selectExpr(
            "*", _OTHER_NETWORK_RANGES_SQL
        ),
        _GRID.home(
            _select_solutions(partners.withColumns(input_columns), *aggregations)
        ),
        by=by,
        measures=aggregations,
    )


def cross_network_pairs(
    events: DataFrame, *columns: str, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs of events that are likely the same earthquake located by two different networks.

    Each row has ``seconds_apart``, ``distance_km``, and the id and ``columns`` of both events with the suffixes
    ``_a`` and ``_b``. Pairs are ordered so that ``id_a`` sorts first.
    """
    column_names = ("id", *columns)
    left = struct(*column_names)
    right = struct(*(f"member.{name}" for name in column_names))
    ordered_pair = {"a": least(left, right), "b": greatest(left, right)}
    solutions = _select_solutions(events, *column_names)
    pairs = _later_networks_search(crowd).pairs(
        _expand_to_neighbor_cells(solutions), _GRID.home(solutions), "id"
    )
    return pairs.select(
        *(
            event[name].alias(f"{name}_{side}")
            for name in column_names
            for side, event in ordered_pair.items()
        ),
        (F.abs(col("member.time") - col("time")) / SECOND)
        .cast("long")
        .alias("seconds_apart"),
        great_circle_km(
            "latitude", "longitude", "member.latitude", "member.longitude"
        ).alias("distance_km"),
    )


def duplicate_links(origins: DataFrame, crowd: int = MAX_BUCKET_SIZE) -> DataFrame:
    """Return edges (a, b) connecting the ``node`` values of the same earthquake, roughly one edge per node.

    All solutions in a microcluster (the ``knot`` column) with at least two networks are transitively connected.
    A dense multi-network microcluster is therefore contracted to one node, and a single matching pair is enough
    to link it to another microcluster or a nearby solution. A single-network microcluster has no internal edges,
    so its solutions remain separate nodes.
    """
    solutions = _select_solutions(
        materialize(
            origins.select("node", *ORIGIN_COLUMNS, "net").distinct(), "solutions"
        ),
        "node",
    )
    keyed_solutions = solutions.withColumn(
        "knot", dense_cell_key(SAME_QUAKE_KM, SAME_QUAKE_TIME)
    )
    aggregations = map(expr, ("count(*) AS size", "min(net_no) < max(net_no) AS mixed"))
    dense_cells = measure(
        compute_dense_cell_bounds(keyed_solutions, "knot", *aggregations).where(
            col("size") > _SPARSE_MICROCLUSTER_SIZE
        )
    )
    if dense_cells.is_empty:
        return _later_networks_search(crowd).links(
            _expand_to_neighbor_cells(solutions), _GRID.home(solutions), "node"
        )

    crowd = min(crowd, DENSE_CELL_THRESHOLD)
    microclusters = dense_cells.where(col("mixed"))
    clustered = microclusters.join_to(keyed_solutions, ["knot"], "left_semi")
    unclustered = materialize(
        microclusters.join_to(keyed_solutions, ["knot"], "left_anti").drop("knot"),
        "loose",
    )
    unclustered_edges = sparsify_edges(
        _later_networks_search(crowd).links(
            _expand_to_neighbor_cells(unclustered), _GRID.home(unclustered), "node"
        )
    )
    return unclustered_edges.union(clustered.select("node", "knot")).union(
        _edges_to_microclusters(unclustered, clustered, microclusters.rows, crowd)
    )


def _edges_to_microclusters(
    unclustered: DataFrame, clustered: DataFrame, microclusters: DataFrame, crowd: int
) -> DataFrame:
    """Return one edge to each microcluster from every matching unclustered solution or lower-keyed microcluster."""
    # Every member is within half the match distance of its microcluster's centre, hence the wider search radius.
    neighbor_cells = _MICROCLUSTER_GRID.around(
        microclusters.withColumn("time", col("min_time")),
        1.51 * SAME_QUAKE_KM,
        -SAME_QUAKE_TIME,
        2 * SAME_QUAKE_TIME,
    )
    members = clustered.selectExpr("xxhash64(knot) AS bucket", *AXES, "time", "net_no")
    clustered_probes = clustered.withColumns(
        {"node": col("knot"), "is_knot": lit(True)}
    ).drop("knot")
    probes = _MICROCLUSTER_GRID.home(
        unclustered.withColumn("is_knot", lit(False)).unionByName(clustered_probes)
    )
    squared_bbox_distance = expr(
        " + ".join(
            f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
            for axis in AXES
        )
    )
    candidates = (
        measure(neighbor_cells.drop("latitude", "longitude", "time"))
        .join_to(probes, ["bucket"])
        .where(
            expr("NOT is_knot OR node < knot")
            & (squared_bbox_distance <= squared_chord_length(SAME_QUAKE_KM))
        )
        .where(
            col("time").between(
                col("min_time") - SAME_QUAKE_TIME, col("max_time") + SAME_QUAKE_TIME
            )
        )
        .selectExpr(
            "node",
            "knot",
            "xxhash64(knot) AS bucket",
            *AXES,
            "time",
            _OTHER_NETWORK_RANGES_SQL,
        )
    )
    return _other_networks_search(crowd).witnessed(
        candidates, members, by=["node", "knot"]
    )


def merge_duplicates(events: DataFrame, *, crowd: int = MAX_TILE_ROWS) -> DataFrame:
    """Group all solutions of an earthquake and prefer the one with the most stations, breaking ties by lowest id.

    Events with the same origin share one graph node, so any number of exact duplicates adds no edges.
    """
    # Adding zero normalises -0.0 to 0.0.
    origins = events.withColumn(
        "node", expr("concat_ws(' ', date_time, latitude + 0, longitude + 0)")
    )
    preferred_id = expr(
        "min(struct(nst IS NULL AS unknown, -bigint(nst) AS fewer, id)).id"
    )
    aggregations = {"preferred_id": preferred_id, "group_size": count("*")}
    link_dense_tiles = partial(duplicate_links, crowd=min(crowd, MAX_BUCKET_SIZE))
    return EventLinker(
        SAME_QUAKE_KM,
        SAME_QUAKE_TIME,
        _TILE_GRID,
        link_dense_tiles,
        crowd,
        across="net",
    ).describe_groups(
        origins.select("id", "nst", "net", "node", *ORIGIN_COLUMNS),
        ["nst"],
        aggregations,
        if_alone=["id", lit(1)],
    )


def preferred_events(events: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Deduplicate the catalog, keeping only the preferred event for each earthquake."""
    return events.join(
        duplicate_groups.where(col("id") != col("preferred_id")), "id", "left_anti"
    )
