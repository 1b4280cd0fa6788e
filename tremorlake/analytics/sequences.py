"""Earthquake sequence analysis: aftershocks, declustering, trigger chains and spatiotemporal clustering."""

from __future__ import annotations

from functools import partial
from operator import ge, gt, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tremorlake.functions.events import MAX_PLAUSIBLE_MAGNITUDE
from tremorlake.functions.numbers import sum_or_zero
from tremorlake.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    chord_length,
    squared_chord_length,
)
from tremorlake.functions.times import DAY, time_bucket
from tremorlake.operators.box_trees import find_mainshocks
from tremorlake.operators.graph import find_roots
from tremorlake.operators.grid import Grid
from tremorlake.operators.joins import salted_join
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
from tremorlake.operators.ranking import number
from tremorlake.operators.tiles import MAX_TILE_ROWS, EventLinker, TiledRows
from tremorlake.sources.scratch import materialize

# Approximate extent of a typical aftershock window. It only tunes the search's bounding boxes, not the results.
_TYPICAL_WINDOW = dict.fromkeys(AXES, chord_length(30.0)) | {
    "time": 30 * DAY,
    "magnitude": 2.0,
}


def aftershock_counts(
    events: DataFrame,
    *,
    min_magnitude: float = 6.0,
    km: float = 100.0,
    days: int = 30,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Summarize the smaller, later events near each large event: total count, first-day count and max magnitude."""
    magnitude = col("magnitude")
    time = col("time")
    located = with_spacetime_coordinates(events, "id", "magnitude")
    mainshocks = located.where(magnitude >= min_magnitude)
    periods = (
        struct(lit(since).cast("long").alias("since"), lit(until).alias("until"))
        for since, until in ((0, DAY), (DAY, days * DAY))
    )
    since, until = col("since"), col("until")
    grid = Grid(2 * km, days * DAY)
    conditions = [
        BoundCondition("time", gt, time + since),
        BoundCondition("time", le, time + until),
        BoundCondition("magnitude", lt, magnitude),
    ]
    period_totals = ProximitySearch(squared_chord_length(km), conditions, crowd).totals(
        grid.around(
            mainshocks.select("*", inline(array(*periods))), km, "since", "until"
        ),
        grid.home(located).select(
            "bucket", *AXES, "time", "magnitude", lit(1).cast("long").alias("events")
        ),
        by=["id", "since"],
        measures={"events": F.sum, "magnitude": F.max},
    )
    return (
        mainshocks.join(
            period_totals.withColumnRenamed("magnitude", "largest"), "id", "left"
        )
        .groupBy("id", "magnitude")
        .agg(
            sum_or_zero("events").alias("aftershock_count"),
            sum_or_zero(when(since == 0, col("events"))).alias("first_day_count"),
            F.max("largest").alias("largest_aftershock"),
        )
    )


def aftershock_window_km(magnitude: Column) -> Column:
    """Return the aftershock window radius in km, following Gardner and Knopoff (1974)."""
    return F.pow(10, 0.1238 * magnitude + 0.983)


def aftershock_window_days(magnitude: Column) -> Column:
    """Return the aftershock window duration in days, following Gardner and Knopoff (1974)."""
    return F.pow(
        10,
        when(magnitude >= 6.5, 0.032 * magnitude + 2.7389).otherwise(
            0.5409 * magnitude - 0.547
        ),
    )


def _with_id_for_rank(df: DataFrame, rank_col: str, ranked: DataFrame) -> DataFrame:
    """Add ``<rank_col>_id``, the id of the event with that rank. Salted, as a major quake can be a hot join key."""
    return salted_join(
        df,
        ranked.selectExpr(f"rank AS {rank_col}", f"id AS {rank_col}_id"),
        [rank_col],
        "left",
    )


def decluster(events: DataFrame, *, crowd: int = MAX_TILE_ROWS) -> DataFrame:
    """Flag events outside every larger event's window as independent; assign the rest their largest mainshock."""
    magnitude = col("magnitude")
    located = with_spacetime_coordinates(
        events.where(magnitude <= MAX_PLAUSIBLE_MAGNITUDE), "id", "magnitude"
    )
    windows = located.withColumns(
        {
            "km": aftershock_window_km(magnitude),
            "length": floor(aftershock_window_days(magnitude) * DAY),
        }
    )
    windows = windows.withColumns(
        {"reach": squared_chord_length(col("km")), "end": col("time") + col("length")}
    )
    tiles = TiledRows.of(windows, Grid(300.0, 512 * DAY), "km", 0, "length", crowd)
    undated = located.where("time IS NULL").selectExpr(
        "id", "true AS independent", "nullif(id, id) AS mainshock_id"
    )
    partitioned = tiles.partitioned("id", "magnitude", "reach", "end")
    declustered = partitioned.mapInArrow(
        partial(find_mainshocks, _TYPICAL_WINDOW), undated.schema.toNullable()
    ).union(undated)
    return (
        declustered
        if tiles.crowded is None
        else declustered.union(
            _decluster_dense_tiles(tiles.crowded, min(crowd, MAX_BUCKET_SIZE))
        )
    )


def _decluster_dense_tiles(tiles: DataFrame, crowd: int) -> DataFrame:
    """Decluster the events in tiles that are too large for a single task."""
    magnitude = col("magnitude")
    time = col("time")
    ranked = number(tiles, magnitude.desc(), "time", "id")
    home_events = ranked.where("at_home")
    columns = ["bucket", *AXES, "time", "magnitude", "rank"]
    conditions = [
        BoundCondition("magnitude", gt, magnitude),
        BoundCondition("time", le, time),
        BoundCondition("end", ge, time),
    ]
    matches = ProximitySearch("reach", conditions, crowd).first(
        home_events.select(*columns),
        ranked.select(*columns, "reach", "end"),
        by=["rank"],
    )
    assignments = materialize(
        home_events.join(matches, "rank", "left").selectExpr(
            "id", "found AS mainshock"
        ),
        "mainshocks",
    )
    return _with_id_for_rank(assignments, "mainshock", ranked).selectExpr(
        "id", "mainshock IS NULL AS independent", "mainshock_id"
    )


def independent_events(events: DataFrame, declustered: DataFrame) -> DataFrame:
    """Return the catalog with aftershocks removed."""
    return events.join(declustered.where("independent"), "id", "left_semi")


def trigger_chains(
    events: DataFrame, *, km: float = 50.0, days: int = 7, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Assign each event the most recent larger event nearby as its parent, and resolve each chain to its root."""
    magnitude = col("magnitude")
    time = col("time")
    ranked = number(
        with_spacetime_coordinates(events, "id", "magnitude"),
        time.desc(),
        magnitude.desc(),
        "id",
    )
    grid = Grid(3 * km, 2 * days * DAY)
    columns = ["bucket", *AXES, "time", "magnitude", "rank"]
    conditions = [
        BoundCondition("time", lt, time),
        BoundCondition("time", ge, time - days * DAY),
        BoundCondition("magnitude", gt, magnitude),
    ]
    parents = ProximitySearch(
        squared_chord_length(km), conditions, crowd, slice_by="time"
    ).first(
        grid.around(ranked, km, -days * DAY, 0).select(*columns),
        grid.home(ranked).select(*columns),
        by=["rank"],
    )
    forest = ranked.join(parents, "rank", "left").selectExpr(
        "id", "rank AS node", "found AS parent"
    )
    chains = find_roots(materialize(forest, "parents"))
    chains_with_ids = _with_id_for_rank(
        _with_id_for_rank(chains, "parent", ranked), "root", ranked
    )
    return chains_with_ids.selectExpr(
        "id", "parent_id", "root_id", "steps AS generation"
    )


def sequence_clusters(
    events: DataFrame, *, km: float = 25.0, pause: int = DAY, crowd: int = MAX_TILE_ROWS
) -> DataFrame:
    """Cluster events at most ``km`` and ``pause`` microseconds apart into sequences, keyed by their first event's id.

    Events are first grouped into *microclusters*: space-time cells small enough that all their events are
    linked. Only microclusters are then connected, and a single linked pair of events is enough to connect two.
    """
    microclustered = with_spacetime_coordinates(
        events, "id", "magnitude", "date_time"
    ).withColumn("node", dense_cell_key(km, pause))
    aggregations = {
        "sequence_id": expr("min(struct(date_time, id)).id"),
        "sequence_size": count("*"),
        "sequence_max": F.max("magnitude"),
    }
    find_dense_tile_edges = partial(
        _find_microcluster_edges,
        km=km,
        pause=pause,
        crowd=min(crowd, DENSE_CELL_THRESHOLD),
    )
    return EventLinker(
        km, pause, Grid(40 * km, 32 * pause), find_dense_tile_edges, crowd
    ).describe_groups(
        microclustered.drop(*AXES, "time"),
        ["magnitude", "date_time"],
        aggregations,
        if_alone=["id", lit(1), "magnitude"],
    )


def _find_microcluster_edges(
    located: DataFrame, km: float, pause: int, crowd: int
) -> DataFrame:
    """Return the edges (a, b) between microclusters in tiles that are too large for a single task."""
    candidate_pairs = materialize(
        _find_candidate_microcluster_pairs(located, km, pause), "close-knots"
    )
    events_to_check = salted_join(
        located.withColumnRenamed("node", "a"),
        candidate_pairs.where("NOT certain"),
        ["a"],
        "inner",
    )
    confirmed_pairs = ProximitySearch(
        squared_chord_length(km),
        [BoundCondition("time", le, col("time") + pause)],
        crowd,
    ).witnessed(
        events_to_check.selectExpr(
            "id", "a", "b", "xxhash64(b) AS bucket", *AXES, "time"
        ),
        located.selectExpr("xxhash64(node) AS bucket", *AXES, "time"),
        by=["a", "b"],
    )
    return (
        candidate_pairs.where("certain")
        .select("a", "b")
        .union(confirmed_pairs.select("a", "b"))
    )


def _find_candidate_microcluster_pairs(
    located: DataFrame, km: float, pause: int
) -> DataFrame:
    """Return the microcluster pairs (a, b) whose bounding boxes allow a link, with ``certain`` if they guarantee it.

    b is in the same time slot as a or a later one. The number of microclusters per bucket is bounded, regardless
    of how many events they contain.
    """
    squared_diagonal_sql = " + ".join(
        f"pow(max_{axis} - min_{axis}, 2)" for axis in AXES
    )
    # Linked centres are at most the link distance plus half of each box's diagonal apart, and no diagonal exceeds km.
    microclusters = compute_dense_cell_bounds(located, "node").withColumns(
        {
            "km": expr(
                f"1.01 * ({1.5 * km} + sqrt({squared_diagonal_sql}) * {EARTH_RADIUS_KM / 2})"
            ),
            "time": col("min_time"),
            "slot": time_bucket("min_time", pause),
            "until": col("max_time") - col("min_time") + pause,
        }
    )
    axis_gaps = [
        f"a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}" for axis in AXES
    ]
    min_squared_distance = expr(
        " + ".join(f"pow(greatest({gap}, 0), 2)" for gap in axis_gaps)
    )
    max_squared_distance = expr(
        " + ".join(f"pow(least({gap}), 2)" for gap in axis_gaps)
    )
    grid = Grid(10 * km, 4 * pause)
    return (
        grid.around(microclusters, "km", 0, "until")
        .alias("a")
        .join(grid.home(microclusters).hint("merge").alias("b"), "bucket")
        .where("(a.slot, a.node) < (b.slot, b.node)")
        .where(
            (col("b.min_time") - col("a.max_time") <= pause)
            & (min_squared_distance <= squared_chord_length(km))
        )
        .select("a.node", "b.node", max_squared_distance <= squared_chord_length(km))
        .toDF("a", "b", "certain")
    )
