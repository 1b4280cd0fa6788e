"""Streaming monitors over the report stream: alerts, sliding-window counts, swarms and aftershock pairs.

Each monitor counts an event exactly once, regardless of duplicate or late-arriving reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, window

from tremorlake.functions.events import STRONG_FROM
from tremorlake.functions.sphere import great_circle_km, has_valid_coordinates
from tremorlake.functions.times import HOUR, MINUTE, epoch_micros
from tremorlake.operators import bursts
from tremorlake.operators.cleaning import filter_valid_reports, with_id
from tremorlake.operators.country_stats import with_magnitude_class
from tremorlake.operators.grid import Grid
from tremorlake.operators.joins import measure
from tremorlake.operators.nearest import PlaceIndex
from tremorlake.schemas import DOUBLE, LONG, NATURAL_KEY, TEXT, TIME, build_schema
from tremorlake.sources.parquet import read_parquet
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import KeyedTable
from tremorlake.streaming.batch_folders import BatchFolders
from tremorlake.streaming.runner import StreamJob, foreach_batch_with_cleanup

ALERTS = build_schema(
    id=TEXT,
    magnitude=DOUBLE,
    event_time=TIME,
    latitude=DOUBLE,
    longitude=DOUBLE,
    place_id=LONG,
    place_name=TEXT,
    cc=TEXT,
    report_id=LONG,
)
WINDOWS = build_schema(
    window_start=TIME, mag_class=TEXT, event_count=LONG, max_magnitude=DOUBLE
)


def deduplicate_events(valid_reports: DataFrame) -> DataFrame:
    """Return one row per natural key, with the id of one of the event's reports.

    Streaming deduplication has no map-side combine, so a frequently resent event would skew a single task.
    Each task therefore deduplicates its own rows before the shuffle.
    """
    # The state store compares keys as bytes; adding zero normalizes -0.0 to 0.0.
    normalized_coords = {"north": col("latitude") + 0.0, "east": col("longitude") + 0.0}
    dedup_key = ["magnitude", "date_time", *normalized_coords]

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(dedup_key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(dedup_key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    keyed_df = valid_reports.select(*NATURAL_KEY, "report_id").withColumns(
        normalized_coords
    )
    return (
        keyed_df.mapInArrow(drop_local_duplicates, keyed_df.schema)
        .dropDuplicates(dedup_key)
        .drop(*normalized_coords)
    )


def strong_event_alerts(
    reports: DataFrame, places: DataFrame, alerts_path: str
) -> StreamJob:
    """Append one alert per Strong event when it is first reported, enriched with the nearest place."""
    alert_sink = BatchFolders(reports.sparkSession, alerts_path, ALERTS)
    place_index = PlaceIndex.build(places).stored()
    place_details = places.select("place_id", col("name").alias("place_name"), "cc")
    strong_events = with_id(
        deduplicate_events(
            filter_valid_reports(reports.where(col("magnitude") >= STRONG_FROM))
        )
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alert_sink.append(
            place_index.join_nearest(batch_df, place_details).withColumnRenamed(
                "date_time", "event_time"
            ),
            batch_id,
        )

    return StreamJob(
        reports.sparkSession,
        foreach_batch_with_cleanup(strong_events, write_alerts),
        alert_sink.read,
    )


def sliding_activity(
    reports: DataFrame,
    table_name: str,
    *,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Maintain event counts per sliding window and magnitude class. Each batch upserts only the changed windows."""
    table = KeyedTable(
        reports.sparkSession, table_name, WINDOWS, ("window_start", "mag_class")
    ).create()
    counts = (
        with_magnitude_class(deduplicate_events(filter_valid_reports(reports)))
        .groupBy(window("date_time", window_duration, slide_duration), "mag_class")
        .agg(count("*").alias("event_count"), F.max("magnitude").alias("max_magnitude"))
        .withColumn("window_start", col("window.start"))
    )

    def upsert_counts(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return StreamJob(
        reports.sparkSession,
        foreach_batch_with_cleanup(counts, upsert_counts, table).outputMode("update"),
        table.read,
    )


def swarm_sessions(
    reports: DataFrame, table_name: str, *, pause: int = 6 * HOUR, min_events: int = 3
) -> StreamJob:
    """Sessionize events into bursts per one-degree cell, with a session gap of ``pause`` microseconds.

    A late event can merge two bursts, so no burst is ever final and the table also stores those below ``min_events``.
    Each batch merges its events with the stored bursts in their cells and upserts only the bursts that change.
    """
    table = KeyedTable(
        reports.sparkSession,
        table_name,
        bursts.BURSTS_SCHEMA,
        (*bursts.CELL_KEYS, "first_time"),
    ).create()

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be consumed, because that is what updates the deduplication state.
        partial_bursts = materialize(
            bursts.build_partial_bursts(batch_df, pause), "fragments"
        )
        if batch_id == 0:
            table.replace(
                bursts.merge_bursts(partial_bursts.limit(0), partial_bursts, pause),
                notes={"batch": batch_id},
            )
        elif batch_id > table.notes["batch"]:
            cells = measure(partial_bursts.select(*bursts.CELL_KEYS).distinct())
            changed_bursts = materialize(
                bursts.merge_bursts(
                    cells.join_to(table.read(), bursts.CELL_KEYS, "left_semi"),
                    partial_bursts,
                    pause,
                )
            )
            superseded_keys = changed_bursts.select(
                *bursts.CELL_KEYS, explode("absorbed").alias("first_time")
            )
            table.upsert(
                changed_bursts, deleted=superseded_keys, notes={"batch": batch_id}
            )

    writer = foreach_batch_with_cleanup(
        deduplicate_events(
            filter_valid_reports(reports.where(has_valid_coordinates()))
        ),
        upsert_bursts,
        table,
    )
    return StreamJob(
        reports.sparkSession,
        writer,
        lambda: table.read().where(col("event_count") >= min_events),
    )


def aftershock_pairs(
    reports: DataFrame,
    pairs_path: str,
    *,
    km: float = 50.0,
    max_delay: int = HOUR,
    num_salts: int = 16,
) -> StreamJob:
    """Pair each Strong event with smaller nearby events that soon follow it, appending a pair once both are reported.

    To limit skew, each space-time bucket is salted over ``num_salts`` join keys, and the rare Strong events
    are replicated to every salt.
    """
    spark = reports.sparkSession
    grid = Grid(4 * km, 2 * max_delay)

    def prepare_events(df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_events(
            filter_valid_reports(df.where(has_valid_coordinates()))
        )
        return (
            with_id(deduplicated_df)
            .withColumn("time", epoch_micros())
            .drop("date_time", "report_id")
        )

    strong_events = prepare_events(reports.where(col("magnitude") >= STRONG_FROM))
    mainshocks = grid.around(strong_events, km, MINUTE, max_delay).selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
    )
    candidates = grid.home(prepare_events(reports)).selectExpr(
        "*", f"pmod(hash(magnitude, time, latitude), {num_salts}) AS salt"
    )
    delay = col("after.time") - col("main.time")
    distance_km = great_circle_km(
        "main.latitude", "main.longitude", "after.latitude", "after.longitude"
    )
    pairs = (
        mainshocks.alias("main")
        .join(candidates.alias("after"), ["bucket", "salt"])
        .where(
            delay.between(MINUTE, max_delay)
            & (col("after.magnitude") < col("main.magnitude"))
            & (distance_km <= km)
        )
        .select(
            col("main.id").alias("main_id"),
            col("after.id").alias("after_id"),
            (delay / MINUTE).cast("int").alias("minutes_after"),
            distance_km.alias("distance_km"),
        )
    )
    writer = pairs.writeStream.format("parquet").option("path", pairs_path)
    return StreamJob(
        spark, writer, lambda: read_parquet(spark, pairs_path, pairs.schema)
    )
