"""Cluster events into source zones with spherical k-means, so that regions also cover the open sea."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lit

from tremorlake.functions.sphere import AXES
from tremorlake.models.features import with_features
from tremorlake.operators.proximity import with_spacetime_coordinates
from tremorlake.sources.scratch import materialize_with_count


def _with_nearest_zone(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``zone_no``, the index of the centroid nearest to each row's x, y and z."""
    cosines_sql = ", ".join(
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D" for x, y, z in centroids.tolist()
    )
    nearest_index = expr("int(array_position(cosines, array_max(cosines))) - 1")
    return points.withColumn("cosines", expr(f"array({cosines_sql})")).withColumn(
        "zone_no", nearest_index
    )


def _fit_centroids(
    points: DataFrame, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Refine the centroids with Lloyd's algorithm until the relative cost reduction is within ``tolerance``."""
    while True:
        zone_stats = (
            _with_nearest_zone(points, centroids)
            .groupBy("zone_no")
            .agg(count("*"), *map(F.sum, AXES))
            .collect()
        )
        zone_ids = [row[0] for row in zone_stats]
        counts = np.array(zone_stats)[:, 1]
        sums = np.array(zone_stats)[:, 2:]
        norms = np.linalg.norm(sums, axis=1)
        total_similarity = (sums * centroids[zone_ids]).sum()
        if (
            norms.sum() - total_similarity
            <= tolerance * (counts.sum() - total_similarity) + 1e-13 * counts.sum()
        ):
            return centroids
        centroids[zone_ids] = sums / norms[:, None]


def cluster_source_zones(
    events: DataFrame, zones: int = 32, *, tolerance: float = 0.005, seed: int = 1
) -> DataFrame:
    """Return each event's zone_no and the zone's centroid in degrees.

    Most k-means iterations run on half-degree cells weighted by event count. The centroids are then refined
    on the individual events until they converge, which usually takes one pass.
    """
    points = with_spacetime_coordinates(events, "id")
    cells, cell_count = materialize_with_count(
        points.groupBy(
            floor(col("latitude") * 2).alias("row"),
            floor(col("longitude") * 2).alias("col"),
        )
        .agg(count("*").alias("weight"), *(avg(axis).alias(axis) for axis in AXES))
        .orderBy("row", "col"),
        "cells",
    )
    centroids = np.array([[1.0, 0.0, 0.0]])
    if cell_count:
        kmeans = KMeans(
            k=zones,
            distanceMeasure="cosine",
            weightCol="weight",
            maxIter=30,
            tol=1e-6,
            seed=seed,
        )
        initial = kmeans.fit(
            with_features(cells, [col(axis) for axis in AXES])
        ).clusterCenters()
        centroids = _fit_centroids(
            points,
            np.array(initial) / np.linalg.norm(initial, axis=1)[:, None],
            tolerance,
        )
    x, y, z = centroids.T
    degrees = {
        "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_lon": np.degrees(np.arctan2(y, x)),
    }
    assigned = _with_nearest_zone(points, centroids).select("id", "zone_no")
    return assigned.withColumns(
        {name: lit(values.tolist())[col("zone_no")] for name, values in degrees.items()}
    )
