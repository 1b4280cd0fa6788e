"""Tests for the nearest-place join, validated against a brute-force search."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from tests import samples
from tests.samples import make_df, km_between, rows
from tremorlake import schemas
from tremorlake.analytics.places import apply_place_updates
from tremorlake.operators import nearest, place_cells
from tremorlake.operators.geocoding import Geocoder
from tremorlake.operators.nearest import SHARD_PLACES, PlaceIndex
from tremorlake.schemas import DOUBLE, LONG, build_schema

PLACES_SCHEMA = build_schema(place_id=LONG, lat=DOUBLE, lon=DOUBLE, place_group=LONG)
POINTS_SCHEMA = build_schema(
    point=LONG, latitude=DOUBLE, longitude=DOUBLE, place_group=LONG
)


def make_gazetteer() -> list[tuple]:
    """Generate test places, including edge cases.

    Covers uniform random locations, a dense cluster, a grid that produces distance ties,
    duplicate coordinates, the poles and the antimeridian.
    """
    rng = random.Random(3)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    coords += [(rng.gauss(35, 0.01), rng.gauss(139, 0.01)) for _ in range(300)]
    coords += [(float(lat), float(lon)) for lat in range(-4, 5) for lon in range(-4, 5)]
    coords += [(10.0, 10.0)] * 60 + [
        (90.0, 0.0),
        (-89.9, 100.0),
        (0.0, 180.0),
        (0.1, -179.9),
    ]
    rng.shuffle(coords)
    return [
        (place_id, *coord, place_id % 3) for place_id, coord in enumerate(coords, -5)
    ]


def make_points(spherical: bool) -> list[tuple]:
    rng = random.Random(4)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    coords += [(rng.gauss(35, 0.02), rng.gauss(139, 0.02)) for _ in range(200)]
    coords += [(10.0, 10.0)] * 3 + [
        (0.0, 0.5),
        (-0.0, -0.0),
        (89.0, 77.0),
        (-90.0, 0.0),
        (0.0, -180.0),
        (0.1, 179.99),
    ]
    if not spherical:
        coords += [
            (0.5, 0.5),
            (-1.5, 2.5),
            (139.0, 35.0),
            (35.0, 359.0),
            (-999.0, -999.0),
            (1e6, -1e9),
        ]
        out_of_range = [-(2.0**31), -9999.0, -1728.5, 1344.0, 5e4, 3e9, 1e17]
        coords += product([-80.0, 0.05, 35.0, *out_of_range], repeat=2)
    return [(point_id, *coord, point_id % 3) for point_id, coord in enumerate(coords)]


def brute_force_nearest(spherical: bool, k: int, grouped: bool) -> list[tuple]:
    def squared_distance(lat_a, lon_a, lat_b, lon_b):
        return (lat_a - lat_b) * (lat_a - lat_b) + (lon_a - lon_b) * (lon_a - lon_b)

    distance_fn = km_between if spherical else squared_distance
    places = make_gazetteer()
    expected = []
    for point_id, latitude, longitude, group in make_points(spherical):
        ranked = sorted(
            (distance_fn(latitude, longitude, lat, lon), place_id)
            for place_id, lat, lon, place_group in places
            if place_group == group or not grouped
        )
        for rank, (dist, place_id) in enumerate(ranked[:k], 1):
            expected.append(
                (
                    point_id,
                    rank,
                    place_id,
                    pytest.approx(dist if spherical else math.sqrt(dist), abs=1e-9),
                )
            )
    return expected


@pytest.mark.parametrize(
    "shard_places", [SHARD_PLACES, 200], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    ("spherical", "k", "grouped"),
    [(False, 1, False), (True, 3, False), (True, 1, True)],
)
def test_index_matches_brute_force_search(spark, spherical, k, grouped, shard_places):
    places_df = make_df(
        spark,
        [dict(zip(PLACES_SCHEMA.names, place)) for place in make_gazetteer()],
        PLACES_SCHEMA,
    )
    invalid_points = [(9001, None, 1.0, 0), (9002, 1.0, float("nan"), 1)] + [
        (9003, 1.0, 1.0, None)
    ] * grouped
    points_df = make_df(
        spark,
        [
            dict(zip(POINTS_SCHEMA.names, point))
            for point in make_points(spherical) + invalid_points
        ],
        POINTS_SCHEMA,
    )
    index = PlaceIndex.build(
        places_df, spherical=spherical, k=k, grouped=grouped, shard_places=shard_places
    )
    actual = rows(
        index.join_nearest(points_df, places_df.select("place_id")),
        "point",
        "place_rank",
        "place_id",
        "distance",
    )
    assert actual == brute_force_nearest(spherical, k, grouped) + [
        (point_id, None, None, None) for point_id, *_ in invalid_points
    ]


def test_out_of_range_cells_list_only_boundary_places_as_candidates():
    lat, lon = np.random.default_rng(1).uniform((-60, -170), (70, 170), (20_000, 2)).T
    shard = pa.table(
        {
            "place_group": np.zeros(len(lat), int),
            "place_id": np.arange(len(lat)),
            "lat": lat,
            "lon": lon,
        }
    )
    cells = (
        place_cells.list_candidates(shard, spherical=False, k=1)
        .select(["cell", "ids"])
        .to_pylist()
    )
    candidate_counts = [
        len(cell["ids"])
        for cell in cells
        if cell["cell"] // 4**place_cells.DEPTH == place_cells.OUTSIDE
    ]
    assert len(candidate_counts) == 8 and max(candidate_counts) < 200


def test_small_gazetteer_with_long_strings_gets_no_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BROADCAST_BYTES", 10_000)
    places_df = samples.places(spark)
    long_names_df = places_df.withColumn("name", repeat(lit("x"), 10_000))
    assert PlaceIndex.build(places_df).gazetteer_side(places_df) is not places_df
    assert (
        PlaceIndex.build(long_names_df).gazetteer_side(long_names_df) is long_names_df
    )


def test_empty_gazetteer_leaves_incomplete_rows_unresolved(spark):
    geocoder = Geocoder.build(samples.places(spark).limit(0), samples.countries(spark))
    reports_df = make_df(
        spark,
        [samples.report(1, continent="EU"), samples.report(2, continent=None)],
        schemas.REPORTS,
    )
    assert rows(
        geocoder.backfill(reports_df), "report_id", "continent", "country", "origin"
    ) == [
        (1, "Europe", "Japan", "given"),
        (2, None, None, "unresolved"),
    ]


def test_applies_latest_update_per_place(spark):
    changes = [(1, True), (1, False), (2, False), (2, True), (77, True), (88, False)]
    updates = [
        {
            "update_id": update_id,
            "place_id": place_id,
            "lat": 0.0,
            "lon": 0.0,
            "cc": "XX",
            "removed": removed,
        }
        for update_id, (place_id, removed) in enumerate(changes)
    ]
    places_df = samples.places(spark).where(col("place_id") <= 3)
    updated_df = apply_place_updates(
        places_df, make_df(spark, updates, schemas.PLACE_UPDATES)
    )
    assert rows(updated_df, "place_id", "cc") == [(1, "XX"), (3, "TL"), (88, "XX")]
