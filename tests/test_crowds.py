"""Tests for spatiotemporal searches on a dense catalog, checked against brute-force all-pairs SQL.

The dense-bucket threshold is set low so that bounding boxes are subdivided over several levels.
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_matches_sql
from tests.samples import make_event, make_df, rows
from tremorlake import schemas
from tremorlake.analytics import duplicates, places, sequences
from tremorlake.models import magnitudes
from tremorlake.operators import joins
from tremorlake.queries import geography, learning, relations
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.scratch import materialize

DENSE_THRESHOLD = 8


def make_dense_events() -> list[dict]:
    """Generate swarms on land, on the antimeridian, at the pole and around the Unix epoch, plus many events with one origin."""
    rng, origins = random.Random(5), []
    swarms = [
        (10, 20, 0.3, 2011),
        (-17, 180, 0.3, 2015),
        (89.8, 0, 120, 2020),
        (0, 0, 0.05, 1970),
    ]
    for latitude, longitude, lon_stddev, year in swarms:
        for _ in range(120):
            minutes = rng.choice(
                [rng.randint(-2, 2), 1440 * rng.randint(0, 31), rng.randint(0, 20_000)]
            )
            position = (
                min(rng.gauss(latitude, 0.2), 90.0),
                (rng.gauss(longitude, lon_stddev) + 180) % 360 - 180,
            )
            origins.append(
                (datetime(year, 1, 1) + timedelta(minutes=minutes), *position)
            )
    origins += [(datetime(2011, 1, 1), 10.0, 20.0)] * 150 + [
        (datetime(2011, 1, 1), 120.0, 20.0)
    ] * 2
    return [
        make_event(
            f"{rng.getrandbits(40):x}",
            **dict(zip(duplicates.ORIGIN_COLUMNS, origin)),
            magnitude=rng.choice([2.0, 3.5, 3.5, 4.0, 5.0, 5.5, 6.0, 6.5, 7.2, 45.0]),
            net=rng.choice(["xa", "xa", "xb", "xb ", None]),
            mag_type=rng.choice(["mww", " MWW", "mb", "ml", None]),
            nst=rng.choice([None, -1, 10, 10, 2**31 - 1]),
            tsunami=rng.choice([None, 0, 1, 2]),
        )
        for origin in origins
    ]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    data = Dataset(spark, str(tmp_path_factory.mktemp("crowded")))
    coordinates = [
        (10.5, 20.5),
        (10.0, 20.0),
        (-17.5, -179.5),
        (90.0, 0.0),
        (89.2, 170.0),
        (-60.0, 0.0),
    ]
    place_records = [
        {"place_id": place_id, "lat": lat, "lon": lon, "cc": "XX"}
        for place_id, (lat, lon) in enumerate(coordinates)
    ]
    make_df(spark, make_dense_events(), schemas.SILVER).coalesce(2).write.parquet(
        data.path("quake_catalog")
    )
    make_df(spark, place_records, schemas.PLACES).coalesce(1).write.parquet(
        data.path("places")
    )
    return data


@pytest.mark.parametrize(
    ("search", "statement"),
    [
        pytest.param(
            sequences.aftershock_counts,
            relations.AFTERSHOCK_COUNTS_SQL,
            id="aftershocks",
        ),
        pytest.param(
            sequences.decluster, relations.DECLUSTER_CATALOG_SQL, id="decluster"
        ),
        pytest.param(
            sequences.trigger_chains, relations.TRIGGER_CHAINS_SQL, id="triggers"
        ),
        pytest.param(
            sequences.sequence_clusters,
            relations.EVENT_SEQUENCE_CLUSTERS_SQL,
            id="sequences",
        ),
        pytest.param(
            duplicates.merge_duplicates,
            relations.MERGE_DUPLICATE_EVENTS_SQL,
            id="merge",
        ),
        pytest.param(
            magnitudes.fit_scale_conversions,
            learning.MAGNITUDE_SCALE_CONVERSION_SQL,
            id="scales",
        ),
    ],
)
def test_search_matches_sql_on_dense_data(data, search, statement):
    assert_matches_sql(
        search(data.catalog, crowd=DENSE_THRESHOLD), statement, data.folder
    )


def test_search_matches_sql_when_boxes_exceed_broadcast_threshold(data, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        sequences.decluster(data.catalog, crowd=100),
        relations.DECLUSTER_CATALOG_SQL,
        data.folder,
    )


def test_cross_network_pairs_match_sql_on_dense_data(data):
    pairs_df = duplicates.cross_network_pairs(data.catalog, crowd=DENSE_THRESHOLD)
    statement = f"SELECT {', '.join(pairs_df.columns)} FROM ({relations.CROSS_NETWORK_DUPLICATES_SQL})"
    assert_matches_sql(pairs_df, statement, data.folder)


def test_place_exposure_matches_sql_on_dense_data(data):
    exposure_df = places.compute_place_exposure(
        data.catalog, data.places, crowd=DENSE_THRESHOLD
    )
    assert_matches_sql(exposure_df, geography.PLACE_EXPOSURE_SQL, data.folder)


def test_identical_events_are_not_compared_pairwise(spark, setting):
    """A pairwise comparison would require 90 billion operations per search."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_df = make_df(
        spark, [make_event("any", magnitude=7.0, net="xa")], schemas.SILVER
    )
    id_col = expr("explode(cast(sequence(1, 300000) AS array<string>))")
    copies_df = materialize(event_df.withColumn("id", id_col).repartition(8))
    assert duplicates.cross_network_pairs(copies_df).isEmpty()
    assert rows(
        sequences.aftershock_counts(copies_df).groupBy("aftershock_count").count()
    ) == [(0, 300_000)]
    assert rows(sequences.decluster(copies_df).groupBy("independent").count()) == [
        (True, 300_000)
    ]
    assert rows(
        sequences.sequence_clusters(copies_df).groupBy("sequence_id").count()
    ) == [("1", 300_000)]


def test_merges_cross_network_near_duplicates_without_enumerating_pairs(spark):
    """Enumerating the pairs would produce more than 3 billion rows."""
    solutions_df = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "TIMESTAMP_NTZ '2011-03-11 05:46:00' AS date_time",
        "38.3D + id * 1e-7 AS latitude",
        "142.4D AS longitude",
        "'x' || id % 3 AS net",
        "int(id) AS nst",
    )
    merged_df = duplicates.merge_duplicates(solutions_df)
    assert rows(merged_df.groupBy("preferred_id", "group_size").count()) == [
        ("99999", 100_000, 100_000)
    ]


def make_scattered_solutions(spark, count: int, net_expr: str):
    """Generate same-minute solutions scattered over a square; ``net_expr`` may reference the ``east`` column (0 to 1)."""
    offset_exprs = (
        f"pmod(xxhash64(id, '{axis}'), 10000) / 1e4 AS {axis}"
        for axis in ("north", "east")
    )
    offsets_df = spark.range(count).selectExpr("id", *offset_exprs)
    return offsets_df.selectExpr(
        "string(id) AS id",
        "string(id) AS node",
        "TIMESTAMP_NTZ '2011-03-11 05:46:00' AS date_time",
        "0.45D * north AS latitude",
        "142 + 0.45D * east AS longitude",
        f"string({net_expr}) AS net",
    )


@pytest.mark.parametrize(
    "net", ["id % 3", "east < 0.5"], ids=["mingled", "side by side"]
)
def test_duplicate_links_scale_linearly_with_solution_count(spark, net):
    for count in (4000, 16_000):
        assert (
            duplicates.duplicate_links(
                make_scattered_solutions(spark, count, net)
            ).count()
            < 8 * count
        )


def test_merge_matches_sql_on_dense_single_and_multi_network_clusters(spark, tmp_path):
    rng, events = random.Random(11), []
    for _ in range(45):
        start_seconds = rng.uniform(0, 400)
        latitude = rng.uniform(-0.5, 0.5)
        longitude = rng.uniform(179.6, 180.4)
        networks = rng.choice([["xa"], ["xa"], ["xb"], ["xa"] * 9 + ["xb"]])
        for _ in range(rng.choice([1, 3, 30])):
            position = (
                rng.gauss(latitude, 0.01),
                (rng.gauss(longitude, 0.01) + 180) % 360 - 180,
            )
            origin = (
                datetime(2020, 1, 1)
                + timedelta(seconds=start_seconds + rng.uniform(0, 15)),
                *position,
            )
            events.append(
                make_event(
                    f"{len(events):04}",
                    **dict(zip(duplicates.ORIGIN_COLUMNS, origin)),
                    net=rng.choice(networks),
                )
            )
    data = Dataset(spark, str(tmp_path))
    make_df(spark, events, schemas.SILVER).write.parquet(data.path("quake_catalog"))
    assert_matches_sql(
        duplicates.merge_duplicates(data.catalog),
        relations.MERGE_DUPLICATE_EVENTS_SQL,
        data.folder,
    )
