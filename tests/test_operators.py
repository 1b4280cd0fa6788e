"""Tests for graph, quantile, row-numbering and join operators, with inputs large enough to be split across tasks."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.samples import make_df, rows
from tremorlake.operators import joins
from tremorlake.operators.country_stats import compute_country_stats
from tremorlake.operators.graph import connected_components, find_roots
from tremorlake.operators.joins import measure, salted_join
from tremorlake.operators.quantiles import exact_quantiles
from tremorlake.operators.ranking import with_row_number
from tremorlake.schemas import DOUBLE, LONG, TEXT, build_schema


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(6)
    nodes = [f"n{number}" for number in rng.sample(range(10**6), 1500)]
    chain = nodes[:900]
    star = nodes[900:1400]
    pairs = [nodes[i : i + 2] for i in range(1400, 1500, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *map(reversed, pairs),
    ]
    edges_df = make_df(
        spark, [dict(zip("ab", edge)) for edge in edges], build_schema(a=TEXT, b=TEXT)
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
    )
    assert rows(connected_components(edges_df, edges_per_task=300)) == expected


def test_find_roots_resolves_long_chains(spark):
    forest_df = spark.range(700).selectExpr(
        "id AS node", "if(id IN (0, 500), NULL, id - 1) AS parent"
    )
    expected = [(node, node // 500 * 500, node % 500) for node in range(700)]
    assert rows(find_roots(forest_df), "node", "root", "steps") == expected


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    groups = {
        "single": [4.0],
        "tied": [0.0] * 50 + [1.0] * 50,
        "close": [1000 + rng.random() * 1e-3 for _ in range(200)],
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 9) for _ in range(501)],
    }
    value_counts = [
        {"name": name, "value": value, "times": count}
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    fractions = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    quantiles_df = exact_quantiles(
        make_df(spark, value_counts, build_schema(name=TEXT, value=DOUBLE, times=LONG)),
        ["name"],
        fractions,
    )
    assert {name: quantiles for name, *quantiles in quantiles_df.collect()} == {
        name: pytest.approx(
            list(np.quantile(values, list(fractions.values()))), rel=1e-12
        )
        for name, values in groups.items()
    }


def test_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(spark.range(1000), [desc("id")], "position")
    assert rows(numbered_df) == [(value, 1000 - value) for value in range(1000)]


def test_salted_join_spreads_skewed_keys_across_partitions_without_losing_rows(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS code"
    )
    lookup_df = spark.range(5000).selectExpr("nullif(id, 0) AS code", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["code"], "left", rows_per_salt=50)
    result = rows(joined_df.select("id", "found", spark_partition_id()))
    assert [row[:2] for row in result] == [
        (n, [0, -1, -n if n < 5000 else None][n % 3]) for n in range(9000)
    ]
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 9000 / 4


@pytest.mark.parametrize(("size", "is_small"), [(0, True), (10, True), (11, False)])
def test_measure_preserves_all_rows_on_both_sides_of_size_threshold(
    spark, size, is_small
):
    measured = measure(spark.range(size), max_rows=10)
    assert (measured.is_small, measured.rows.count()) == (is_small, size)


@pytest.mark.parametrize("value", ["repeat('x', 600)", "array(repeat('x', 600))"])
def test_wide_rows_exceed_broadcast_byte_threshold(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert [
        measure(spark.range(size).selectExpr(f"{value} AS wide")).is_small
        for size in (1, 2)
    ] == [True, False]


def test_avg_magnitude_matches_exact_decimal_mean_at_any_scale(spark):
    magnitudes_by_country = {
        "plain": [4.01, 4.02, 0.1, 0.2, 9.95, 70.0],
        "cancelling": [1e16, 0.3, -1e16],
        "large": [1e6 + 0.1] * 7 + [2.5e9, 1.1],
        "huge": [1.7e308, 1.7e308, 3.3e300, 5.0],
        "tiny": [1e-300, 3e-300, 2.5e-305],
        "zero": [0.0],
    }
    events = [
        {"country": name, "magnitude": value}
        for name, values in magnitudes_by_country.items()
        for value in values
    ]
    stats_df = compute_country_stats(
        make_df(
            spark, events, build_schema(country=TEXT, magnitude=DOUBLE, tsunami=LONG)
        ),
        rounded=False,
    )
    expected = {
        name: float(sum(Fraction(str(value)) for value in values) / len(values))
        for name, values in magnitudes_by_country.items()
    }
    assert dict(rows(stats_df, "country", "avg_magnitude")) == expected
