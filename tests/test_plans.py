"""Tests for the physical plan properties that the jobs need in order to scale on a large cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from tremorlake.analytics import duplicates, places, sequences
from tremorlake.operators.country_stats import compute_country_stats
from tremorlake.plans.silver import clean_deliveries
from tremorlake.sources import scratch
from tremorlake.sources.datasets import Dataset


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast joins and AQE disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_geocoding_shuffles_only_the_gazetteer(data, plan_of):
    plan = plan_of(places.with_nearest_place(data.reports, data.places))
    [shuffle_input] = re.findall(r"\bExchange .*\n(.*)", plan)
    assert "AS shard" in shuffle_input
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_shuffle(
    data, geocoder, plan_of
):
    plan = plan_of(clean_deliveries(data.reports, geocoder).events)
    assert "GreaterThan(magnitude,0.0)" in plan
    shuffle_input_by_key = dict(
        re.findall(r"Exchange hashpartitioning\(.*?(\w+)#.*\n\W*(\w+)", plan)
    )
    assert set(shuffle_input_by_key) == {"longitude", "id", "cc"}
    assert shuffle_input_by_key["longitude"] == "WindowGroupLimit"


def test_cleaning_codegen_stays_below_jit_method_size_limit(data, geocoder, plan_of):
    plan = plan_of(clean_deliveries(data.reports, geocoder).events, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_country_stats_prune_columns_and_partially_aggregate_before_shuffle(
    data, plan_of
):
    plan = plan_of(compute_country_stats(data.catalog))
    assert "ReadSchema: struct<magnitude:double,tsunami:int,country:string>" in plan
    assert all(
        "partial_" in shuffle_input
        for shuffle_input in re.findall(r"Exchange.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    "search",
    [duplicates.cross_network_pairs, sequences.aftershock_counts, sequences.decluster],
)
def test_spatiotemporal_searches_use_equi_joins(data, plan_of, search):
    assert not re.search("Cartesian|Broadcast", plan_of(search(data.catalog)))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(SparkSession)
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "step")
