"""Compare each registered query with its reference SQL, using the smallest dataset plus edge-case rows."""

import inspect

import pytest

from tests.compare import assert_matches_sql
from tests.odd_tables import write_edge_case_tables
from tests.samples import rows
from tremorlake.queries import loads, steps, upkeep
from tremorlake.queries.registry import all_queries

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {"serve_gold_sql": loads.SERVED_EVENTS_SQL}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


# Query name -> (table it must write, predicate selecting the result rows expected in that table).
MATERIALIZED_QUERIES = {
    "decluster_catalog": ("independent_events", "independent"),
    "merge_duplicate_events": ("preferred_events", "id = preferred_id"),
    "silver_change_feed": ("change_feed", "true"),
    "event_version_history": ("event_versions", "true"),
    "upsert_silver": ("silver_data", "true"),
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql_and_writes_expected_table(spark, data_dir, name):
    schemas_before = rows(spark.sql("SHOW SCHEMAS"))
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[name], data_dir)
    if name in MATERIALIZED_QUERIES:
        table, condition = MATERIALIZED_QUERIES[name]
        candidate_tables = (
            f"{namespace}.{table}"
            for (namespace,) in set(rows(spark.sql("SHOW SCHEMAS")))
            - set(schemas_before)
        )
        [output_table] = filter(spark.catalog.tableExists, candidate_tables)
        assert rows(spark.table(output_table), "id") == rows(
            result_df.where(condition), "id"
        )


@pytest.mark.parametrize(
    ("name", "statement", "free_column", "condition"),
    [
        (
            "scheduled_run_report",
            upkeep.FILE_OUTCOMES_SQL,
            "message",
            "(message IS NULL) = (status = 'loaded')",
        ),
        (
            "table_compaction",
            upkeep.COMPACTED_YEARS_SQL,
            "stored_before",
            "stored_before >= row_count",
        ),
    ],
    ids=["run report", "compaction"],
)
def test_query_matches_reference_sql_excluding_one_column(
    spark, data_dir, name, statement, free_column, condition
):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df.where(condition).drop(free_column), statement, data_dir
    )


def test_bronze_matches_reference_sql_and_has_single_ingest_timestamp(spark, data_dir):
    bronze_df = loads.bronze_ingest(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("ingest_timestamp"), loads.BRONZE_RECORDS_SQL, data_dir
    )
    for df in (bronze_df, steps.ingest_stamp(spark, data_dir)):
        [(ingest_timestamp,)] = df.select("ingest_timestamp").distinct().collect()
        assert ingest_timestamp is not None


# Queries with no SQL equivalent: name -> (unique key columns, estimate column that must be non-null).
# Estimate accuracy is covered by the model and sketch tests.
APPROXIMATE_QUERIES = {
    "country_name_variants": (["spelling"], "report_count"),
    "canonical_country_stats": (["country"], "avg_magnitude"),
    "approx_distinct_events": (["ingest_timestamp"], "cumulative_estimate"),
    "approx_country_quantiles": (["country", "measure_name"], "p99"),
    "stratified_map_sample": (["id"], "weight"),
    "tsunami_classifier": (["id"], "probability"),
    "alert_level_imputation": (["id"], "predicted_alert"),
    "intensity_regression": (["id"], "predicted_mmi"),
    "source_zone_clustering": (["id"], "centre_lat"),
    "suspect_event_scores": (["review_rank"], "score"),
    "aftershock_rate_forecast": (["cell_row", "cell_col"], "expected_events"),
}


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_has_unique_keys_and_non_null_estimates_on_edge_cases(
    spark, data_dir, name
):
    key_columns, estimate_column = APPROXIMATE_QUERIES[name]
    result = QUERIES[name](spark, data_dir).toArrow().to_pandas()
    assert len(result) > 0
    assert not result.duplicated(key_columns).any()
    assert result[estimate_column].notna().all()
