"""Helpers for managing namespaces and views in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Marks views published by this library. The rest of the view comment describes the view's source.
_VIEW_COMMENT_PREFIX = "tremorlake: "


def quote_identifier(name: str) -> str:
    """Quote each part of a dotted table or namespace name for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def location_clause(path: str) -> str:
    """Return the SQL LOCATION clause for a namespace or table path."""
    return f"LOCATION {_quote_literal(path)}"


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default in the session's warehouse directory."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} {location_clause(location) if location else ''}"
    )


def publish_view(spark: SparkSession, name: str, query: str, source: str) -> None:
    """Create or replace a view, storing a short description of its source in the view comment."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(name)} COMMENT {_quote_literal(_VIEW_COMMENT_PREFIX + source)} AS {query}"
    )


def get_view_source(spark: SparkSession, name: str) -> str | None:
    """Return a published view's source, an empty string for any other table or view, or None if it does not exist."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    comment = spark.catalog.getTable(quote_identifier(name)).description or ""
    return (
        comment.removeprefix(_VIEW_COMMENT_PREFIX)
        if comment.startswith(_VIEW_COMMENT_PREFIX)
        else ""
    )
