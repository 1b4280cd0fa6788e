"""Read and write plain Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake.sources.files import escape_glob


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet from a literal path. The explicit schema avoids an inference job and supports empty folders."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def write_parquet(rows: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet, creating parent folders as needed, and read it back.

    Fails if the path already exists, unless ``replace`` is set to overwrite it.
    """
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)
