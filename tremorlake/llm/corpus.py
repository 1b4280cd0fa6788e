"""Access to a corpus and its auxiliary tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake.llm.labelled import is_held_out
from tremorlake.sources.files import escape_glob


@dataclass(frozen=True)
class Corpus:
    """Lazily loads the corpus tables under ``folder``."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            escape_glob(f"{str(self.folder).rstrip('/')}/{name}.parquet")
        )

    @cached_property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source and n_chars."""
        return self._table("documents")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages: page_id, url and html."""
        return self._table("pages")

    @cached_property
    def training_labels(self) -> DataFrame:
        """Document labels, excluding the holdout set: doc_id, quality and toxic."""
        return self._table("labels").where(~is_held_out())

    @cached_property
    def benchmark_items(self) -> DataFrame:
        """Benchmark items: item_id, question and answer. The source has one text per item, so answer is always null."""
        null_answer = lit(None).cast("string").alias("answer")
        return self._table("benchmark").select(
            "item_id", col("text").alias("question"), null_answer
        )
