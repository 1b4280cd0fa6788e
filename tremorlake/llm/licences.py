"""Detect licence notices in a corpus at the paragraph level."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tremorlake.llm.labelled import sample_by_hash
from tremorlake.llm.licence_model import UNKNOWN, LicenceModel
from tremorlake.llm.licence_templates import (
    build_licence_templates,
    build_hard_negatives,
)
from tremorlake.llm.tasks import doc_id_as_long, map_text_column

MAX_BACKGROUND_PARAGRAPHS = 2000
_MAX_BACKGROUND_BYTES = 4096

_NOTICES_SCHEMA = """array<struct<
    family: string, probability: double, similarity: double, confirmed: boolean, start: long, end: long
>>"""


def fit_licence_model(
    docs: DataFrame,
    extra_templates: Sequence[tuple[str, str]] = (),
    *,
    max_background_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train a licence classifier on the built-in templates and any extra (family, text) pairs.

    Negative examples for the unknown class include up to ``max_background_paragraphs`` corpus lines of at most
    4 kB each, sampled by hash. If the corpus is empty, only the built-in negatives are used.
    """
    texts_df = docs.select(doc_id_as_long(), col("text").cast("string"))
    sampled_ids_df = sample_by_hash(
        texts_df.select("doc_id"), max_background_paragraphs
    )
    background_df = (
        texts_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
        .select(explode(split(make_valid_utf8("text"), "\n")).alias("line"))
        .where(octet_length("line").between(1, _MAX_BACKGROUND_BYTES))
        .distinct()
        .orderBy(xxhash64("line"), "line")
        .limit(max_background_paragraphs)
    )
    templates = [*build_licence_templates(), *extra_templates]
    return LicenceModel(
        templates, build_hard_negatives(), [row.line for row in background_df.collect()]
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``notices``, confirmed ``families`` and ``licence`` columns to every row, without a shuffle.

    ``notices`` holds one struct per ``Notice`` in document order, including unconfirmed ones for review.
    ``licence`` is the family of the most probable confirmed notice, with ties broken by name, or 'unknown' if there
    is none, as for null or empty text. Every paragraph is classified and only the text column is read, so duplicate
    rows get identical results. Existing columns with these three names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))
    notices = map_text_column(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scan(texts), arrow_type),
        _NOTICES_SCHEMA,
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    sort_keys = transform(
        confirmed,
        lambda notice: struct(-notice["probability"], notice["family"].alias("family")),
    )
    return docs.withColumn("notices", notices).withColumns(
        {
            "families": sort_array(array_distinct(confirmed["family"])),
            "licence": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
        }
    )
