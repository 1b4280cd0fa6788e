"""Small sample corpora for the tests. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.samples import make_df
from tremorlake.llm.encoding import get_tokenizer_path
from tremorlake.llm.queries import TOKENIZER_FILENAME
from tremorlake.schemas import INT, LONG, TEXT, build_schema

DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=TEXT, source=TEXT)
LABELS_SCHEMA = build_schema(doc_id=LONG, label=INT)

_SYLLABLES = ("ka", "lo", "mi", "ter", "än", "sho", "ve", "ru", "né", "pa", "di", "os")
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS É",
    "日本語 🌋 á \x00 \x01 <|endoftext|>",
    "x" * 9000,
)


def prose(seed: int, words: int = 120, line_words: int = 30) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    sampled = random.Random(seed).choices(
        _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words
    )
    return "\n".join(
        " ".join(sampled[i : i + line_words]).capitalize() + "."
        for i in range(0, words, line_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate id, and null and min/max ids."""
    duplicate_id_rows = [(900, prose(900))] * 2 + [(901, prose(901)), (901, prose(902))]
    null_id_rows = [(None, prose(903)), (None, None)]
    boundary_id_rows = [(-(2**63), prose(904)), (2**63 - 1, prose(905, 70_000))]
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        *duplicate_id_rows,
        *null_id_rows,
        *boundary_id_rows,
    ]


def table(
    spark: SparkSession, records: list[tuple], schema: StructType = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    return make_df(
        spark, [dict(zip(schema.names, record)) for record in records], schema
    )


def with_conflicting_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one whose name needs quoting."""
    return docs.withColumns(
        dict.fromkeys(("row", "row_key", "count", "odd.name", *columns), lit("extra"))
    )


def sort_records(records) -> list[tuple]:
    """Sort tuples in the same order as ``rows``, with nulls last."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(
    text: str | None, end_id: int, name: str = TOKENIZER_FILENAME
) -> list[int]:
    """Encode the full text directly with the tokenizers library and append ``end_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
