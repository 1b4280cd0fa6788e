"""Integer bitmaps for filtering wide rows against millions of values without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    getbit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from tremorlake.operators.joins import BROADCAST_KEYS, SizedFrame, measure

# Size of the key hash bitmap. It takes 16 MB and has a 7% false positive rate at ten million keys.
HASH_BITS = 2**27


def with_membership(
    df: DataFrame, members: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_member``, which is true if a row of ``members`` has the same integer ``value`` and ``group_cols``.

    The members are packed into blocks of 64 words of 64 bits, and only these blocks are joined to ``df``.
    """
    block = shiftright(value, 12)
    word = shiftright(value, 6).bitwiseAND(63)
    bit = value.bitwiseAND(63)
    blocks = (
        members.select(
            *group_cols,
            block.alias("_block"),
            word.cast("byte").alias("word"),
            bit.cast("int").alias("bit"),
        )
        .groupBy(*group_cols, "_block", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy(*group_cols, "_block")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
    )
    joined = measure(blocks, BROADCAST_KEYS).join_to(
        df.withColumn("_block", block), [*group_cols, "_block"], "left"
    )
    is_set = getbit(
        try_element_at("_words", word.cast("byte")), bit.cast("int")
    ).eqNullSafe(1)
    return joined.withColumn("is_member", is_set).drop("_block", "_words")


def filter_by_keys(df: DataFrame, lookup: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``lookup`` on ``keys``. Assumes the lookup keys are non-null and match few rows each.

    If the keys are too many to broadcast, a hash bitmap drops most non-matching rows before the exact join.
    """
    if lookup.is_small:
        return lookup.join_to(df, keys, "left_semi")
    typed_keys = lookup.rows.select(
        *(col(name).cast(df.schema[name].dataType) for name in keys)
    )
    candidates = with_membership(
        df, typed_keys, pmod(xxhash64(*keys), HASH_BITS)
    ).where("is_member")
    return candidates.join(typed_keys, list(keys), "left_semi").select(*df.columns)
