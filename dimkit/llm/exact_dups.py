"""Exact duplicates of texts by progressive refinement, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.llm.frames import column, saved, spread_join

#: Bits of the filter that marks groups needing a full hash: at most 4 MB, whatever the input.
FILTER_BITS = 1 << 25


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] = (), prefix: int = 256) -> DataFrame:
    """Group texts that are equal apart from white space, and choose the row of each that stays.

    Returns a row per input row: ``id_col``, the columns named in ``carry``, ``keep_id``,
    ``group_size`` and ``kept``. The row with the most characters in its original text stays,
    then the one with the smallest id.

    A first pass groups texts by length and by a hash of their first ``prefix`` characters. Only
    rows that share both with another row have their full text hashed, in a second pass. Those
    groups are marked in a filter of fixed size, which is what the second pass joins with, so
    the texts themselves are never shuffled; a false mark costs one needless hash.

    Null texts count as empty, and empty texts equal each other. Null ids come last among ties.
    Of rows alike in everything exactly one is kept. An empty table gives an empty result.
    """
    body = without_spaces(column(text_col))
    sized = docs.select(
        column(id_col).alias("_id"),
        F.struct(F.lit(0).alias("_"), *[column(c) for c in carry]).alias("_carry"),
        F.coalesce(F.char_length(column(text_col)), F.lit(0)).alias("_chars"),
        body.alias("_body"),
    ).select(
        "*",
        F.char_length("_body").alias("_length"),
        F.xxhash64(F.substring("_body", 1, prefix)).alias("_head"),
    )
    slot = F.pmod(F.xxhash64("_length", "_head"), F.lit(FILTER_BITS))
    marks = (
        sized.groupBy("_length", "_head").count().where("count > 1")
        .groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    )
    marked = sized.withColumn("_slot", slot).withColumn("_bucket", F.bitmap_bucket_number("_slot")).join(
        F.broadcast(marks), "_bucket", "left"
    )
    rows = saved(
        marked.select(
            "_id", "_carry", "_chars", F.monotonically_increasing_id().alias("_row"),
            F.when(_bit("_bits", "_slot"), F.sha2("_body", 256)).alias("_hash"),
        )
    )
    groups = (
        rows.where("_hash is not null").groupBy("_hash")
        .agg(
            F.count("*").alias("_size"),
            F.min(F.struct((-F.col("_chars")).alias("c"), F.col("_id").isNull().alias("n"), "_id", "_row")).alias("_best"),
        )
        .where("_size > 1")
    )
    alone = F.col("_size").isNull()
    return spread_join(rows, groups, "_hash", F.col("_row")).select(
        F.col("_id").alias(id_col),
        *[F.col("_carry").getField(c).alias(c) for c in carry],
        F.when(alone, F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_best._row"))).alias("kept"),
    )


def _bit(bits: str, slot: str) -> Column:
    """Whether the slot's bit is set in its bucket's bitmap; false where there is no bitmap."""
    place = f"bitmap_bit_position({slot})"
    byte = f"cast(conv(hex(substring({bits}, cast({place} div 8 as int) + 1, 1)), 16, 10) as int)"
    return F.coalesce(F.expr(f"shiftright({byte}, cast({place} % 8 as int)) % 2 = 1"), F.lit(False))
