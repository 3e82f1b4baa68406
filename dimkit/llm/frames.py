"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.session import checkpoint_dir, work_root

#: Whether Spark removes a query's shuffle files when it ends, not when the driver's garbage is collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col(f"`{name}`")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that a lost
    executor costs no earlier step."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, for large tables: a
    checkpoint is not compressed. The shuffle files that the write needed are removed after it."""
    spark, path = df.sparkSession, work_root(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: Column, how: str = "left", parts: int = 16) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row per ``key``.

    A key may hold a large share of the rows: they are dealt over ``parts`` tasks by ``by``,
    and the key's one row of ``lookup`` is copied to each of them. Rows with a null key, which
    match nothing, are dealt over all tasks.
    """
    share = F.when(column(key).isNull(), 1 << 20).otherwise(parts)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), share))
    copies = lookup.withColumn("_part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
