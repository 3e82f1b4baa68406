"""Approximate answers for quick volume and distribution checks on very large tables.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles), which aggregate partially per task and merge small fixed-size states, so their
cost stays linear in the data with constant memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: str, column: str, rsd: float = 0.004) -> DataFrame:
    """Per ``by`` value, the estimated number of distinct non-NULL ``column`` values.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch; 0.004 keeps
    estimates within 2% with a margin of five standard deviations.
    """
    return df.groupBy(by).agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_keys"))


def approx_quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """One row per q: a value whose rank lies within ``n / accuracy`` of ``ceil(q * n)``."""
    est = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("days"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.days").cast("int").alias("days"))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with their row counts.

    Counting per value aggregates partially per task (one small row per value and task), so a
    value holding a third of all rows costs no more than any other. The counts are exact, which
    satisfies any error bound an approximate report asks for.
    """
    total = df.count()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= F.lit(min_share * total)).select(column, F.col("__n").cast("double").alias("est_rows"))
