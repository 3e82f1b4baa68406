"""Order-dependent running values computed without moving all rows into one task."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max", initial=None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a strictly smaller ``order_col``.

    ``initial`` (if not None) counts as a value seen before every row. Rows are first reduced to
    one per distinct ``order_col`` value, range-partitioned and sorted; the maxima of whole
    partitions (one small value per partition) give each partition its starting value, and a
    running maximum inside each partition finishes the job. The result joins back on
    ``order_col``. The range-partitioned table is checkpointed so that both passes see the same
    partition boundaries.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    per = df.groupBy(order_col).agg(F.max(value_col).alias("__m"))
    ranged = per.repartitionByRange(n, order_col).sortWithinPartitions(order_col).checkpoint(eager=True)
    maxima = {
        r["pid"]: r["m"]
        for r in ranged.groupBy(F.spark_partition_id().alias("pid")).agg(F.max("__m").alias("m")).collect()
    }
    starts, running = {}, initial
    for pid in range(ranged.rdd.getNumPartitions()):
        starts[pid] = running
        m = maxima.get(pid)
        if m is not None:
            running = m if running is None else max(running, m)

    value_type = df.schema[value_col].dataType.simpleString()
    order_type = df.schema[order_col].dataType.simpleString()

    def fill(batches):
        carry = starts.get(TaskContext.get().partitionId())
        for pdf in batches:
            m = pdf["__m"]
            before = m.cummax().shift(1)
            if carry is not None and len(before):
                before = before.where(before.notna() & (before > carry), carry)
            if len(m):
                top = m.max()
                carry = top if carry is None else max(carry, top)
            yield pd.DataFrame({order_col: pdf[order_col], out_col: before})

    prior = ranged.mapInPandas(fill, f"{order_col} {order_type}, {out_col} {value_type}")
    return df.join(prior, order_col, "left")
