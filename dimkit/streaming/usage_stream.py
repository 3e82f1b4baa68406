"""Hourly usage counts over the usage feed as it arrives, with Structured Streaming.

Two steps, each of which may stop and start again at any time:

1. A stream copies the needed columns of arrived rows to a staging folder (:func:`stage_usage`).
   Spark's checkpoint and file sink see to it that each row gets there once, and a micro-batch
   costs no more than its own rows.
2. :func:`counted_events` judges all staged rows by their arrival time ``received_ts``:

   * a row is *too late*, and dropped, when its ``event_ts`` is more than ``late_days`` before the
     greatest ``event_ts`` among rows that arrived strictly before it: an exact watermark per row
     rather than Spark's per micro-batch;
   * of the rest, only the first arrival of each ``event_id`` counts.

So neither the split of rows into files and micro-batches, nor files that come out of order, nor a
stop between them alters the counts. Distinct subscribers can't be merged from counts per batch,
so the hourly counts are one aggregation over the counted events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimkit.operators.ordered import prior_max
from dimkit.plans.tables import USAGE_EVENTS, table
from dimkit.session import work_root
from dimkit.sources.bronze import table_path
from dimkit.streaming.extract_stream import read_landing

EVENT_COLUMNS = ["event_id", "subscriber_id", "event_ts", "received_ts", "event_type", "units"]


def stage_usage(
    spark: SparkSession, landing: str, schema, staging: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start a stream that copies what has arrived in ``landing`` (a folder or one Parquet file) to
    ``staging`` and ends when it has caught up."""
    stream = read_landing(spark, landing, schema, max_files_per_trigger).select(*EVENT_COLUMNS)
    return stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(staging)


def counted_events(arrived: DataFrame, late_days: int = 30) -> DataFrame:
    """The first arrival that is not too late of each event.

    Of several copies with the same arrival time one stays, the same on every run. Rows without an
    arrival time are never too late and stay only where their event has no other copy.
    """
    limit = F.col("__prior") - F.expr(f"INTERVAL {int(late_days)} DAYS")
    seen = prior_max(arrived.select(*EVENT_COLUMNS), "received_ts", "event_ts", "__prior")
    on_time = seen.where(F.col("__prior").isNull() | (F.col("event_ts") >= limit))
    order = F.struct(F.col("received_ts").isNull(), "received_ts", *[c for c in EVENT_COLUMNS if c not in ("event_id", "received_ts")])
    return on_time.groupBy("event_id").agg(F.min(order).alias("first")).select("event_id", "first.*").select(*EVENT_COLUMNS)


def hourly_usage(events: DataFrame) -> DataFrame:
    """Per hour of event time and event type: events, units and distinct non-NULL subscribers."""
    ts = F.col("event_ts")
    # Built from the wall-clock fields, so no session time zone is involved.
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return events.groupBy(hour.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("units").alias("units"),
        F.countDistinct("subscriber_id").alias("subscribers"),
    )


def usage_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly usage per event type after streaming the whole usage feed."""
    run, schema = work_root(spark, "usage_stream"), table(spark, root, USAGE_EVENTS).schema
    stage_usage(spark, table_path(root, USAGE_EVENTS), schema, f"{run}/arrived", f"{run}/checkpoint").awaitTermination()
    return hourly_usage(counted_events(spark.read.parquet(f"{run}/arrived")))
