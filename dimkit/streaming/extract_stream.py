"""Type 2 loads of extract rows that land bit by bit, with Structured Streaming.

Two steps, each of which may stop and start again at any time:

1. A stream copies landed rows to a staging folder (:func:`stage_extracts`). Spark's checkpoint
   and file sink see to it that each row gets there once.
2. :func:`apply_landings` loads the staged rows. A *landing* is the rows of one ``extract_date``
   in which each arrives less than 24 hours after the one before. Landings are applied in order of
   their first arrival, and only once they are complete, so neither the split of rows into files
   and micro-batches nor a stop between them alters the result.

A landing is rejected, leaving the state unchanged, when it holds a NULL or repeated key or when
its date is earlier than the latest start of an open version. An applied load is stored under a tag
that names its landing, together with its change feed; a rerun skips landings that have a tag or a
note of rejection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimkit.errors import LoadRejected, StoreError
from dimkit.operators import loads as L
from dimkit.operators import versions as V
from dimkit.sources import fs
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec

GAP = dt.timedelta(hours=24)


@dataclass(frozen=True)
class Landing:
    """The rows of ``date`` that arrived from ``first`` to ``last``."""

    date: dt.date
    first: dt.datetime
    last: dt.datetime
    rows: int

    def tag(self) -> str:
        return f"landed={self.first.isoformat()}/{self.last.isoformat()} rows={self.rows} date={self.date}"

    @staticmethod
    def of_tag(tag: str) -> Landing:
        landed, rows, date = (part.split("=", 1)[1] for part in tag.split(" "))
        first, last = map(dt.datetime.fromisoformat, landed.split("/"))
        return Landing(dt.date.fromisoformat(date), first, last, int(rows))


def landings(staged: DataFrame, date_col: str = "extract_date", landed: str = "ingested_at") -> list[Landing]:
    """The landings in order of first arrival: one small row per load, never per data row.

    Rows without a date or an arrival time belong to none.
    """
    gap = f"{int(GAP.total_seconds()) - 1}.999999 seconds"  # a session also takes in what starts on its end
    sessions = staged.where(F.col(date_col).isNotNull()).groupBy(date_col, F.session_window(landed, gap)).agg(
        F.min(landed).alias("first"), F.max(landed).alias("last"), F.count("*").alias("n")
    )
    found = [Landing(*r) for r in sessions.select(date_col, "first", "last", "n").collect()]
    return sorted(found, key=lambda x: (x.first, x.date))


def apply_landings(
    store: DimensionStore,
    staged: DataFrame,
    spec: TableSpec,
    finished: bool = False,
    date_col: str = "extract_date",
    landed: str = "ingested_at",
) -> list[tuple[Landing, str]]:
    """Load the complete landings among the ``staged`` rows; returns each with its outcome.

    A landing is complete when some row arrived 24 hours or more after its last one. ``finished``
    says that the feed has ended, which completes all. A landing waits for those that began before
    it. Rows that join a landing after it was applied raise ``StoreError``: they came out of order,
    or the feed went on after its end.
    """
    rejections = f"{store.path}_rejected"
    refused = [fs.read_text(store.spark, f"{rejections}/{name}").split("\n", 1)[0] for name in fs.list_files(store.spark, rejections) if name.endswith("-load")]
    done = {Landing.of_tag(tag) for tag in [*store.tags(), *refused]}
    found = landings(staged, date_col, landed)
    now = max((x.last for x in found), default=None)
    outcomes = []
    for load in found:
        if load in done:
            outcomes.append((load, "applied before"))
            continue
        if any(x.date == load.date and x.first <= load.last and load.first <= x.last for x in done):
            raise StoreError(f"rows of {load.date} arrived after their landing was applied: {load.tag()}")
        if not finished and now < load.last + GAP:
            break
        rows = staged.where((F.col(date_col) == F.lit(load.date)) & F.col(landed).between(F.lit(load.first), F.lit(load.last)))
        try:
            _apply(store, rows, spec, load)
            outcomes.append((load, "applied"))
        except LoadRejected as e:
            name = f"{load.first:%Y%m%dT%H%M%S%f}-{load.date}-load"
            fs.write_text(store.spark, f"{rejections}/{name}", f"{load.tag()}\n{e}")
            outcomes.append((load, "rejected"))
    return outcomes


def _apply(store: DimensionStore, rows: DataFrame, spec: TableSpec, load: Landing) -> None:
    if store.exists():
        current = store.read_open()
        L.validate_load(rows, spec.keys, current, load.date)
        versions = L.scd2_load_with_changes(current, rows, spec, load.date)
    else:
        L.validate_source_keys(rows, spec.keys)
        versions = V.stamp_validity(rows, load.date).withColumn("_change_type", F.lit("insert"))
    store.write_type2(versions, tag=load.tag())


def read_landing(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder or glob, or over one Parquet file (its folder, filtered
    by the file's name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(spark, landing) and not fs.is_dir(spark, landing):
        folder, name = landing.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(landing)


def stage_extracts(
    spark: SparkSession,
    landing: str,
    schema,
    staging: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    date_col: str = "extract_date",
) -> StreamingQuery:
    """Start a stream that copies what has landed in ``landing`` (a folder or a Parquet file) to
    ``staging``, one folder per extract date, and ends when it has caught up."""
    stream = read_landing(spark, landing, schema, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").partitionBy(date_col).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start(staging)


def staged_extracts(spark: SparkSession, staging: str, schema: T.StructType) -> DataFrame:
    """The rows staged so far, with the columns in the order of ``schema``."""
    return spark.read.schema(schema).parquet(staging).select(*[F.col(f"`{name}`") for name in schema.names])


def stream_changes(store: DimensionStore) -> DataFrame:
    """The change feed of every load the stream applied: load_date, change_type and the version."""
    feeds = []
    for tag, n in sorted(store.tags().items(), key=lambda kv: kv[1]):
        feeds.append(store.read_changes(n).withColumn("load_date", F.lit(Landing.of_tag(tag).date)))
    if not feeds:
        fields = [T.StructField("load_date", T.DateType()), T.StructField("change_type", T.StringType())]
        return store.spark.createDataFrame([], T.StructType(fields + store.schema().fields))
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def _run_subscriber_stream(spark: SparkSession, root: str) -> DimensionStore:
    from dimkit.plans.tables import SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY, table
    from dimkit.session import work_root
    from dimkit.sources.bronze import table_path
    from dimkit.spec import SUBSCRIBER

    run = work_root(spark, "subscriber_stream")
    store = DimensionStore(spark, f"{run}/dimension")
    store.write_type2(table(spark, root, SUBSCRIBER_HISTORY))
    schema = table(spark, root, SUBSCRIBER_EXTRACTS).schema
    stage_extracts(spark, table_path(root, SUBSCRIBER_EXTRACTS), schema, f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    apply_landings(store, staged_extracts(spark, f"{run}/landed", schema), SUBSCRIBER, finished=True)
    return store


def extract_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber dimension after streaming every subscriber extract onto the stored history."""
    return _run_subscriber_stream(spark, root).read()


def change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every version the streamed subscriber loads closed or inserted, with the load date."""
    feed = stream_changes(_run_subscriber_stream(spark, root))
    return feed.select("load_date", "change_type", "subscriber_id", "plan_id", "effective_start_date", "effective_end_date")
