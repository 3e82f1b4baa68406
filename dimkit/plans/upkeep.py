"""Jobs that look after a stored dimension: late extracts, freed storage, erased personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.errors import LoadRejected
from dimkit.functions.validity import as_date, date_lit
from dimkit.operators import extracts as X
from dimkit.operators.backfill import apply_extracts
from dimkit.operators.erasure import erase_departed
from dimkit.operators.late_extracts import correct_history
from dimkit.plans.replay import replay_type2
from dimkit.plans.tables import SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY, extract_dates, table
from dimkit.session import checkpoint_dir, work_root
from dimkit.sources.bronze import extract_for
from dimkit.sources.store import DimensionStore
from dimkit.spec import SUBSCRIBER

PERSONAL = ["msisdn", "full_name", "email", "address", "notes"]


def _backfilled(spark: SparkSession, root: str, left_out: list[dt.date]) -> tuple[DimensionStore, DataFrame]:
    """A subscriber dimension of its own, and the extracts loaded into it."""
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    loaded = X.without_dates(extracts, [*X.rejected_dates(extracts, SUBSCRIBER), *left_out])
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    store.write_type2(apply_extracts(table(spark, root, SUBSCRIBER_HISTORY), loaded, SUBSCRIBER))
    return store, loaded


def late_extract_correction(spark: SparkSession, root: str, late=dt.date(2025, 5, 1)) -> DataFrame:
    """What it changes to work the subscriber extract of ``late`` into a history that lacks it.

    One row for each version removed or added (``change_type``). An extract with a NULL or repeated key
    is refused: nothing changes and no rows return."""
    day = as_date(late)
    checkpoint_dir(spark)
    store, loaded = _backfilled(spark, root, [day])
    try:
        extract = extract_for(table(spark, root, SUBSCRIBER_EXTRACTS), day)
        return correct_history(store, extract, loaded.where(F.col("extract_date") > date_lit(day)), SUBSCRIBER, day)
    except LoadRejected:
        return spark.createDataFrame([], T.StructType([T.StructField("change_type", T.StringType()), *store.schema().fields]))


def superseded_load_removal(spark: SparkSession, root: str) -> DataFrame:
    """All rows left in the files of a subscriber dimension that was loaded extract by extract, after the
    copies that later loads replaced were removed."""
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    store.write_type2(table(spark, root, SUBSCRIBER_HISTORY))
    replay_type2(store, extracts, SUBSCRIBER, extract_dates(extracts), set(X.rejected_dates(extracts, SUBSCRIBER)))
    store.remove_superseded()
    return store.stored_rows()


def subscriber_data_erasure(spark: SparkSession, root: str, gone_since=dt.date(2025, 7, 1)) -> DataFrame:
    """The subscriber dimension without the personal data of those in no extract from ``gone_since`` on."""
    store, _ = _backfilled(spark, root, [])
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    erase_departed(store, extracts.where(F.col("extract_date") >= date_lit(as_date(gone_since))), SUBSCRIBER.keys[0], PERSONAL)
    return store.read()
