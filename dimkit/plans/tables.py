"""Names of the bronze tables the jobs read, and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.sources.bronze import bronze_scan, extract_for

SUBSCRIBER_EXTRACTS = "subscriber_extracts"
SUBSCRIBER_HISTORY = "subscriber_history"
PLAN_EXTRACTS = "plan_extracts"
USAGE_EVENTS = "usage_events"
MIGRATED_LINES = "migrated_lines"
MIGRATED_LINE_MONTHS = "migrated_line_months"
LOAD_CONTROL = "load_control"

#: The stored dimension each extract table loads into, when one exists already.
STORED_STATE = {SUBSCRIBER_EXTRACTS: SUBSCRIBER_HISTORY}

DEFAULT_LOAD_DATE = dt.date(2025, 1, 1)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return bronze_scan(spark, root, name)


def extract(spark: SparkSession, root: str, name: str, load_date: dt.date | str) -> DataFrame:
    return extract_for(bronze_scan(spark, root, name), load_date)


def extract_dates(df: DataFrame, column: str = "extract_date") -> list[dt.date]:
    """The distinct extract dates, ascending: one small value per extract, read from the data."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
