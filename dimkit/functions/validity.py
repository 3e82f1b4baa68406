"""Validity columns of a Type 2 version and the expressions that set them.

A version is valid on the half-open interval ``[effective_start_date, effective_end_date)``.
An open version ends on the sentinel date 9999-12-31 and has ``active_flag`` 1; a closed one
ends on the load date that closed it and has ``active_flag`` 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

START = "effective_start_date"
END = "effective_end_date"
FLAG = "active_flag"
VALIDITY_COLUMNS = (START, END, FLAG)

#: End date of an open version.
OPEN_END_DATE = dt.date(9999, 12, 31)


def as_date(value: dt.date | str | None) -> dt.date:
    """Resolve a load date once per load; ``None`` means today in the session's time zone."""
    if value is None:
        return SparkSession.active().sql("SELECT current_date()").first()[0]
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def open_end() -> Column:
    return date_lit(OPEN_END_DATE)


def open_validity(load_date: dt.date) -> dict[str, Column]:
    """Start on the load date, end on the sentinel, flag 1."""
    return {START: date_lit(load_date), END: open_end(), FLAG: F.lit(1).cast("int")}


def closed_validity(load_date: dt.date) -> dict[str, Column]:
    """End on the load date, flag 0; the start date is kept."""
    return {END: date_lit(load_date), FLAG: F.lit(0).cast("int")}
