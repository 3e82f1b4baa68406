"""Reading raw ("bronze") Parquet extracts by table name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.session import enable_nanos_as_long

#: Where a table's extract lies below a storage root. ``{table}/{table}.parquet`` is the
#: layout of an object-store bronze zone with one folder per table; the flat layout puts one
#: file per table directly under the root.
NESTED = "{table}/{table}.parquet"
FLAT = "{table}.parquet"


def table_path(root: str, table: str, template: str = FLAT) -> str:
    return f"{root.rstrip('/')}/{template.format(table=table)}"


def bronze_scan(spark: SparkSession, root: str, table: str, template: str = FLAT) -> DataFrame:
    """Every row of ``table``'s extract exactly as stored, with the schema of its Parquet footer.

    Nanosecond timestamps are read as epoch-nanosecond longs (see :func:`nanos_scan`).
    Nothing is filtered, deduplicated, cast or trimmed.
    """
    return nanos_scan(spark, table_path(root, table, template))


def nanos_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at ``path``, with ``TIMESTAMP(NANOS)`` columns as exact epoch-nanosecond longs.

    Spark has no nanosecond timestamp type and otherwise refuses such files; the flag is set on
    the caller's session because it applies to every read planned after it.
    """
    enable_nanos_as_long(spark)
    return spark.read.parquet(path)


def extract_for(df: DataFrame, extract_date: dt.date | str, column: str = "extract_date") -> DataFrame:
    """The rows of one extract date; the filter is pushed into the Parquet scan."""
    return df.where(F.col(column) == F.lit(str(extract_date)).cast("date"))


def read_extract(
    spark: SparkSession, root: str, table: str, extract_date: dt.date | str, template: str = FLAT
) -> DataFrame:
    """One extract of a table that holds all extracts, selected by ``extract_date``."""
    return extract_for(bronze_scan(spark, root, table, template), extract_date)
