"""Resolving control-table rows into load settings.

The control table has one row per table and load setting, every column a string:
``table_name, is_active, dim_or_fact, is_scd, scd1_or_scd2, key_columns, non_key_columns``.
A row counts when ``is_active`` is exactly 'Y' and ``dim_or_fact`` exactly 'dim'; names and
flags compare exactly, so a trailing space makes another table name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("scd1", "scd2")

OUTCOME_COLUMNS = ["table_name", "outcome", "strategy", "key_columns", "tracked_columns"]


def counts(control: DataFrame) -> Column:
    """The row counts: active dimension rows."""
    return (F.col("is_active") == "Y") & (F.col("dim_or_fact") == "dim")


def split_trimmed(c: Column) -> Column:
    """Comma-split a list of names and trim white space around each; NULL stays NULL."""
    return F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def bad_list(c: Column) -> Column:
    """NULL, blank, or holding an empty name after splitting and trimming."""
    names = split_trimmed(c)
    return c.isNull() | F.exists(names, lambda x: x == "")


def resolve_control(control: DataFrame) -> DataFrame:
    """One row per distinct ``table_name`` with the outcome of resolving its counted row.

    ``outcome`` is the first that applies: 'no_match', 'several', 'bad_strategy' (not exactly
    'scd1' or 'scd2'), 'skip' (``is_scd`` not 'Y'), 'bad_columns', else 'load'. ``strategy`` is
    the row's ``scd1_or_scd2`` when exactly one row counted; the column lists are given only for
    'load'.
    """
    matched = counts(control)
    picked = F.struct("scd1_or_scd2", "is_scd", "key_columns", "non_key_columns")
    g = control.groupBy("table_name").agg(
        F.sum(F.when(matched, 1).otherwise(0)).alias("n"),
        F.max(F.when(matched, picked)).alias("row"),
    )
    row = F.col("row")
    strategy = row["scd1_or_scd2"]
    outcome = (
        F.when(F.col("n") == 0, "no_match")
        .when(F.col("n") > 1, "several")
        .when(strategy.isNull() | ~strategy.isin(*STRATEGIES), "bad_strategy")
        .when(row["is_scd"].isNull() | (row["is_scd"] != "Y"), "skip")
        .when(bad_list(row["key_columns"]) | bad_list(row["non_key_columns"]), "bad_columns")
        .otherwise("load")
    )
    g = g.withColumn("outcome", outcome)
    is_load = F.col("outcome") == "load"
    return g.select(
        "table_name",
        "outcome",
        F.when(F.col("n") == 1, strategy).alias("strategy"),
        F.when(is_load, split_trimmed(row["key_columns"])).alias("key_columns"),
        F.when(is_load, split_trimmed(row["non_key_columns"])).alias("tracked_columns"),
    )


def listed_columns(control: DataFrame) -> DataFrame:
    """``(table_name, column_name, role)`` for every name in the counted rows' lists; role is
    'key' when some counted row lists it as a key, else 'tracked'."""
    rows = control.where(counts(control))
    keys = rows.select("table_name", F.explode(split_trimmed(F.col("key_columns"))).alias("column_name"), F.lit(0).alias("r"))
    tracked = rows.select(
        "table_name", F.explode(split_trimmed(F.col("non_key_columns"))).alias("column_name"), F.lit(1).alias("r")
    )
    both = keys.unionByName(tracked).groupBy("table_name", "column_name").agg(F.min("r").alias("r"))
    return both.select("table_name", "column_name", F.when(F.col("r") == 0, "key").otherwise("tracked").alias("role"))
