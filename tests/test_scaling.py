"""Whole rows cross the network once, however large the tables are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimkit.functions.validity import OPEN_END_DATE
from dimkit.operators.bitemporal import bitemporal_history
from dimkit.operators.extracts import classify_rows, loadable_rows
from dimkit.session import work_root
from dimkit.spec import TableSpec

SPEC = TableSpec("k", "v")
DAYS = [dt.date(2025, m, 1) for m in range(1, 7)]


@pytest.fixture
def shuffles(spark):
    """Counts the shuffles of a plan, when no table is small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extracts(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, note string, extract_date date").withColumn("ingested_at", F.col("extract_date").cast("timestamp"))


def versions(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, effective_start_date date, effective_end_date date, active_flag int")


def test_classification_moves_whole_rows_once(spark, shuffles):
    d = DAYS[0]
    rows = [(1, "a", None, d), (1, "a", None, d), (2, "a", "x", d), (2, "a", None, d), (2, "a", None, d), (None, "a", None, d), (None, "a", None, d), (2, "a", "x", DAYS[1])]
    found = classify_rows(extracts(spark, rows), SPEC, within=["extract_date"])
    assert shuffles(found) == 2  # one for rows with a key, one for those without
    assert sorted((r.k or 0, r.note or "", r.extract_date, r.reason) for r in found.collect()) == [
        (0, "", d, "null_key"), (1, "", d, "loadable"), (2, "", d, "conflicting_key"), (2, "x", d, "conflicting_key"), (2, "x", DAYS[1], "loadable"),
    ]


@pytest.mark.parametrize("limit, moved", [(10, 0), (0, None)])
def test_rows_of_keys_seen_once_stay_where_they_are(spark, shuffles, limit, moved):
    d, e = DAYS[:2]
    rows = [(1, "a", None, d), (1, "a", None, d), (2, "a", "x", d), (2, "a", None, d), (None, "a", None, d), (2, "a", "x", e), (3, None, None, d), (4, "a", None, None)]
    found = loadable_rows(extracts(spark, rows), SPEC, work_root(spark, "cleaned"), limit)
    assert moved is None or shuffles(found) - found._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange ") == moved
    assert sorted((r.k, r.v, r.note, r.extract_date) for r in found.collect()) == [(1, "a", None, d), (2, "a", "x", e), (3, None, None, d)]


def test_two_axis_history_moves_rows_once(spark, shuffles):
    history = bitemporal_history(versions(spark, [(1, "a", DAYS[0], OPEN_END_DATE, 1)]), extracts(spark, [(1, "b", None, DAYS[1]), (1, "b", None, DAYS[1])]), SPEC)
    assert shuffles(history) == 1
    always = dt.date(1900, 1, 1)
    assert sorted((r.v, r.active_flag, r.known_from, r.known_to) for r in history.collect()) == [
        ("a", 0, DAYS[1], OPEN_END_DATE), ("a", 1, always, DAYS[1]), ("b", 1, DAYS[1], OPEN_END_DATE),
    ]
