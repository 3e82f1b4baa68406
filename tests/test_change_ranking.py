"""Ranking of lines by how likely they change, on the months held out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimkit.operators.change_ranking import ordered_share, rank_changes
from dimkit.plans.insights import change_propensity_evaluation
from dimkit.plans.tables import MIGRATED_LINE_MONTHS, extract_dates, table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def months(spark):
    return table(spark, data_dir("sf0.01"), MIGRATED_LINE_MONTHS)


@pytest.fixture(scope="module")
def ranked(spark):
    return change_propensity_evaluation(spark, data_dir("sf0.01"))


def test_held_out_keys_and_quality(months, ranked):
    rows = {}
    for r in months.where("extract_date >= '2025-11-01'").distinct().collect():
        rows.setdefault((r.subscriber_id, r.extract_date), []).append((r.plan_id, r.status))
    before, after = dt.date(2025, 11, 1), dt.date(2025, 12, 1)
    single = {key for key, date in rows if date == after and len(rows[key, date]) == len(rows.get((key, before), [])) == 1}
    want = {key: rows[key, before] != rows[key, after] for key in single}
    got = {r.subscriber_id: r for r in ranked.collect()}
    assert {key: r.changed for key, r in got.items()} == want and {r.extract_date for r in got.values()} == {after}
    assert all(0 <= r.score <= 1 for r in got.values())
    couples = [(a.score > b.score) + (a.score == b.score) / 2 for a in got.values() if a.changed for b in got.values() if not b.changed]
    share = sum(couples) / len(couples)
    assert share >= 0.75 and ordered_share(ranked) == pytest.approx(share)


def test_latest_values_alter_no_score(months, ranked):
    latest = F.col("extract_date") == "2025-12-01"
    altered = months.withColumns({"status": F.when(latest, "suspended").otherwise(F.col("status")), "data_used_mb": F.when(latest, 0).otherwise(F.col("data_used_mb"))})
    scores = lambda df: {r.subscriber_id: r.score for r in df.collect()}
    before, after = scores(ranked), scores(rank_changes(altered, "subscriber_id", extract_dates(months)))
    assert all(after[key] == score for key, score in before.items() if key in after) and len(after) >= len(before)


def test_too_few_dates(months):
    two = months.where("extract_date < '2025-03-01'")
    assert rank_changes(two, "subscriber_id", extract_dates(two)).isEmpty()
