"""Timelines against a count of every single day."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from dimkit.operators import periods as P
from dimkit.plans.replay import clean_extract_replay, plan_history_replay, subscriber_history_replay
from dimkit.plans.insights import duplicate_subscriber_pairs
from dimkit.plans.tables import  table

DAY = dt.timedelta(1)
OPEN = dt.date(9999, 12, 31)
LAST = dt.date(2026, 2, 1)  # stands for every later day


def days(version):
    day, end = version[0], min(version[1], LAST)
    while day < end:
        yield day
        day += DAY


def fees_by_day(subscribers, plans):
    """{subscriber: [(plan, fee, start, end)]} from (key, start, end, value) versions."""
    fee = {(key, day): value for key, *period, value in plans for day in days(period)}
    held = {}
    for key, start, end, plan in subscribers:
        if key is not None:
            for day in days((start, end)):
                rank = (start, plan is not None, -(plan or 0))
                held.setdefault(key, {})[day] = max(held.get(key, {}).get(day, (dt.date.min,)), rank)
    out = set()
    for key, own in held.items():
        plan_on = {day: -minus if known else None for day, (_, known, minus) in own.items()}
        rows = [(plan_on[day], fee.get((plan_on[day], day)), day) for day in sorted(own)]
        for (plan, price, _), run in groupby(enumerate(rows), key=lambda r: (*r[1][:2], r[1][2].toordinal() - r[0])):
            run = [row[2] for _, row in run]
            out.add((key, plan, price, run[0], OPEN if run[-1] + DAY == LAST else run[-1] + DAY))
    return out


def made_up(r, keys, values):
    start = dt.date(2025, 1, 1) + r.randint(0, 30) * DAY
    return r.choice(keys), start, r.choice([OPEN, start + r.randint(0, 20) * DAY]), r.choice(values)


def test_overlaps_gaps_and_nulls(spark):
    r = random.Random(4)
    subscribers = [made_up(r, [None, *range(40)], [None, 1, 2, 3]) for _ in range(160)]
    plans = [(1, dt.date(2025, 1, 5), dt.date(2025, 1, 20), 5), (1, dt.date(2025, 1, 20), OPEN, 5), (2, dt.date(2025, 1, 9), dt.date(2025, 1, 12), 7), (2, dt.date(2025, 1, 15), OPEN, None)]
    schema = "{} long, effective_start_date date, effective_end_date date, {} long"
    covered = P.days_covered(spark.createDataFrame(subscribers, schema.format("line", "plan")), "line", "plan")
    fees = P.with_values_of(covered, spark.createDataFrame(plans, schema.format("plan", "fee")), "plan", "fee")
    got = P.merged(fees, "line").select("line", "plan", "fee", "period_start", "period_end")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, fees_by_day(subscribers, plans)))


def peaks_by_day(versions):
    present = {}
    for key, start, end, group in versions:
        if key is not None:
            for day in days((start, end)):
                present.setdefault(group, {}).setdefault(day, set()).add(key)
    return {(group, *max((len(keys), -day.toordinal()) for day, keys in own.items())) for group, own in present.items()}


def test_peaks(spark):
    r = random.Random(7)
    versions = [made_up(r, [None, *range(60)], [1, 1, 1, 2, 3]) for _ in range(300)]
    df = spark.createDataFrame(versions, "line long, effective_start_date date, effective_end_date date, account long")
    got = P.peak_counts(df.unionByName(df.limit(50)), "line", "account").collect()
    assert {(r.account, r.peak, -r.first_day.toordinal()) for r in got} == peaks_by_day(versions)


def test_no_versions(spark):
    empty = spark.createDataFrame([], "line long, effective_start_date date, effective_end_date date, account long")
    assert P.merged(P.days_covered(empty, "line", "account"), "line").isEmpty() and P.peak_counts(empty, "line", "account").isEmpty()
