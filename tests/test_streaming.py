"""Streaming jobs: exactly-once extract loads across restarts, exact lateness, running maximum."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import types as T

from dimkit.errors import StoreError
from dimkit.operators.ordered import prior_max
from dimkit.session import checkpoint_dir
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec
from dimkit.streaming import extract_stream as ES
from dimkit.streaming import usage_stream as US

SPEC = TableSpec(["k"], ["v"])
SCHEMA = T.StructType().add("k", "long").add("v", "string").add("extract_date", "date").add("ingested_at", "timestamp_ntz")


def folder(spark, name):
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def ts(d, h):
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(hours=h)


JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
# Landing files of made-up extracts: February lands in two waves ten days apart; March has a
# repeated key and is rejected; a January file lands after February (back-dated).
FILES = [
    [(1, "a", JAN, ts(JAN, 1)), (2, "b", JAN, ts(JAN, 2))],
    [(1, "a2", FEB, ts(FEB, 1))],
    [(3, "c", FEB, ts(FEB, 240))],
    [(1, "x", JAN, ts(FEB, 300))],
    [(2, "m", MAR, ts(MAR, 1)), (2, "n", MAR, ts(MAR, 2))],
]


def run(spark, landing, store, checkpoint, finished=True):
    ES.stage_extracts(spark, landing, SCHEMA, f"{store.path}-landed", checkpoint, max_files_per_trigger=1).awaitTermination()
    return ES.apply_landings(store, ES.staged_extracts(spark, f"{store.path}-landed", SCHEMA), SPEC, finished)


def state(store):
    return Counter(tuple(r) for r in store.read().collect())


def test_extract_stream_applies_loads_in_landing_order(spark):
    landing, base = folder(spark, "landing"), folder(spark, "dim")
    for i, rows in enumerate(FILES):
        land(spark, f"{landing}/f{i}", rows)
    store = DimensionStore(spark, base)
    run(spark, f"{landing}/*", store, f"{base}-ckpt")
    got = state(store)
    assert got == Counter(
        {
            (1, "a", JAN, ts(JAN, 1), JAN, FEB, 0): 1,
            (1, "a2", None, None, FEB, dt.date(9999, 12, 31), 1): 1,
            (2, "b", JAN, ts(JAN, 2), JAN, dt.date(9999, 12, 31), 1): 1,
            (3, "c", None, None, FEB, dt.date(9999, 12, 31), 1): 1,
        }
    )
    feed = {(r.load_date, r.change_type, r.k) for r in ES.stream_changes(store).collect()}
    assert feed == {(JAN, "insert", 1), (JAN, "insert", 2), (FEB, "close", 1), (FEB, "insert", 1), (FEB, "insert", 3)}


def test_extract_stream_restart_gives_the_same_result(spark):
    landing, base = folder(spark, "landing"), folder(spark, "dim")
    store = DimensionStore(spark, base)
    for i, rows in enumerate(FILES[:2]):
        land(spark, f"{landing}/f{i}", rows)
    run(spark, f"{landing}/*", store, f"{base}-ckpt", finished=False)
    for i, rows in enumerate(FILES[2:], start=2):
        land(spark, f"{landing}/f{i}", rows)
    run(spark, f"{landing}/*", DimensionStore(spark, base), f"{base}-ckpt")

    once_landing, once_base = folder(spark, "landing"), folder(spark, "dim")
    for i, rows in enumerate(FILES):
        land(spark, f"{once_landing}/f{i}", rows)
    once = DimensionStore(spark, once_base)
    run(spark, f"{once_landing}/*", once, f"{once_base}-ckpt")
    assert state(DimensionStore(spark, base)) == state(once)


def test_rerun_applies_nothing_twice(spark):
    store = DimensionStore(spark, folder(spark, "dim"))
    staged = spark.createDataFrame([r for rows in FILES for r in rows], SCHEMA)
    first = [outcome for _, outcome in ES.apply_landings(store, staged, SPEC, finished=True)]
    assert first == ["applied", "applied", "applied", "rejected", "rejected"]
    loads = store.committed_loads()
    assert {o for _, o in ES.apply_landings(DimensionStore(spark, store.path), staged, SPEC, finished=True)} == {"applied before"}
    assert store.committed_loads() == loads


def test_files_and_stops_do_not_alter_streamed_loads(spark):
    """A made-up February extract repeats key 1 an hour later: it is rejected however it is cut."""
    rows = [(1, "a", JAN, ts(JAN, 1)), (2, "b", JAN, ts(JAN, 5)), (1, "c", FEB, ts(FEB, 1)), (1, "d", FEB, ts(FEB, 2)), (2, "e", MAR, ts(MAR, 1))]
    results = []
    for cuts, stop in [([5], 1), ([1, 1, 1, 1, 1], 5), ([1, 1, 1, 1, 1], 3), ([3, 2], 1)]:
        landing, store = folder(spark, "landing"), DimensionStore(spark, folder(spark, "dim"))
        at = 0
        for i, n in enumerate(cuts):
            land(spark, f"{landing}/f{i}", rows[at : at + n])
            at += n
            if i + 1 == stop and stop < len(cuts):
                run(spark, f"{landing}/*", store, f"{store.path}-ckpt", finished=False)
        run(spark, f"{landing}/*", store, f"{store.path}-ckpt")
        feed = Counter((r.load_date, r.change_type, r.k) for r in ES.stream_changes(store).collect())
        results.append((state(store), feed))
    assert all(r == results[0] for r in results)
    assert results[0][1] == Counter({(JAN, "insert", 1): 1, (JAN, "insert", 2): 1, (MAR, "close", 2): 1, (MAR, "insert", 2): 1})


def test_a_landing_ends_after_24_hours_without_rows(spark):
    day, tick = dt.timedelta(hours=24), dt.timedelta(microseconds=1)
    start = ts(JAN, 0)
    times = [start, start + day - tick, start + 2 * day - tick]
    found = ES.landings(spark.createDataFrame([(i, "a", JAN, t) for i, t in enumerate(times)], SCHEMA))
    assert [(x.first, x.last, x.rows) for x in found] == [(times[0], times[1], 2), (times[2], times[2], 1)]


def test_rows_for_an_applied_landing_are_refused(spark):
    store = DimensionStore(spark, folder(spark, "dim"))
    ES.apply_landings(store, spark.createDataFrame(FILES[0], SCHEMA), SPEC, finished=True)
    with pytest.raises(StoreError):
        ES.apply_landings(store, spark.createDataFrame([*FILES[0], (9, "z", JAN, ts(JAN, 3))], SCHEMA), SPEC, finished=True)


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(minutes=rnd.randint(0, 300)), base + dt.timedelta(hours=rnd.randint(0, 500))) for _ in range(400)]
    df = spark.createDataFrame(rows, "r timestamp_ntz, v timestamp_ntz")
    got = {(r.r, r.v, r.p) for r in prior_max(df, "r", "v", "p").collect()}
    want = set()
    for r, v in rows:
        earlier = [v2 for r2, v2 in rows if r2 < r]
        want.add((r, v, max(earlier) if earlier else None))
    assert got == want


USAGE = "event_id bigint, subscriber_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, event_type string, units bigint"


@pytest.mark.parametrize("cuts", [[7], [3, 7], [5, 6, 7], [1, 2, 3, 4, 5, 6, 7]])
@pytest.mark.parametrize("order", [1, -1])
def test_usage_counts_do_not_depend_on_files(spark, cuts, order):
    t0 = dt.datetime(2025, 3, 1, 10)
    # Made-up usage rows: after event 4 (45 days ahead) arrives, events 3 and 5 are more than 30
    # days behind and too late, but event 6, which arrives in the same moment, is not; event 2 is
    # re-sent; event 1 arrives twice identically.
    rows = [
        (1, 10, t0, t0, "data", 5),
        (1, 10, t0, t0, "data", 5),
        (4, 12, t0 + dt.timedelta(days=45), t0 + dt.timedelta(hours=1), "data", 7),
        (6, 12, t0, t0 + dt.timedelta(hours=1), "voice", 60),
        (6, 12, t0, t0 + dt.timedelta(hours=2), "voice", 61),
        (3, 10, t0 + dt.timedelta(days=1), t0 + dt.timedelta(hours=3), "data", 9),
        (5, None, t0, t0 + dt.timedelta(hours=4), "sms", 1),
    ][::order]
    landing, staged = folder(spark, "usage"), folder(spark, "usage-arrived")
    schema = spark.createDataFrame([], USAGE).schema
    for i, (start, end) in enumerate(zip([0, *cuts], cuts)):
        spark.createDataFrame(rows[start:end], USAGE).coalesce(1).write.parquet(f"{landing}/{i}")
        if i != 1:  # the stream stops and starts again between files
            US.stage_usage(spark, f"{landing}/*", schema, staged, f"{staged}-checkpoint", max_files_per_trigger=1).awaitTermination()
    US.stage_usage(spark, f"{landing}/*", schema, staged, f"{staged}-checkpoint").awaitTermination()
    got = {tuple(r) for r in US.hourly_usage(US.counted_events(spark.read.parquet(staged))).collect()}
    hour = dt.datetime(2025, 3, 1, 10)
    assert got == {
        (hour, "data", 1, 5, 1),
        (hour, "voice", 1, 60, 1),
        (hour + dt.timedelta(days=45), "data", 1, 7, 1),
    }


def test_hourly_windows_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on 2025-03-09 does not exist on Los Angeles clocks; event times are wall-clock values.
        ts = dt.datetime(2025, 3, 9, 2, 30)
        df = spark.createDataFrame(
            [(1, 5, ts, ts, "data", 1)],
            "event_id bigint, subscriber_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, event_type string, units bigint",
        )
        assert [r.window_start for r in US.hourly_usage(df).collect()] == [dt.datetime(2025, 3, 9, 2, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
