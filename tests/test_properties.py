"""Properties of Type 2 loads over random sequences of small extracts."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimkit.operators import loads as L
from dimkit.operators import versions as V
from dimkit.plans.loads import load_type2
from dimkit.session import checkpoint_dir
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec
from tests.brute import scd2

COLS = ["k", "a", "b", "note"]
SCHEMA = "k int, a string, b array<string>, note string"
SPEC = TableSpec(["k"], ["a", "b"])

row = st.fixed_dictionaries(
    {
        "a": st.sampled_from([None, "x", "X", "x "]),
        "b": st.sampled_from([None, [], ["p"], ["p", None], ["p", "q"]]),
        "note": st.sampled_from([None, "n1", "n2"]),
    }
)
extract = st.dictionaries(st.integers(1, 6), row, max_size=6).map(
    lambda d: [dict(k=k, **v) for k, v in sorted(d.items())]
)


def as_tuples(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in COLS + ["effective_start_date", "effective_end_date", "active_flag"])) for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(extract, min_size=1, max_size=4), st.booleans())
def test_loads_follow_the_rules(spark, extracts, null_safe):
    store = DimensionStore(spark, f"{checkpoint_dir(spark)}/prop-{uuid.uuid4().hex[:8]}")
    expected, seen_closed = [], Counter()
    for i, ex in enumerate(extracts):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=30 * i)
        df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in ex], SCHEMA)
        load_type2(spark, store, df, SPEC, d, null_safe)
        if i == 0:
            expected = [dict(r, effective_start_date=d, effective_end_date=dt.date(9999, 12, 31), active_flag=1) for r in ex]
        else:
            expected = scd2(expected, ex, "k", ["a", "b"], COLS, d, null_safe)
        got = [r.asDict() for r in store.read().collect()]
        assert as_tuples(got) == as_tuples(expected)
        # Closed rows never change once written.
        closed = as_tuples([r for r in got if r["active_flag"] == 0])
        assert not (seen_closed - closed)
        seen_closed = closed
        # Each key ever seen has exactly one open version, and its versions meet without overlap.
        keys = {r["k"] for r in got}
        for k in keys:
            versions = sorted((r["effective_start_date"], r["effective_end_date"]) for r in got if r["k"] == k)
            assert sum(1 for r in got if r["k"] == k and r["active_flag"] == 1) == 1
            for (s1, e1), (s2, e2) in zip(versions, versions[1:]):
                assert e1 == s2 or s1 == e1
    # Repeating the last extract changes nothing.
    last = spark.createDataFrame([tuple(r[c] for c in COLS) for r in extracts[-1]], SCHEMA)
    before = as_tuples([r.asDict() for r in store.read().collect()])
    load_type2(spark, store, last, SPEC, d, null_safe)
    assert as_tuples([r.asDict() for r in store.read().collect()]) == before


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(extract, extract, st.booleans())
def test_load_equals_its_steps_in_turn(spark, first, second, null_safe):
    """Closing changed versions, adding new keys, then successors gives the one-shuffle load."""
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    target = V.stamp_validity(spark.createDataFrame([tuple(r[c] for c in COLS) for r in first], SCHEMA), d1)
    source = spark.createDataFrame([tuple(r[c] for c in COLS) for r in second], SCHEMA)
    staged = V.expire_changed(target, source, SPEC, d2, null_safe).unionByName(V.new_keys(target, source, SPEC, d2))
    stepwise = staged.unionByName(V.successor_versions(staged, source, SPEC, d2))
    one_shuffle = L.scd2_apply(target, source, SPEC, d2, null_safe)
    assert as_tuples([r.asDict() for r in stepwise.collect()]) == as_tuples([r.asDict() for r in one_shuffle.collect()])


@pytest.mark.parametrize("null_safe", [False, True])
def test_steps_with_repeated_and_null_keys(spark, null_safe):
    """Each step against its definition, row by row, where keys repeat on both sides or are NULL."""
    rnd, d = random.Random(5), dt.date(2025, 2, 1)
    pick = lambda: (rnd.choice([None, *range(12)]), rnd.choice(["a", "b", None]), rnd.choice([[1], [1, None], [], None]))
    spec = TableSpec(["k"], ["v", "w"])
    stored = [(*pick(), dt.date(2025, 1, 1), dt.date(9999, 12, 31), rnd.choice([1, 1, 0, None])) for _ in range(40)]
    rows = [pick() for _ in range(14)]
    target = spark.createDataFrame(stored, "k int, v string, w array<int>, effective_start_date date, effective_end_date date, active_flag int")
    source = spark.createDataFrame(rows, "k int, v string, w array<int>")

    def differ(a, b):
        return any(x != y and (null_safe or None not in (x, y)) for x, y in zip(a[1:3], b[1:3]))

    def as_set(found):
        return Counter(repr(tuple(r)) for r in found)

    after = [
        (*t[:4], d, 0) if t[5] == 1 and t[0] is not None and any(s[0] == t[0] and differ(t, s) for s in rows) else t for t in stored
    ]
    assert as_set(V.expire_changed(target, source, spec, d, null_safe).collect()) == as_set(after)
    closed_only = {t[0] for t in after} - {t[0] for t in after if t[5] == 1}
    lacking = [(*s, d, dt.date(9999, 12, 31), 1) for s in rows if s[0] is None or s[0] in closed_only]
    assert as_set(V.successors(target, source, spec, d, null_safe).collect()) == as_set(lacking)
