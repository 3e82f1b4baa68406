"""The streamed subscriber loads equal a plain-Python replay of the same landing order."""

from __future__ import annotations

from collections import Counter

from dimkit.streaming import extract_stream as ES
from tests.brute import scd2, stream_loads, valid_keys

TRACKED = ["msisdn", "account_id", "plan_id", "status", "region_code", "credit_limit", "address", "services"]


def freeze(v):
    if isinstance(v, (list, tuple)):
        return tuple(freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(freeze(x) for x in v)
    return v


def test_stream_equals_python_replay(spark, sf01):
    extracts = [r.asDict(recursive=False) for r in spark.read.parquet(f"{sf01}/subscriber_extracts.parquet").collect()]
    history = [r.asDict(recursive=False) for r in spark.read.parquet(f"{sf01}/subscriber_history.parquet").collect()]
    cols = list(extracts[0].keys())
    state, feed = history, Counter()
    for d, rows in stream_loads(extracts):
        if not valid_keys(rows, "subscriber_id"):
            continue
        latest = max((r["effective_start_date"] for r in state if r["active_flag"] == 1), default=None)
        if latest is not None and d < latest:
            continue
        after = scd2(state, rows, "subscriber_id", TRACKED, cols, d)
        # The brute-force load keeps stored rows in place and appends new versions.
        for old, new in zip(state, after):
            if old["active_flag"] == 1 and new["active_flag"] == 0:
                feed[(d, "close", new["subscriber_id"], new["plan_id"], new["effective_start_date"], new["effective_end_date"])] += 1
        for new in after[len(state):]:
            feed[(d, "insert", new["subscriber_id"], new["plan_id"], new["effective_start_date"], new["effective_end_date"])] += 1
        state = after
    store = ES._run_subscriber_stream(spark, sf01)
    stored = store.read()
    columns = stored.columns
    got = Counter(freeze(tuple(r)) for r in stored.collect())
    want = Counter(freeze(tuple(r[c] for c in columns)) for r in state)
    assert got == want
    streamed = ES.stream_changes(store).select(
        "load_date", "change_type", "subscriber_id", "plan_id", "effective_start_date", "effective_end_date"
    )
    assert Counter(tuple(r) for r in streamed.collect()) == feed
