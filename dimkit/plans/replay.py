"""Backfills: applying many extracts in date order.

Extracts that fail key validation are found for all dates at once, with one aggregation. The others
are then applied in one pass, key by key, and the result is stored as one load
(:mod:`dimkit.operators.backfill`). Where every single load has to be stored or looked at,
:func:`replay_type2` walks the dates on the driver (one entry per extract, never per row) while each
load runs as a distributed job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.validity import as_date
from dimkit.operators import backfill as B
from dimkit.operators import extracts as X
from dimkit.operators import history as H
from dimkit.operators import loads as L
from dimkit.operators import usage as U
from dimkit.operators import versions as V
from dimkit.plans.tables import PLAN_EXTRACTS, SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY, USAGE_EVENTS, extract_dates, table
from dimkit.session import work_root
from dimkit.sources import fs
from dimkit.sources.bronze import extract_for, table_path
from dimkit.sources.store import DimensionStore
from dimkit.spec import PLAN_HISTORY, SUBSCRIBER, TableSpec

Step = Callable[[dt.date, DimensionStore, DataFrame], None]

# Backfilled dimensions built in this application, by job and input fingerprint: a job that
# needs the same dimension again (usage attribution, fee lookups) reads the stored one instead
# of replaying every extract. The fingerprint covers every input file's length and time.
_BUILT: dict[tuple, str] = {}


def _reuse(spark: SparkSession, root: str, job: str, inputs, build: Callable[[], DimensionStore]) -> DimensionStore:
    key = (spark.sparkContext.applicationId, job, root, tuple(fs.fingerprint(spark, table_path(root, t)) for t in inputs))
    path = _BUILT.get(key)
    if path is not None:
        store = DimensionStore(spark, path)
        if store.exists():
            return store
    store = build()
    if store.exists():
        _BUILT[key] = store.path
    return store


def replay_type2(
    store: DimensionStore,
    extracts: DataFrame,
    spec: TableSpec,
    dates: list[dt.date],
    skip: set[dt.date] = frozenset(),
    null_safe: bool = False,
    before_load: Step | None = None,
) -> list[dt.date]:
    """Apply the extract of each date in ``dates`` (ascending) as a stored Type 2 load.

    An empty store is created from the first applied extract, every row and column kept.
    Dates in ``skip`` are left out. ``before_load`` sees each date, the store and the source
    before the load. Returns the applied dates.
    """
    applied = []
    for d in sorted(dates):
        if d in skip:
            continue
        source = extract_for(extracts, d)
        if before_load is not None:
            before_load(d, store, source)
        if not store.exists():
            store.write_type2(V.stamp_validity(source, d))
        else:
            store.write_type2(L.scd2_load(store.read_open(), source, spec, d, null_safe))
        applied.append(d)
    return applied


def _note(store: DimensionStore, name: str, dates) -> None:
    fs.write_text(store.spark, f"{store.path}/_{name}", "\n".join(str(d) for d in sorted(dates)))


def subscriber_replay_store(spark: SparkSession, root: str) -> DimensionStore:
    """Backfill every subscriber extract onto the stored history; returns the store.

    Extracts with a NULL or repeated key are rejected whole; their dates are listed in the
    store's ``_rejected`` file. A backfill of unchanged inputs built earlier in the same
    application is reused.
    """
    return _reuse(spark, root, "subscriber", (SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY), lambda: _subscriber_replay(spark, root))


def _subscriber_replay(spark: SparkSession, root: str) -> DimensionStore:
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    rejected = X.rejected_dates(extracts, SUBSCRIBER)
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    store.write_type2(B.apply_extracts(table(spark, root, SUBSCRIBER_HISTORY), X.without_dates(extracts, rejected), SUBSCRIBER))
    _note(store, "rejected", rejected)
    return store


def subscriber_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber dimension after every accepted extract, applied in date order."""
    return subscriber_replay_store(spark, root).read()


def plan_replay_store(spark: SparkSession, root: str) -> DimensionStore:
    """Build the Type 2 plan dimension from all plan extracts, starting from nothing.

    The source's own ``active_flag`` (a sellable flag) is replaced by the validity flag. A
    dimension of unchanged inputs built earlier in the same application is reused.
    """
    return _reuse(spark, root, "plan", (PLAN_EXTRACTS,), lambda: _plan_replay(spark, root))


def _plan_replay(spark: SparkSession, root: str) -> DimensionStore:
    extracts = table(spark, root, PLAN_EXTRACTS)
    dates = extract_dates(extracts)
    rejected = set(X.rejected_dates(extracts, PLAN_HISTORY))
    store = DimensionStore(spark, work_root(spark, "plan_dimension"))
    _note(store, "rejected", rejected)
    accepted = [d for d in dates if d not in rejected]
    if accepted:
        first = V.stamp_validity(extract_for(extracts, accepted[0]), accepted[0])
        store.write_type2(B.apply_extracts(first, X.without_dates(extracts, [*rejected, accepted[0]]), PLAN_HISTORY))
    return store


def plan_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The plan dimension, one row per version (empty when every extract was rejected)."""
    store = plan_replay_store(spark, root)
    if not store.exists():
        return spark.createDataFrame([], V.version_schema(table(spark, root, PLAN_EXTRACTS).schema))
    return store.read()


def plan_fee_as_of(spark: SparkSession, root: str, as_of=dt.date(2025, 6, 15)) -> DataFrame:
    """Each plan's name and monthly fee valid on ``as_of``, from the plan dimension."""
    dim = plan_history_replay(spark, root)
    return H.point_in_time(dim, as_date(as_of)).select("plan_id", "plan_name", "monthly_fee", "effective_start_date")


def plan_dimension_audit(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 rule breaks in the plan dimension built from the plan extracts, per plan and issue
    (several open versions, no open version, empty intervals, flag mismatches, gaps, overlaps)."""
    return H.integrity_audit(plan_history_replay(spark, root), PLAN_HISTORY).withColumnRenamed("subscriber_id", "plan_id")


def load_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per extract date of the subscriber backfill: what the load did to how many keys.

    Counts are taken against the state before each load; a rejected extract has status
    'rejected', NULL counts, and leaves the state unchanged.
    """
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    dates = extract_dates(extracts)
    rejected = set(X.rejected_dates(extracts, SUBSCRIBER))
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    store.write_type2(table(spark, root, SUBSCRIBER_HISTORY))
    _note(store, "rejected", rejected)
    rows = []

    def count_actions(d: dt.date, st: DimensionStore, source: DataFrame) -> None:
        actions = V.load_actions(st.read(), source, SUBSCRIBER)
        got = {r["action"]: r["n"] for r in actions.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows.append((d, "loaded", *[int(got.get(a, 0)) for a in ("new", "reopened", "changed", "unchanged", "missing")]))

    replay_type2(store, extracts, SUBSCRIBER, dates, rejected, before_load=count_actions)
    rows += [(d, "rejected", None, None, None, None, None) for d in rejected]
    schema = (
        "extract_date date, status string, new_keys bigint, reopened_keys bigint, changed_keys bigint, "
        "unchanged_keys bigint, missing_keys bigint"
    )
    return spark.createDataFrame(sorted(rows), schema)


def clean_extract_replay(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber dimension after every extract, each cleaned first, applied in date order."""
    return clean_replay_store(spark, root).read()


def clean_replay_store(spark: SparkSession, root: str) -> DimensionStore:
    """:func:`clean_extract_replay`'s table; one of unchanged inputs built earlier in the same application is
    reused."""
    return _reuse(spark, root, "clean", (SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY), lambda: _clean_replay(spark, root))


def _clean_replay(spark: SparkSession, root: str) -> DimensionStore:
    """Backfill that cleans each extract first: repeats collapse, NULL and conflicting keys go
    to quarantine, the rest is applied. No extract is rejected whole.

    Cleaning does not depend on the dimension, so every extract is cleaned at once. The quarantine
    is stored beside the dimension, by extract date and reason.
    """
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    loadable = X.loadable_rows(extracts, SUBSCRIBER, f"{store.path}_classified")
    store.write_type2(B.apply_extracts(table(spark, root, SUBSCRIBER_HISTORY), loadable, SUBSCRIBER))
    return store


def subscriber_scd1_series(spark: SparkSession, root: str) -> DataFrame:
    """Current-state subscriber table kept by Type 1 upserts of every extract in date order.

    The first accepted extract becomes the table; extracts with a NULL or repeated key are
    rejected whole and listed in the store's ``_rejected`` file.
    """
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    dates = extract_dates(extracts)
    rejected = set(X.rejected_dates(extracts, SUBSCRIBER))
    store = DimensionStore(spark, work_root(spark, "subscriber_current"))
    for d in dates:
        if d in rejected:
            continue
        source = extract_for(extracts, d)
        if not store.exists():
            store.write_plain(source)
        else:
            store.write_plain(L.scd1_upsert(store.read(), source, SUBSCRIBER))
    _note(store, "rejected", rejected)
    if not store.exists():
        return spark.createDataFrame([], extracts.schema)
    return store.read()


def usage_version_attribution(spark: SparkSession, root: str, dimension: DataFrame | None = None) -> DataFrame:
    """Each de-duplicated usage event with the plan, account and version start in force on its
    day, from the backfilled subscriber dimension (or ``dimension`` when given)."""
    dim = dimension if dimension is not None else subscriber_history_replay(spark, root)
    events = U.latest_per_event(table(spark, root, USAGE_EVENTS))
    out = U.attribute_to_versions(events, dim)
    return out.select(
        "event_id", "subscriber_id", "event_ts", "event_type", "units", "charge", "plan_id", "account_id", "effective_start_date"
    )


def usage_by_plan_daily(spark: SparkSession, root: str, dimension: DataFrame | None = None) -> DataFrame:
    """Daily usage per plan in force and event type; unattributed usage under a NULL plan."""
    return U.daily_totals(usage_version_attribution(spark, root, dimension))


def usage_by_account_monthly(spark: SparkSession, root: str, dimension: DataFrame | None = None) -> DataFrame:
    """Monthly usage per billing account in force and event type; unattributed usage under a
    NULL account."""
    return U.monthly_totals(usage_version_attribution(spark, root, dimension))
