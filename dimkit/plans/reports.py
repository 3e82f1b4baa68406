"""Report jobs over the stored subscriber history, the extracts and the usage feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.validity import as_date
from dimkit.operators import extracts as X
from dimkit.operators import history as H
from dimkit.operators import sketches as S
from dimkit.operators import usage as U
from dimkit.operators import versions as V
from dimkit.plans.tables import (
    DEFAULT_LOAD_DATE,
    SUBSCRIBER_EXTRACTS,
    SUBSCRIBER_HISTORY,
    USAGE_EVENTS,
    extract,
    extract_dates,
    table,
)
from dimkit.session import work_root
from dimkit.sources.bronze import bronze_scan as _bronze_scan
from dimkit.sources.store import DimensionStore
from dimkit.spec import SUBSCRIBER

FORMAT_COLUMNS = ("msisdn", "status", "region_code")


# ----------------------------------------------------------------------------- scans
def bronze_scan(spark: SparkSession, root: str, name: str = SUBSCRIBER_EXTRACTS) -> DataFrame:
    """A bronze table exactly as stored."""
    return _bronze_scan(spark, root, name)


def bronze_preview(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE, n: int = 100) -> DataFrame:
    """The first ``n`` rows of one subscriber extract in key order, NULL keys first.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows.
    """
    return extract(spark, root, SUBSCRIBER_EXTRACTS, as_date(load_date)).orderBy(F.col("subscriber_id").asc_nulls_first()).limit(n)


# ----------------------------------------------------------------------------- history
def point_in_time_snapshot(spark: SparkSession, root: str, as_of=dt.date(2024, 11, 15)) -> DataFrame:
    """The stored subscriber dimension as it stood on ``as_of``."""
    return H.point_in_time(table(spark, root, SUBSCRIBER_HISTORY), as_date(as_of))


def key_version_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's versions in order, with number, length in days and whether current."""
    return H.version_timeline(table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER, extra=("plan_id", "status"))


def history_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose stored history breaks a Type 2 rule, one row per key and issue."""
    return H.integrity_audit(table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER)


def column_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each tracked column differs between a stored version and its successor."""
    return H.column_change_counts(table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER)


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The stored history without empty intervals and with equal adjacent versions merged,
    written as a new load of a compacted copy and read back."""
    store = DimensionStore(spark, work_root(spark, "subscriber_compacted"))
    store.write_type2(H.compact(table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER))
    return store.read()


def history_repair(spark: SparkSession, root: str) -> DataFrame:
    """The stored history repaired: one unbroken line of versions per key, lost successors rebuilt
    from the extracts. Written as a new load of a repaired copy and read back."""
    store = DimensionStore(spark, work_root(spark, "subscriber_repaired"))
    ties = ["plan_id", "account_id", "msisdn", "status", "region_code", "credit_limit"]
    repaired = H.repair(table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER, table(spark, root, SUBSCRIBER_EXTRACTS), ties)
    store.write_type2(repaired)
    return store.read()


def account_plan_mix_current(spark: SparkSession, root: str) -> DataFrame:
    """Current subscribers per billing account and plan, with the plan's share of the account."""
    return U.plan_mix(V.current_rows(table(spark, root, SUBSCRIBER_HISTORY)))


def approx_version_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed subscriber version lengths, in days."""
    hist = table(spark, root, SUBSCRIBER_HISTORY)
    closed = hist.where((F.col("active_flag") == 0) & F.col("subscriber_id").isNotNull())
    days = closed.select(F.datediff("effective_end_date", "effective_start_date").alias("days"))
    return S.approx_quantiles(days, "days")


# ----------------------------------------------------------------------------- extracts
def source_key_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per subscriber extract: NULL, repeated and conflicting keys, and whether it may load."""
    return X.key_validation(table(spark, root, SUBSCRIBER_EXTRACTS), SUBSCRIBER)


def extract_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber extracts with exact repeats collapsed, and the number of copies of each."""
    return X.exact_dedup(table(spark, root, SUBSCRIBER_EXTRACTS))


def bad_row_quarantine(spark: SparkSession, root: str, load_date=dt.date(2025, 9, 1)) -> DataFrame:
    """Quarantined rows of one extract (NULL keys, conflicting keys), with the reason.

    Distinct rows are written once below the checkpoint folder, partitioned by reason, so the
    loadable remainder (``reason=loadable``) is kept for loading next to the quarantine.
    """
    d = as_date(load_date)
    out = work_root(spark, "subscriber_quarantine")
    _, quarantined = X.write_classified(extract(spark, root, SUBSCRIBER_EXTRACTS, d), SUBSCRIBER, out)
    return quarantined


def late_extract_report(spark: SparkSession, root: str) -> DataFrame:
    """When each subscriber extract landed, which landed after a later one, and late rows."""
    return X.landing_report(table(spark, root, SUBSCRIBER_EXTRACTS))


def missing_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Current or once-seen subscribers absent from the latest extract, with when last seen."""
    return X.missing_keys(table(spark, root, SUBSCRIBER_HISTORY), table(spark, root, SUBSCRIBER_EXTRACTS), SUBSCRIBER)


def reopened_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers that vanished from the extracts and came back, one row per absence."""
    ex = table(spark, root, SUBSCRIBER_EXTRACTS)
    return X.absences(spark, ex, SUBSCRIBER, extract_dates(ex))


def extract_diff(spark: SparkSession, root: str, first=dt.date(2025, 1, 1), second=dt.date(2025, 2, 1)) -> DataFrame:
    """Key-by-key differences in tracked columns between two subscriber extracts."""
    a = extract(spark, root, SUBSCRIBER_EXTRACTS, as_date(first))
    b = extract(spark, root, SUBSCRIBER_EXTRACTS, as_date(second))
    return X.extract_diff(a, b, SUBSCRIBER)


def formatting_only_changes(spark: SparkSession, root: str) -> DataFrame:
    """Text values that changed between consecutive extracts only in case, spacing or prefix."""
    ex = table(spark, root, SUBSCRIBER_EXTRACTS)
    return X.formatting_only_changes(spark, ex, SUBSCRIBER, extract_dates(ex), FORMAT_COLUMNS)


def plan_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers moving between plans from one extract to the next."""
    ex = table(spark, root, SUBSCRIBER_EXTRACTS)
    return X.plan_migrations(spark, ex, SUBSCRIBER, extract_dates(ex))


def sampled_change_rate(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Estimated share of subscribers whose tracked values changed between consecutive extracts.

    ``fraction`` of the keys take part, chosen by hash, so that a key is in the sample of every
    extract or of none. By default all do. With n keys in the sample, a rate r has a standard error
    of sqrt(r * (1 - r) / n).
    """
    ex = table(spark, root, SUBSCRIBER_EXTRACTS)
    return X.change_share(spark, ex, SUBSCRIBER, extract_dates(ex), fraction)


def approx_distinct_keys_per_extract(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscribers per extract (HyperLogLog++)."""
    return S.approx_distinct(table(spark, root, SUBSCRIBER_EXTRACTS), "extract_date", "subscriber_id")


def approx_top_accounts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Billing accounts holding at least ``min_share`` of all subscriber extract rows."""
    return S.heavy_hitters(table(spark, root, SUBSCRIBER_EXTRACTS), "account_id", min_share)


def load_action_preview(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Dry run of a subscriber Type 2 load: what it would do to each key. Nothing is written."""
    d = as_date(load_date)
    return V.load_actions(table(spark, root, SUBSCRIBER_HISTORY), extract(spark, root, SUBSCRIBER_EXTRACTS, d), SUBSCRIBER)


# ----------------------------------------------------------------------------- usage
def usage_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The usage feed reduced to one row per event, keeping the latest re-send."""
    return U.latest_per_event(table(spark, root, USAGE_EVENTS))
