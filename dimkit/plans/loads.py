"""Single-load jobs over the subscriber and plan tables, and the merge steps they are made of.

Each job reads the bronze tables below ``root``, runs one load (or one step of it) for a load
date and returns the resulting rows. Jobs that persist their result write it to a new
:class:`~dimkit.sources.store.DimensionStore` below the session's checkpoint folder and
return a read of the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.errors import BackDatedLoad, LoadRejected, StoreError
from dimkit.functions.validity import as_date
from dimkit.operators import loads as L
from dimkit.operators import versions as V
from dimkit.plans.tables import (
    DEFAULT_LOAD_DATE,
    PLAN_EXTRACTS,
    SUBSCRIBER_EXTRACTS,
    SUBSCRIBER_HISTORY,
    extract,
    table,
)
from dimkit.session import work_root
from dimkit.sources import fs
from dimkit.sources.store import DimensionStore
from dimkit.spec import SUBSCRIBER, TableSpec


def _inputs(spark: SparkSession, root: str, load_date) -> tuple[DataFrame, DataFrame, dt.date]:
    d = as_date(load_date)
    return table(spark, root, SUBSCRIBER_HISTORY), extract(spark, root, SUBSCRIBER_EXTRACTS, d), d


# --------------------------------------------------------------------------- merge steps
def stamp_validity(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Every row of one subscriber extract as an open version from the load date."""
    d = as_date(load_date)
    return V.stamp_validity(extract(spark, root, SUBSCRIBER_EXTRACTS, d), d)


def version_projection(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Subscriber extract rows shaped as new versions of the stored subscriber dimension."""
    target, source, d = _inputs(spark, root, load_date)
    return V.version_projection(source, target.schema, SUBSCRIBER, d)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The open versions of the stored subscriber dimension."""
    return V.current_rows(table(spark, root, SUBSCRIBER_HISTORY))


def change_detect(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE, null_safe: bool = False) -> DataFrame:
    """Subscriber extract rows whose tracked values differ from an open stored version."""
    target, source, _ = _inputs(spark, root, load_date)
    return V.change_detect(target, source, SUBSCRIBER, null_safe)


def key_match(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Each extract row paired with every stored version of its subscriber, with both plans."""
    target, source, _ = _inputs(spark, root, load_date)
    pairs = V.key_match(target, source.select("subscriber_id", "plan_id"), ["subscriber_id"])
    return pairs.select(
        "subscriber_id",
        "effective_start_date",
        "effective_end_date",
        "active_flag",
        F.col("plan_id").alias("target_plan_id"),
        F.col("source_plan_id"),
    )


def expire_changed(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """The stored subscriber dimension with changed open versions closed at the load date."""
    target, source, d = _inputs(spark, root, load_date)
    return V.expire_changed(target, source, SUBSCRIBER, d)


def new_keys(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """First versions for extract rows whose subscriber has no stored version."""
    target, source, d = _inputs(spark, root, load_date)
    return V.new_keys(target, source, SUBSCRIBER, d)


def successor_versions(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """New versions for extract rows whose subscriber has no open version after expiring and adding."""
    target, source, d = _inputs(spark, root, load_date)
    return V.successors(target, source, SUBSCRIBER, d)


# --------------------------------------------------------------------------- whole loads
def load_type2(
    spark: SparkSession,
    store: DimensionStore,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool = False,
    check_date: bool = True,
    base: DataFrame | None = None,
) -> int:
    """Validate, then store one Type 2 load of ``source`` onto the table in ``store``.

    Fails with :class:`LoadRejected` before writing when a source key is NULL or repeated, or
    (with ``check_date``) when the load is back-dated. Returns the stored load number.

    An empty store starts from ``base`` when given (a dimension kept elsewhere until now): the
    first stored load is then the whole table after this load, written in one go. Without
    ``base`` the first load stores every source row and column as an open version.
    """
    if not store.exists():
        if base is None:
            L.validate_source_keys(source, spec.keys)
            return store.write_type2(V.stamp_validity(source, load_date))
        L.validate_load(source, spec.keys, base, load_date if check_date else None)
        return store.write_type2(L.scd2_apply(base, source, spec, load_date, null_safe))
    current = store.read_open()
    L.validate_load(source, spec.keys, current, load_date if check_date else None)
    return store.write_type2(L.scd2_load(current, source, spec, load_date, null_safe))


def seeded_store(spark: SparkSession, history: DataFrame, name: str) -> DimensionStore:
    """A new store holding ``history`` as its first load (a dimension taken over from elsewhere)."""
    store = DimensionStore(spark, work_root(spark, name))
    store.write_type2(history)
    return store


def subscriber_scd2_load(
    spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE, null_safe: bool = False
) -> DataFrame:
    """Type 2 load of one subscriber extract onto the stored subscriber history.

    The source keys are checked first: an extract with a NULL or repeated key is rejected,
    nothing is written and no rows are returned. A load dated before the newest stored version
    raises :class:`BackDatedLoad`. Otherwise the new state is written as one load
    and read back.
    """
    target, source, d = _inputs(spark, root, load_date)
    store = DimensionStore(spark, work_root(spark, "subscriber_dimension"))
    try:
        load_type2(spark, store, source, SUBSCRIBER, d, null_safe, base=target)
    except BackDatedLoad:
        raise
    except LoadRejected:
        return spark.createDataFrame([], target.schema)
    return store.read()


def subscriber_scd2_load_null_safe(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """As :func:`subscriber_scd2_load`, but a change to or from NULL also starts a new version."""
    return subscriber_scd2_load(spark, root, load_date, null_safe=True)


def change_data_feed(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """The versions one subscriber load closes and inserts, as a feed for downstream consumers.

    A load that fails key validation yields no rows.
    """
    target, source, d = _inputs(spark, root, load_date)
    try:
        L.validate_source_keys(source, SUBSCRIBER.keys)
    except LoadRejected:
        return spark.createDataFrame([], T.StructType([T.StructField("change_type", T.StringType())] + target.schema.fields))
    return L.scd2_changes(target, source, SUBSCRIBER, d)


def dimension_bootstrap(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE, store_path: str | None = None) -> DataFrame:
    """Create the subscriber dimension from its first extract, every row and column kept open.

    Refuses to run when anything already exists at the store path, readable or not, so an
    existing dimension is never overwritten. An empty extract creates an empty dimension that
    still reads back with the full schema.
    """
    d = as_date(load_date)
    source = extract(spark, root, SUBSCRIBER_EXTRACTS, d)
    path = store_path or work_root(spark, "subscriber_dimension")
    if fs.exists(spark, path) and (fs.list_dirs(spark, path) or fs.has_files(spark, path)):
        raise StoreError(f"a dimension already exists at {path}; bootstrap only creates")
    store = DimensionStore(spark, path)
    load_type2(spark, store, source, SUBSCRIBER, d)
    return store.read()


def dimension_history_read(spark: SparkSession, root: str) -> DataFrame:
    """Store the subscriber history, apply the 2025-01-01 and 2025-02-01 loads, and read it back.

    A rejected load leaves the stored state as it was.
    """
    store = seeded_store(spark, table(spark, root, SUBSCRIBER_HISTORY), "subscriber_dimension")
    for d in (dt.date(2025, 1, 1), dt.date(2025, 2, 1)):
        try:
            load_type2(spark, store, extract(spark, root, SUBSCRIBER_EXTRACTS, d), SUBSCRIBER, d)
        except LoadRejected:
            continue
    return store.read()


def plan_scd1_upsert(
    spark: SparkSession, root: str, first_date=dt.date(2025, 1, 1), second_date=dt.date(2025, 2, 1)
) -> DataFrame:
    """Type 1 plan table: the first extract, then the second upserted on ``plan_id``.

    The tracked columns come from the active Type 1 control row for ``plan_extracts``. Both
    extracts must have unique, non-NULL keys.
    """
    from dimkit.plans.configured import control_spec

    spec = control_spec(spark, root, PLAN_EXTRACTS, expect="scd1")
    first = extract(spark, root, PLAN_EXTRACTS, as_date(first_date))
    second = extract(spark, root, PLAN_EXTRACTS, as_date(second_date))
    L.validate_source_keys(first, spec.keys, "first extract")
    L.validate_source_keys(second, spec.keys, "second extract")
    store = DimensionStore(spark, work_root(spark, "plan_table"))
    store.write_plain(first)
    store.write_plain(L.scd1_upsert(store.read(), second, spec))
    return store.read()


def table_overwrite_refresh(spark: SparkSession, root: str, load_date=dt.date(2025, 3, 1)) -> DataFrame:
    """Full refresh of the plan table from one extract, repeated rows and all."""
    d = as_date(load_date)
    store = DimensionStore(spark, work_root(spark, "plan_table"))
    store.write_plain(extract(spark, root, PLAN_EXTRACTS, dt.date(2025, 1, 1)))
    store.write_plain(extract(spark, root, PLAN_EXTRACTS, d))
    return store.read()
