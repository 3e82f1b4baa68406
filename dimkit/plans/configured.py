"""Control-table driven loads: resolve a table's settings, then run its strategy.

The control table (``load_control``) decides, per table, whether it is loaded, with which
strategy (Type 1 or Type 2) and which business key and tracked columns. Every check happens
before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.errors import BackDatedLoad, ConfigError, LoadRejected
from dimkit.functions.validity import VALIDITY_COLUMNS, as_date
from dimkit.operators import control as C
from dimkit.operators import loads as L
from dimkit.operators.versions import version_schema
from dimkit.plans.loads import load_type2
from dimkit.plans.tables import DEFAULT_LOAD_DATE, LOAD_CONTROL, STORED_STATE, SUBSCRIBER_EXTRACTS, table
from dimkit.session import work_root
from dimkit.sources import fs
from dimkit.sources.bronze import FLAT, bronze_scan, extract_for, table_path
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec


@dataclass(frozen=True)
class ControlRow:
    table_name: str
    outcome: str
    strategy: str | None
    keys: list[str] | None
    tracked: list[str] | None


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """The control table from a CSV file with a header (empty fields read as NULL) or from Parquet."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    return spark.read.parquet(path)


def control_row_resolve(spark: SparkSession, root: str) -> DataFrame:
    """For every table named in the control table, its resolved load settings or the error."""
    return C.resolve_control(table(spark, root, LOAD_CONTROL))


def resolve(spark: SparkSession, root: str, name: str, control: DataFrame | None = None) -> ControlRow:
    """The resolved settings of one table (a single small row brought to the driver)."""
    control = table(spark, root, LOAD_CONTROL) if control is None else control
    rows = C.resolve_control(control.where(F.col("table_name").eqNullSafe(name))).collect()
    if not rows:
        return ControlRow(name, "no_match", None, None, None)
    r = rows[0]
    return ControlRow(r.table_name, r.outcome, r.strategy, r.key_columns, r.tracked_columns)


def control_spec(spark: SparkSession, root: str, name: str, expect: str | None = None) -> TableSpec:
    """The column roles of ``name``'s counted control row; fails unless it resolves to a load."""
    row = resolve(spark, root, name)
    if row.outcome != "load":
        raise ConfigError(f"{name!r}: control row resolves to {row.outcome!r}")
    if expect is not None and row.strategy != expect:
        raise ConfigError(f"{name!r}: strategy {row.strategy!r}, expected {expect!r}")
    return TableSpec(row.keys, row.tracked)


class Skipped(Exception):
    """The control row says the table is not loaded (``is_scd`` is not 'Y')."""


def run_configured_load(
    spark: SparkSession, root: str, name: str, load_date: dt.date, silver_root: str, non_scd: str = "skip",
    control: DataFrame | None = None, template: str = FLAT,
) -> DimensionStore:
    """Load table ``name`` for ``load_date`` into ``<silver_root>/<name>`` as its control row says.

    A row whose ``is_scd`` is not 'Y' is skipped (:class:`Skipped`), or, with
    ``non_scd='overwrite'``, the table is fully refreshed from the extract. Raises
    :class:`ConfigError` or :class:`LoadRejected` on any problem, always before writing.

    ``control`` is the control table (see :func:`read_control`; by default the one in ``root``),
    ``template`` says where a table's extract lies. A table without an ``extract_date`` column is
    one whole extract, the newest.
    """
    row = resolve(spark, root, name, control)
    if row.outcome in ("no_match", "several", "bad_strategy"):
        raise ConfigError(f"{name!r}: {row.outcome}")
    if row.outcome == "skip":
        path = table_path(root, name, template)
        if non_scd != "overwrite" or not fs.exists(spark, path):
            raise Skipped(name)
        store = DimensionStore(spark, f"{silver_root.rstrip('/')}/{name}")
        store.write_plain(_extract(bronze_scan(spark, root, name, template), load_date))
        return store
    if row.outcome == "bad_columns":
        raise ConfigError(f"{name!r}: empty key or tracked column list")
    path = table_path(root, name, template)
    if not fs.exists(spark, path):
        raise ConfigError(f"{name!r}: no bronze table at {path}")
    spec = TableSpec(row.keys, row.tracked)
    source = _extract(bronze_scan(spark, root, name, template), load_date)
    spec.check(source, f"extract of {name!r}", versioned=row.strategy == "scd2")
    if row.strategy != "scd2":
        L.validate_source_keys(source, spec.keys, f"extract of {name!r}")
    store = DimensionStore(spark, f"{silver_root.rstrip('/')}/{name}")
    stored_state = STORED_STATE.get(name)
    if row.strategy == "scd2":
        base = table(spark, root, stored_state) if stored_state is not None and not store.exists() else None
        load_type2(spark, store, source, spec, load_date, base=base)
    else:
        if store.exists():
            store.write_plain(L.scd1_upsert(store.read(), source, spec))
        elif stored_state is not None:
            base = table(spark, root, stored_state).select(*source.columns)
            store.write_plain(L.scd1_upsert(base, source, spec))
        else:
            store.write_plain(source)
    return store


def _extract(df: DataFrame, load_date: dt.date) -> DataFrame:
    """The rows of one date where a table holds several extracts, else all."""
    return extract_for(df, load_date) if "extract_date" in df.columns else df


def configured_table_load(
    spark: SparkSession, root: str, name: str = SUBSCRIBER_EXTRACTS, load_date=DEFAULT_LOAD_DATE,
    silver_root: str | None = None, non_scd: str = "skip", control_path: str | None = None, template: str = FLAT,
) -> DataFrame:
    """Load one table for one date as its control row says and return the stored table.

    ``control_path`` is a control file (CSV or Parquet, see :func:`read_control`) used instead of the
    control table in ``root``; ``template`` says where below ``root`` a table's extract lies.

    A skipped table, or a Type 2 extract rejected for NULL or repeated keys, returns no rows (with
    the schema the table would have had). A Type 1 extract with such keys, a back-dated load and
    configuration errors raise before anything is written.
    """
    d = as_date(load_date)
    silver = silver_root or work_root(spark, "silver")
    control = read_control(spark, control_path) if control_path else None
    try:
        store = run_configured_load(spark, root, name, d, silver, non_scd, control, template)
    except (Skipped, LoadRejected) as e:
        # Nothing loaded: skipped by the control row, or the extract's keys were rejected.
        if isinstance(e, BackDatedLoad) or isinstance(e, LoadRejected) and resolve(spark, root, name, control).strategy != "scd2":
            raise
        found = fs.exists(spark, table_path(root, name, template))
        schema = bronze_scan(spark, root, name, template).schema if found else T.StructType([])
        return spark.createDataFrame([], version_schema(schema))
    return store.read()


def active_tables_load(
    spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE, silver_root: str | None = None,
    control_path: str | None = None, template: str = FLAT,
) -> DataFrame:
    """Run the configured load of every table with a counted control row; one outcome row each.

    Tables load one after another and independently: a failure is reported and the next table
    still loads. ``rows_written`` is the stored table's row count after a successful load.
    ``control_path`` and ``template`` are those of :func:`configured_table_load`.
    """
    d = as_date(load_date)
    silver = silver_root or work_root(spark, "silver")
    control = read_control(spark, control_path) if control_path else table(spark, root, LOAD_CONTROL)
    resolved = C.resolve_control(control.where(C.counts(control))).select("table_name", "strategy").collect()
    out = []
    for r in sorted(resolved, key=lambda r: (r.table_name is None, r.table_name or "")):
        try:
            store = run_configured_load(spark, root, r.table_name, d, silver, "skip", control, template)
            out.append((r.table_name, "loaded", r.strategy, store.read().count(), None))
        except Skipped:
            out.append((r.table_name, "skipped", r.strategy, None, "is_scd is not 'Y'"))
        except Exception as e:  # whatever is wrong with one table, the others still load
            out.append((r.table_name, "failed", r.strategy, None, str(e)))
    schema = "table_name string, status string, strategy string, rows_written bigint, reason string"
    return spark.createDataFrame(out, schema)


def schema_drift_check(spark: SparkSession, root: str, tables=(SUBSCRIBER_EXTRACTS, "plan_extracts")) -> DataFrame:
    """Each extract's columns against the roles configured for it, flagging problems before a load.

    ``problem`` is 'missing' (listed but absent), 'reserved' (named like a validity column, which a
    Type 2 load replaces), 'not_comparable' (listed with a map or variant type) or NULL.
    """
    control = table(spark, root, LOAD_CONTROL)
    listed = C.listed_columns(control).where(F.col("table_name").isin(*tables))
    present_rows = []
    for name in tables:
        for f in bronze_scan(spark, root, name).schema.fields:
            comparable = not isinstance(f.dataType, (T.MapType, T.VariantType))
            present_rows.append((name, f.name, f.dataType.simpleString(), comparable))
    present = spark.createDataFrame(
        present_rows, "table_name string, column_name string, data_type string, comparable boolean"
    )
    j = present.join(listed, ["table_name", "column_name"], "full")
    role = F.coalesce(F.col("role"), F.lit("unlisted"))
    problem = (
        F.when(F.col("role").isNotNull() & F.col("data_type").isNull(), "missing")
        .when(F.col("column_name").isin(*VALIDITY_COLUMNS), "reserved")
        .when(F.col("role").isNotNull() & ~F.col("comparable"), "not_comparable")
    )
    return j.select("table_name", "column_name", role.alias("role"), "data_type", problem.alias("problem"))
