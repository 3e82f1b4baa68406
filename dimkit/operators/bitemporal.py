"""A history on two time axes: when a version was valid, and when it was known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.compare import quote
from dimkit.functions.validity import FLAG, OPEN_END_DATE, START, date_lit
from dimkit.operators.backfill import loads_in_order
from dimkit.operators.extracts import DATE
from dimkit.operators.versions import projection_sql
from dimkit.spec import TableSpec

#: From when on a version is known that was stored before any extract landed.
ALWAYS = dt.date(1900, 1, 1)


def bitemporal_history(versions: DataFrame, extracts: DataFrame, spec: TableSpec, landed: str = "ingested_at") -> DataFrame:
    """Every version that some day's state held, with the days on which it was known.

    The state on a day is the dimension after cleaned Type 2 loads, by extract date, of all rows landed
    until then: repeated rows count once, and a key with different rows in one extract is left out of
    it. Rows known on day X are those with ``known_from <= X < known_to``. NULL keys are left out and equal
    versions count once.

    A key's state changes only on days when a row of it lands. So each key's rows are brought together once,
    its loads are repeated for each such day, and the days that hold a version are joined up, all where the
    rows are; no state of the whole table is built.
    """
    schema, keys = versions.schema, [quote(k) for k in spec.keys]
    known_key = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    version = "struct(" + ", ".join(quote(f.name) for f in schema.fields) + ") AS version"
    stored = versions.where(known_key).selectExpr(*keys, "CAST(NULL AS DATE) AS loaded", f"DATE'{ALWAYS}' AS landed", "0L AS row", version)
    new = extracts.where(F.col(DATE).isNotNull() & F.expr(known_key)).select(
        "*", F.col(DATE).alias("__loaded"), F.to_date(landed).alias("__landed"), F.xxhash64(*extracts.columns).alias("__row")
    )
    new = new.selectExpr(*projection_sql(new, schema, spec, dt.date.min), "__loaded", "__landed", "__row").withColumn(START, F.col("__loaded"))
    new = new.selectExpr(*keys, "__loaded AS loaded", "__landed AS landed", "__row AS row", version)

    by_key = stored.unionAll(new).groupBy(*spec.keys).agg(F.collect_set(F.struct("loaded", "landed", "row", "version")).alias("rows"))
    days = by_key.withColumn("days", F.expr(f"array_sort(array_union(array(DATE'{ALWAYS}'), rows.landed))"))
    landed_by = "filter(rows, r -> r.loaded IS NOT NULL AND r.landed <= days[i])"
    clean = f"filter({landed_by}, r -> size(filter({landed_by}, q -> q.loaded = r.loaded)) = 1)"
    before = lambda is_open: f"transform(filter(rows, r -> r.loaded IS NULL AND (r.version.{quote(FLAG)} <=> 1) = {is_open}), r -> r.version)"
    state = loads_in_order(clean, before("false"), before("true"), schema, spec)
    each_day = "sequence(0, size(days) - 1)"
    # The one-element array has the states computed once, for all that is asked of them.
    held = f"""flatten(transform(array(transform({each_day}, i -> array_distinct({state}))), states ->
        transform(array_distinct(flatten(states)), v -> struct(v AS version, filter({each_day}, i -> array_contains(states[i], v)) AS at))))"""
    runs = days.selectExpr("days", f"inline({held})").selectExpr("version", "days", "at", "explode(filter(at, i -> NOT array_contains(at, i - 1))) AS first")
    after = "array_min(filter(at, i -> i >= first AND NOT array_contains(at, i + 1))) + 1"
    return runs.selectExpr("version.*", "days[first] AS known_from", f"coalesce(get(days, {after}), DATE'{OPEN_END_DATE}') AS known_to")


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The versions of :func:`bitemporal_history` as they were known on ``day``."""
    held = history.where((F.col("known_from") <= date_lit(day)) & (F.col("known_to") > date_lit(day)))
    return held.drop("known_from", "known_to")
