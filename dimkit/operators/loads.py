"""Table loads: Type 2 (full version history), Type 1 (upsert) and source key validation.

Type 2 in one shuffle
---------------------
Only open versions and source rows take part; closed history is never shuffled. Both are
unioned into one frame and partitioned by the business key, so each key's open versions and
its source row meet in one window:

* the source row's tracked values are spread over the key's rows (``first`` over the window);
* an open version is *changed* when some tracked column differs from them;
* the key *keeps* an open version when one of its open versions is unchanged;
* a changed version is emitted closed, an unchanged one as it is, and the source row becomes a
  new open version exactly when the key keeps none (new keys, closed-only keys, just-closed keys).

A key with several open versions is judged version by version and still gets at most one new
version. Rows with a NULL key never match; they skip the shuffle (so a flood of them cannot pile
into one task) and are returned unchanged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.errors import BackDatedLoad, LoadRejected
from dimkit.functions.compare import changed_sql, quote
from dimkit.functions.validity import END, FLAG, START
from dimkit.operators.versions import current_rows, projection_sql
from dimkit.spec import TableSpec

_SIDE = "__side"  # 0: stored open version, 1: source row
_SRC = "__src"
_CHANGED = "__changed"
_KEEPS = "__keeps_open"
_CHANGE = "__change"


def _keys_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def key_problems(source: DataFrame, keys) -> DataFrame:
    """One row per offending key value: NULL in some key column, or more than one row.

    An aggregation with map-side partial counts, over the key columns only.
    """
    keys = list(keys)
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counts.where(any_null | (F.col("rows") > 1))


def validate_source_keys(source: DataFrame, keys, what: str = "source") -> None:
    """Fail with :class:`LoadRejected` when a key is NULL or repeated (even in identical rows)."""
    bad = key_problems(source, keys).limit(5).collect()
    if bad:
        raise LoadRejected(f"{what} has NULL or repeated keys, e.g. {[r.asDict() for r in bad]}")


def validate_load(
    source: DataFrame, keys, current: DataFrame | None = None, load_date: dt.date | None = None, what: str = "source"
) -> None:
    """:func:`validate_source_keys` and, given ``current`` and ``load_date``,
    :func:`validate_load_date`, answered by a single job."""
    keys = list(keys)
    parts = key_problems(source, keys).agg(
        F.count(F.lit(1)).alias("bad"),
        F.to_json(F.first(F.struct(*keys, "rows"))).alias("example"),
        F.lit(None).cast("date").alias("latest"),
    )
    if current is not None:
        # Two one-row aggregates answered by one job.
        parts = parts.unionByName(
            current_rows(current).agg(
                F.lit(0).cast("bigint").alias("bad"), F.lit(None).cast("string").alias("example"), F.max(START).alias("latest")
            )
        )
    rows = parts.collect()
    bad = sum(r["bad"] for r in rows)
    if bad:
        example = next(r["example"] for r in rows if r["bad"])
        raise LoadRejected(f"{what} has {bad} NULL or repeated keys, e.g. {example}")
    latest = max((r["latest"] for r in rows if r["latest"] is not None), default=None)
    if load_date is not None and latest is not None and load_date < latest:
        raise BackDatedLoad(f"load date {load_date} is before the latest open version start {latest}")


def validate_load_date(target: DataFrame, load_date: dt.date) -> None:
    """Fail when ``load_date`` is before the latest start of an open version (a back-dated load)."""
    latest = current_rows(target).agg(F.max(START).alias("latest")).collect()[0]["latest"]
    if latest is not None and load_date < latest:
        raise BackDatedLoad(f"load date {load_date} is before the latest open version start {latest}")


def _scd2_rows(
    target_open: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool,
) -> DataFrame:
    """Rows a Type 2 load stores, with ``__change`` 'close', 'insert' or NULL (kept as it was).

    Stated as a few SQL expressions, which keeps plan building to a handful of round trips.
    """
    schema = target_open.schema
    spec.check(source)
    cols = [quote(f.name) for f in schema.fields]
    keys = ", ".join(quote(k) for k in spec.keys)
    keys_ok = " AND ".join(f"{quote(k)} IS NOT NULL" for k in spec.keys)
    tracked = ", ".join(quote(c) for c in spec.tracked)
    d = f"DATE'{load_date.isoformat()}'"
    out_cols = [
        f"CASE WHEN {_CHANGED} THEN {d} ELSE {c} END AS {c}"
        if f.name == END
        else f"CASE WHEN {_CHANGED} THEN 0 ELSE {c} END AS {c}"
        if f.name == FLAG
        else c
        for f, c in zip(schema.fields, cols)
    ]
    over = f"OVER (PARTITION BY {keys})"
    stored = target_open.where(f"{quote(FLAG)} = 1 AND {keys_ok}").selectExpr(*cols, f"0 AS {_SIDE}")
    incoming = source.selectExpr(*projection_sql(source, schema, spec, load_date), f"1 AS {_SIDE}")
    rows = (
        stored.unionAll(incoming)
        .selectExpr("*", f"first(CASE WHEN {_SIDE} = 1 THEN struct({tracked}) END, true) {over} AS {_SRC}")
        .selectExpr(
            "*",
            f"({_SIDE} = 0 AND {_SRC} IS NOT NULL AND {changed_sql('', _SRC + '.', spec.tracked, null_safe)}) AS {_CHANGED}",
        )
        .selectExpr("*", f"max(CASE WHEN {_SIDE} = 0 AND NOT {_CHANGED} THEN 1 ELSE 0 END) {over} AS {_KEEPS}")
        .where(f"{_SIDE} = 0 OR {_KEEPS} = 0")
        .selectExpr(*out_cols, f"CASE WHEN {_CHANGED} THEN 'close' WHEN {_SIDE} = 1 THEN 'insert' END AS {_CHANGE}")
    )
    nullkey = target_open.where(f"{quote(FLAG)} = 1 AND NOT ({keys_ok})").selectExpr(
        *cols, f"CAST(NULL AS STRING) AS {_CHANGE}"
    )
    return rows.unionAll(nullkey)


def scd2_load(
    target_open: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool = False,
) -> DataFrame:
    """Type 2 load of ``source`` onto the open versions of a dimension.

    Returns what a load stores: every open version after the load (unchanged, or new) plus the
    versions this load closed (end ``load_date``, flag 0). Closed history of ``target_open``'s
    table is not part of the input or the output; see :func:`scd2_apply` for the whole table.

    ``null_safe`` False keeps the classic merge semantics, where a change only to or from NULL
    is ignored; True records such changes as new versions. The caller validates source keys
    (:func:`validate_source_keys`); duplicates would open several versions of a key.
    """
    return _scd2_rows(target_open, source, spec, load_date, null_safe).drop(_CHANGE)


def scd2_apply(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool = False,
) -> DataFrame:
    """The whole dimension after a Type 2 load: untouched closed history plus :func:`scd2_load`."""
    history = target.where(~(F.col(FLAG) == 1) | F.col(FLAG).isNull())
    return history.unionByName(scd2_load(target, source, spec, load_date, null_safe))


def scd2_load_with_changes(
    target_open: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool = False,
    change_column: str = "_change_type",
) -> DataFrame:
    """:func:`scd2_load` with one more column naming each row's change: 'close', 'insert' or NULL.

    Storing it with the load keeps the change feed next to the data at no extra cost.
    """
    return _scd2_rows(target_open, source, spec, load_date, null_safe).withColumnRenamed(_CHANGE, change_column)


def scd2_changes(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    load_date: dt.date,
    null_safe: bool = False,
) -> DataFrame:
    """The change feed of a Type 2 load, from the same single shuffle as the load itself.

    ``change_type`` is 'close' for each version the load closed (as stored after closing: end
    ``load_date``, flag 0) and 'insert' for each version it opened. Unchanged rows are absent.
    """
    rows = _scd2_rows(target, source, spec, load_date, null_safe).where(F.col(_CHANGE).isNotNull())
    return rows.select(F.col(_CHANGE).alias("change_type"), *[c for c in target.columns])


def scd1_upsert(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Type 1 upsert without history.

    Matched keys take the source's tracked values, NULLs included, and keep their other
    columns; new keys get tracked values and NULL elsewhere; keys absent from the source stay.
    One full outer join on the key; keys must be unique on both sides.
    """
    spec.check(source, versioned=False)
    schema = target.schema
    listed = set(spec.tracked)
    t = target.withColumn("__t", F.lit(True))
    s = source.select(
        *spec.keys,
        *[source[c].cast(schema[c].dataType).alias("__s_" + c) for c in spec.tracked],
        F.lit(True).alias("__s"),
    )
    j = t.join(s, list(spec.keys), "full")
    from_source = F.col("__s").isNotNull()
    cols = []
    for f in schema.fields:
        if f.name in spec.keys:
            cols.append(F.col(f.name))
        elif f.name in listed:
            cols.append(F.when(from_source, F.col("__s_" + f.name)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return j.select(*cols)
