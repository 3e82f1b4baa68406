"""The building blocks of a Type 2 load, each usable on its own.

``target`` is a stored dimension (every version, open and closed), ``source`` one extract.
Keys never match when NULL. Each function returns a lazy DataFrame; nothing is written.
:func:`dimkit.operators.loads.scd2_load` computes the same result as applying
:func:`expire_changed`, :func:`new_keys` and :func:`successor_versions` in turn, but with a
single shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions.compare import changed, quote
from dimkit.functions.validity import END, FLAG, OPEN_END_DATE, START, closed_validity, open_validity
from dimkit.spec import TableSpec

_T = "__t_"  # prefix of target-side copies of compared columns


def stamp_validity(source: DataFrame, load_date: dt.date) -> DataFrame:
    """Every source row as an open version from ``load_date``.

    A source column already named like a validity column is replaced in place, not duplicated.
    """
    return source.withColumns(open_validity(load_date))


def version_schema(source_schema: T.StructType) -> T.StructType:
    """Schema of a Type 2 dimension built from an extract: its columns, then the validity columns."""
    validity = {START: T.DateType(), END: T.DateType(), FLAG: T.IntegerType()}
    fields = [f if f.name not in validity else T.StructField(f.name, validity[f.name]) for f in source_schema.fields]
    fields += [T.StructField(n, t) for n, t in validity.items() if n not in source_schema.fieldNames()]
    return T.StructType(fields)


def projection_sql(source: DataFrame, target_schema: T.StructType, spec: TableSpec, load_date: dt.date) -> list[str]:
    """SQL select items shaping source rows as new open versions of a ``target_schema`` table."""
    listed = set(spec.columns)
    have = {f.name: f.dataType for f in source.schema.fields}
    items = []
    for f in target_schema.fields:
        name = quote(f.name)
        if f.name == START:
            items.append(f"DATE'{load_date.isoformat()}' AS {name}")
        elif f.name == END:
            items.append(f"DATE'{OPEN_END_DATE.isoformat()}' AS {name}")
        elif f.name == FLAG:
            items.append(f"1 AS {name}")
        elif f.name in listed and have[f.name] == f.dataType:
            items.append(name)
        elif f.name in listed:
            items.append(f"CAST({name} AS {f.dataType.simpleString()}) AS {name}")
        else:
            items.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {name}")
    return items


def version_projection(
    source: DataFrame, target_schema: T.StructType, spec: TableSpec, load_date: dt.date
) -> DataFrame:
    """Shape source rows as new versions of a dimension with ``target_schema``.

    Keys and tracked columns come from the source, cast to the stored types so that the value
    compared is the value stored; other columns are NULL; validity is open from ``load_date``.
    """
    return source.selectExpr(*projection_sql(source, target_schema, spec, load_date))


def current_rows(dimension: DataFrame) -> DataFrame:
    """Open versions only (``active_flag`` = 1), nothing else filtered or repaired."""
    return dimension.where(F.col(FLAG) == 1)


def _keys_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _target_side(target: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys and prefixed tracked columns of ``target``, with NULL keys removed (they never match)."""
    return target.where(_keys_present(spec.keys)).select(*spec.keys, *[F.col(c).alias(_T + c) for c in spec.tracked])


def _change_test(spec: TableSpec, null_safe: bool) -> Column:
    return changed(lambda c: F.col(_T + c), lambda c: F.col(c), spec.tracked, null_safe)


def change_detect(target: DataFrame, source: DataFrame, spec: TableSpec, null_safe: bool = False) -> DataFrame:
    """Source rows whose tracked values differ from an open version of their key.

    One row per pair of a source row and a differing open version, with the source's columns.
    Only keys and tracked columns of the target take part in the join.
    """
    open_side = _target_side(current_rows(target), spec)
    return source.join(open_side, list(spec.keys), "inner").where(_change_test(spec, null_safe)).select(
        *[source[c] for c in source.columns]
    )


def key_match(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Each source row paired with every version, open or closed, of the same key.

    Output: the keys, then the target's other columns, then the source's other columns with
    the prefix ``source_``.
    """
    keys = list(keys)
    t = target.where(_keys_present(keys))
    s = source.select(*keys, *[F.col(c).alias("source_" + c) for c in source.columns if c not in keys])
    return t.join(s, keys, "inner")


def _spans(spec: TableSpec) -> list[Column]:
    """Aggregates over a key's source rows: their number, and each tracked column's least and
    greatest value and count of values."""
    spans = [F.count("*").alias(_T + "rows")]
    for i, c in enumerate(spec.tracked):
        spans += [F.min(c).alias(f"{_T}min{i}"), F.max(c).alias(f"{_T}max{i}"), F.count(c).alias(f"{_T}n{i}")]
    return spans


def _differs(spec: TableSpec, null_safe: bool) -> Column:
    """Whether a version differs from any of its key's source rows, told from their :func:`_spans`.

    A value differs from some of several exactly when it differs from the least or the greatest.
    """
    tests = []
    for i, c in enumerate(spec.tracked):
        least, most, n = (F.col(f"{_T}{part}{i}") for part in ("min", "max", "n"))
        test = F.coalesce((F.col(c) != least) | (F.col(c) != most), F.lit(False))
        if null_safe:
            test = test | F.when(F.col(c).isNull(), n > 0).otherwise(n < F.col(_T + "rows"))
        tests.append(test)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def _compared(target: DataFrame, source: DataFrame, spec: TableSpec, null_safe: bool) -> DataFrame:
    """The open versions that have a key, with a last column that says whether they changed."""
    spans = source.where(_keys_present(spec.keys)).groupBy(*spec.keys).agg(*_spans(spec))
    open_rows = current_rows(target).where(_keys_present(spec.keys))
    return open_rows.join(spans, list(spec.keys), "left").select(
        *[open_rows[f"`{c}`"] for c in target.columns], _differs(spec, null_safe).alias(_T + "changed")
    )


def expire_changed(
    target: DataFrame, source: DataFrame, spec: TableSpec, load_date: dt.date, null_safe: bool = False
) -> DataFrame:
    """Every target row once; open versions changed in the source are closed at ``load_date``.

    A version counts as changed when it differs from any source row of its key. Closed rows,
    unchanged open rows, NULL-key rows and keys absent from the source are returned as they are.
    Only open versions are joined, with one row per source key; the others never leave their task.
    """
    compared = _compared(target, source, spec, null_safe)
    closed = {c: F.when(F.col(_T + "changed"), value).otherwise(F.col(c)) for c, value in closed_validity(load_date).items()}
    others = target.where(~(F.col(FLAG) == 1) | F.col(FLAG).isNull() | ~_keys_present(spec.keys))
    return others.unionByName(compared.withColumns(closed).drop(_T + "changed"))


def new_keys(target: DataFrame, source: DataFrame, spec: TableSpec, load_date: dt.date) -> DataFrame:
    """A first open version for each source row whose key has no stored version at all.

    NULL keys equal nothing, so NULL-key source rows are included; repeated rows each count.
    """
    known = target.select(*spec.keys).where(_keys_present(spec.keys))
    fresh = source.join(known, list(spec.keys), "left_anti")
    return version_projection(fresh, target.schema, spec, load_date)


def successor_versions(
    staged: DataFrame, source: DataFrame, spec: TableSpec, load_date: dt.date
) -> DataFrame:
    """A new open version for every source row whose key has no open row in ``staged``.

    ``staged`` is the target after :func:`expire_changed` together with :func:`new_keys`;
    this covers keys just closed and keys with closed history only.
    """
    open_keys = current_rows(staged).select(*spec.keys).where(_keys_present(spec.keys))
    lacking = source.join(open_keys, list(spec.keys), "left_anti")
    return version_projection(lacking, staged.schema, spec, load_date)


def successors(
    target: DataFrame, source: DataFrame, spec: TableSpec, load_date: dt.date, null_safe: bool = False
) -> DataFrame:
    """What :func:`successor_versions` adds after :func:`expire_changed` and :func:`new_keys`.

    Found without these: keys and tracked columns of both tables are dealt once by key, and windows
    over the key tell which keys have stored versions but none that stays open.
    """
    shaped = version_projection(source, target.schema, spec, load_date)
    columns = [*spec.keys, *spec.tracked]
    both = (
        target.where(_keys_present(spec.keys)).select(*columns, (F.col(FLAG) == 1).alias(_T + "open"), F.lit(False).alias(_T + "new"))
        .unionByName(shaped.where(_keys_present(spec.keys)).select(*columns, F.lit(False).alias(_T + "open"), F.lit(True).alias(_T + "new")))
    )
    key, new = Window.partitionBy(*spec.keys), F.col(_T + "new")
    spans = {_T + "rows": F.count_if(new).over(key)}
    for i, c in enumerate(spec.tracked):
        told = F.when(new, F.col(c))
        spans |= {f"{_T}min{i}": F.min(told).over(key), f"{_T}max{i}": F.max(told).over(key), f"{_T}n{i}": F.count(told).over(key)}
    stays = F.coalesce(F.col(_T + "open"), F.lit(False)) & ~_differs(spec, null_safe)
    judged = both.withColumns(spans).withColumns({_T + "known": F.bool_or(~new).over(key), _T + "stays": F.bool_or(stays).over(key)})
    lacking = judged.where(new & F.col(_T + "known") & ~F.col(_T + "stays")).select(*columns)
    return version_projection(lacking.unionByName(shaped.where(~_keys_present(spec.keys)).select(*columns)), target.schema, spec, load_date)


def load_actions(target: DataFrame, source: DataFrame, spec: TableSpec, null_safe: bool = False) -> DataFrame:
    """What a Type 2 load would do to each non-NULL key, without doing it.

    ``action`` is 'new' (no stored version), 'reopened' (closed versions only), 'changed' (an
    open version differs from some source row of the key), 'unchanged' (open versions, none
    changed) or 'missing' (open version, absent from the source). Keys with closed versions
    only that are absent from the source are left out.
    """
    ok = _keys_present(spec.keys)
    src_keys = source.where(ok).select(*spec.keys).distinct().withColumn("__in_src", F.lit(True))
    stored = target.where(ok).groupBy(*spec.keys).agg(F.max((F.col(FLAG) == 1).cast("int")).alias("__has_open"))
    changed_keys = (
        _compared(target, source, spec, null_safe).where(_T + "changed").select(*spec.keys).distinct().withColumn("__chg", F.lit(True))
    )
    j = src_keys.join(stored, list(spec.keys), "full").join(changed_keys, list(spec.keys), "left")
    action = (
        F.when(F.col("__in_src").isNull(), F.when(F.col("__has_open") == 1, "missing"))
        .when(F.col("__has_open").isNull(), "new")
        .when(F.col("__has_open") == 0, "reopened")
        .when(F.col("__chg"), "changed")
        .otherwise("unchanged")
    )
    return j.select(*spec.keys, action.alias("action")).where(F.col("action").isNotNull())
