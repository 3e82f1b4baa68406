"""Change tests between two versions of a row, and text normalization.

Values compare exactly: case and spaces count, decimals compare by value, and arrays and
structs compare as whole values, where a NULL element or field equals only NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOf = Callable[[str], Column]


def changed(old: ColumnOf, new: ColumnOf, columns: Sequence[str], null_safe: bool = False) -> Column:
    """True when some column differs between ``old(c)`` and ``new(c)``; never NULL.

    With ``null_safe`` False a column differs only when both values are non-NULL and
    unequal, so a change to or from NULL is ignored. With ``null_safe`` True NULL against a
    value differs and NULL against NULL does not.
    """
    if null_safe:
        tests = [~old(c).eqNullSafe(new(c)) for c in columns]
    else:
        tests = [old(c) != new(c) for c in columns]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def all_equal_null_safe(left: ColumnOf, right: ColumnOf, columns: Sequence[str]) -> Column:
    """True when every column is NULL-safe equal."""
    return reduce(lambda a, b: a & b, [left(c).eqNullSafe(right(c)) for c in columns])


def normalized_text(c: Column) -> Column:
    """Lower case, all white space removed, a leading ``00`` replaced by ``+``.

    Two values equal after this differ only by case, spacing or international prefix format.
    """
    squeezed = F.regexp_replace(F.lower(c), r"\s+", "")
    return F.regexp_replace(squeezed, r"^00", "+")


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def changed_sql(old: str, new: str, columns: Sequence[str], null_safe: bool = False) -> str:
    """SQL text of :func:`changed`; ``old`` and ``new`` prefix each column (``''``, ``'t.'``, ``'__src.'``)."""
    if null_safe:
        tests = [f"NOT ({old}{quote(c)} <=> {new}{quote(c)})" for c in columns]
    else:
        tests = [f"{old}{quote(c)} <> {new}{quote(c)}" for c in columns]
    return f"coalesce({' OR '.join(tests)}, false)"
