"""Column roles of a dimension load and the checks made on them before a load runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dimkit.errors import ConfigError
from dimkit.functions.validity import VALIDITY_COLUMNS


def split_columns(text: str | None) -> list[str]:
    """Split a comma-separated list of column names, trimming white space around each name.

    Quotes and case are kept. Returns an empty list for NULL or blank text; an empty name
    between two commas is kept as ``''`` so that callers can reject it.
    """
    if text is None or not text.strip():
        return []
    return [part.strip() for part in text.split(",")]


def _comparable(dtype: T.DataType) -> bool:
    """Whether values of ``dtype`` support ``=`` and ``!=`` in Spark SQL."""
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _comparable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_comparable(f.dataType) for f in dtype.fields)
    return True


@dataclass(frozen=True)
class TableSpec:
    """Business key and tracked columns of one dimension.

    ``keys`` identify a business entity; a difference in any ``tracked`` column starts a new
    version. Columns in neither list are "unlisted": a Type 2 load stores them only on the
    first load and leaves them NULL on later versions.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    def __init__(self, keys: Sequence[str] | str, tracked: Sequence[str] | str):
        keys = split_columns(keys) if isinstance(keys, str) else [k.strip() for k in keys]
        tracked = split_columns(tracked) if isinstance(tracked, str) else [c.strip() for c in tracked]
        if not keys or any(not k for k in keys):
            raise ConfigError(f"key column list is empty or has an empty name: {keys!r}")
        if not tracked or any(not c for c in tracked):
            raise ConfigError(f"tracked column list is empty or has an empty name: {tracked!r}")
        object.__setattr__(self, "keys", tuple(keys))
        object.__setattr__(self, "tracked", tuple(tracked))

    @property
    def columns(self) -> tuple[str, ...]:
        """Keys then tracked columns, each once, in that order."""
        seen: dict[str, None] = {}
        for c in self.keys + self.tracked:
            seen.setdefault(c, None)
        return tuple(seen)

    def check(self, df: DataFrame, what: str = "source", versioned: bool = True) -> None:
        """Fail unless every configured column exists in ``df`` and can be compared.

        For a versioned (Type 2) table the validity column names are reserved: a load
        overwrites them, so they cannot be keys or tracked columns.
        """
        fields = {f.name: f.dataType for f in df.schema.fields}
        missing = [c for c in self.columns if c not in fields]
        if missing:
            raise ConfigError(f"{what} lacks configured columns {missing}")
        reserved = [c for c in self.columns if c in VALIDITY_COLUMNS] if versioned else []
        if reserved:
            raise ConfigError(f"validity columns cannot be keys or tracked columns: {reserved}")
        bad = [c for c in self.columns if not _comparable(fields[c])]
        if bad:
            raise ConfigError(f"map or variant columns cannot be keys or tracked columns: {bad}")


#: Column roles of the subscriber dimension, as configured for ``subscriber_extracts``.
SUBSCRIBER = TableSpec(
    ["subscriber_id"],
    ["msisdn", "account_id", "plan_id", "status", "region_code", "credit_limit", "address", "services"],
)

#: Column roles of the Type 2 plan dimension built from the plan extracts.
PLAN_HISTORY = TableSpec(["plan_id"], ["plan_name", "monthly_fee", "data_allowance_mb"])
