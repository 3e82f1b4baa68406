"""Erasing personal data from a stored dimension, closed history included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.errors import StoreError
from dimkit.sources.store import DimensionStore


def without_personal_data(versions: DataFrame, present: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``versions`` with ``columns`` NULL in every version of a key that ``present`` lacks.

    Versions with a NULL key belong to nobody known and stay as they are; they skip the join.
    """
    known = present.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__present", F.lit(True))
    joined = versions.where(F.col(key).isNotNull()).join(known, key, "left")
    erased = joined.withColumns({c: F.when(F.col("__present"), F.col(c)) for c in columns})
    return versions.where(F.col(key).isNull()).unionByName(erased.drop("__present"))


def erase_departed(store: DimensionStore, present: DataFrame, key: str, columns: list[str]) -> None:
    """Erase ``columns`` of every key that ``present`` lacks from a stored table and all its files.

    The erased table is stored as one load; only then are the older files deleted. Readers find a
    complete table at any time, and a run that stopped is completed by running it again. Files that an
    earlier process wrote can't be deleted here: the error names them.
    """
    store.write_snapshot(without_personal_data(store.read(), present, key, columns))
    left = store.remove_superseded()
    if left:
        raise StoreError(f"the table is erased, but older copies remain and must be deleted: {left}")
