"""Working an extract into a stored history at its own date, after later ones were loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from dimkit.functions.compare import quote
from dimkit.operators.backfill import apply_extracts, before_load, version_changes
from dimkit.operators.loads import validate_source_keys
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec


def correct_history(store: DimensionStore, late: DataFrame, later: DataFrame, spec: TableSpec, load_date: dt.date) -> DataFrame:
    """Store the history as if ``late`` had been loaded on ``load_date``; return what this changed.

    ``later`` holds the extracts loaded since. Only keys of the late extract can change: their versions
    are taken back to that date, and the late and later extracts applied again. The result is stored as
    one load; a second run changes nothing. Raises :class:`LoadRejected` for NULL or repeated keys.
    """
    validate_source_keys(late, spec.keys, f"the extract of {load_date}")
    keys = late.select(*spec.keys)
    stored = store.read()
    touched = stored.join(keys, list(spec.keys), "left_semi").select(*stored.columns)
    again = late.unionByName(later.join(keys, list(spec.keys), "left_semi"))
    # Kept in the checkpoint folder: both the stored table and the report need it.
    corrected = apply_extracts(before_load(touched, load_date), again, spec).checkpoint()
    changes = version_changes(touched, corrected).checkpoint()
    if not changes.isEmpty():
        known = " AND ".join(f"{quote(k)} IS NOT NULL" for k in spec.keys)
        others = stored.where(known).join(keys, list(spec.keys), "left_anti").select(*stored.columns)
        store.write_snapshot(stored.where(f"NOT ({known})").unionByName(others).unionByName(corrected))
    return changes
