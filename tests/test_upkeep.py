"""Late extracts, freed storage and erased data against plain replays, also when a run stops part-way."""

from __future__ import annotations

import datetime as dt

import pytest

from dimkit.errors import StoreError
from dimkit.operators import erasure
from dimkit.operators import extracts as X
from dimkit.plans import upkeep
from dimkit.plans.replay import replay_type2, subscriber_history_replay
from dimkit.plans.tables import SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY, extract_dates, table
from dimkit.session import work_root
from dimkit.sources import fs
from dimkit.sources import store as storage
from dimkit.sources.store import DimensionStore
from dimkit.spec import SUBSCRIBER
from tests.conftest import data_dir

LATE = dt.date(2025, 5, 1)


def load_by_load(spark, root, left_out=()):
    """The dimension after single loads in turn."""
    extracts = table(spark, root, SUBSCRIBER_EXTRACTS)
    store = DimensionStore(spark, work_root(spark, "test"))
    store.write_type2(table(spark, root, SUBSCRIBER_HISTORY))
    replay_type2(store, extracts, SUBSCRIBER, extract_dates(extracts), {*X.rejected_dates(extracts, SUBSCRIBER), *left_out})
    return store


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def without_late(spark, small):
    return load_by_load(spark, small, [LATE])


@pytest.fixture(scope="module")
def complete(spark, small):
    return load_by_load(spark, small).read()


def test_refused_late_extract_changes_nothing(spark, small):
    assert upkeep.late_extract_correction(spark, small, dt.date(2025, 4, 1)).isEmpty()  # holds NULL keys


def stopped_after(monkeypatch, deletions):
    """Deleting fails from some deletion on, as if the job had been stopped there."""
    real, left = fs.delete, [deletions]

    def delete(spark, path):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        real(spark, path)

    monkeypatch.setattr(fs, "delete", delete)


def test_loads_of_other_processes_are_left(spark, small, monkeypatch):
    store = load_by_load(spark, small)
    monkeypatch.setattr(storage, "_OWN_LOADS", set())
    left = store.remove_superseded()
    assert left == store.superseded() != []
    with pytest.raises(StoreError, match="older copies remain"):
        erasure.erase_departed(store, table(spark, small, SUBSCRIBER_EXTRACTS), "subscriber_id", ["email"])
