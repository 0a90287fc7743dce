"""Removal of snapshots: what is kept, what a reader keeps open, and what a repetition does."""

from __future__ import annotations

import os

import pytest

from cabcast.plans import increments
from cabcast.snapshots import SnapshotStore
from tests.oracle import assert_same


@pytest.fixture
def store(spark):
    filled = SnapshotStore(spark)
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 4)], "ride_id BIGINT, source STRING, batch_id BIGINT")
    filled.publish(rows, spark.createDataFrame([(1,), (2,), (3,), (4,)], "batch_id BIGINT"))
    return filled


def stored_batches(store) -> set[str]:
    return {name for name in os.listdir(os.path.join(store.path, "rows")) if name.startswith("batch_id=")}


def test_only_needed_snapshots_stay(store):
    assert store.keep_only([4]) == 2 and stored_batches(store) == {"batch_id=4"}
    assert store.keep_only([4]) == 0
    assert [tuple(r) for r in store.available().collect()] == [(4, 1)]
    with store.reading(4) as rows:
        assert [tuple(r) for r in rows.collect()] == [(4, "d")]
    for missing in (1, 3, 99):
        with pytest.raises(KeyError), store.reading(missing):
            pass


def test_open_snapshot_goes_with_its_last_reader(store):
    with store.reading(1) as rows:
        with store.reading(1) as same:
            assert store.keep_only([3]) == 2
            assert same.count() == 2
        with pytest.raises(KeyError), store.reading(1):
            pass
        assert rows.count() == 2
    assert stored_batches(store) == set()
    with store.reading(3) as rows:
        assert rows.count() == 0 and rows.columns == ["ride_id", "source"]


def test_lease_of_a_dead_reader_ends(store):
    reader = store.reading(2)
    reader.__enter__()
    assert store.keep_only([1, 4]) == 0 and "batch_id=2" in stored_batches(store)
    assert store.keep_only([1, 4], lease_seconds=-1.0) == 1 and "batch_id=2" not in stored_batches(store)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_increments_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(increments.expire_snapshots(spark, tables), tables, increments.EXPIRE_SNAPSHOTS_SQL)
