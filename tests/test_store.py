"""The snapshot store: what readers see after a replacement or an append."""

from __future__ import annotations

import time

from cartwheel.sources.store import SnapshotStore


def _ids(store: SnapshotStore) -> list[int]:
    return sorted(r.id for r in store.read("t").collect())


def test_last_write_counts_whatever_the_clock_says(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, scratch)
    store.replace("t", spark.range(5))
    monkeypatch.setattr(time, "time_ns", lambda: 1)
    monkeypatch.setattr(time, "time", lambda: 1.0)
    assert store.replace("t", spark.range(9)).rows == 9
    assert _ids(store) == list(range(9))
    store.append("t", spark.range(20, 22))
    assert _ids(store) == [*range(9), 20, 21]
    # Another process, as after a restart on another machine.
    SnapshotStore(spark, scratch).replace("t", spark.range(2))
    assert _ids(store) == [0, 1]


def test_folders_numbered_by_time_are_superseded(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/seg-01767900000000000000-base")
    store = SnapshotStore(spark, scratch)
    store.append("t", spark.range(7, 8))
    assert _ids(store) == [0, 1, 2, 7]
    store.replace("t", spark.range(1))
    assert _ids(store) == [0]


def test_overlapping_appends_are_both_kept(spark, scratch):
    store = SnapshotStore(spark, scratch)

    def meanwhile(staged) -> int:
        SnapshotStore(spark, scratch).append("t", spark.range(10, 12))
        return 0

    store.append("t", spark.range(2), meanwhile)
    assert _ids(store) == [0, 1, 10, 11]
    store.append("t", spark.range(5, 6), meanwhile)
    assert _ids(store) == [0, 1, 5, 10, 10, 11, 11]
