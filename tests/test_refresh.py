"""Refreshes that set rows aside, keep mart totals per day and update the user mart in place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from cartwheel.sources.store import SnapshotStore

ORDERS = ("order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string, "
          "delivery_date date")


def _order(order_id, user_id=1, amount="5.00", status="Pending", date=dt.datetime(2026, 1, 1)):
    return order_id, user_id, date, None if amount is None else D(amount), status, None


def test_superseded_snapshots_go_but_current_and_foreign_ones_stay(spark, scratch):
    def table(n):
        return spark.range(n)

    SnapshotStore(spark, scratch).replace("t", table(1))
    store = SnapshotStore(spark, scratch)
    for n in (2, 3, 4):
        store.replace("t", table(n))
    assert store.drop_superseded("t") == 1 and store.row_count("t") == 4
    assert len(store._committed("t")) == 3
    assert store.drop_superseded("t", keep=0) == 1 and store.drop_superseded("t", keep=5) == 0
    assert store.row_count("t") == 4


def test_tagged_appends_are_found_without_reading_rows(spark, scratch):
    store = SnapshotStore(spark, scratch)
    for batch in (1, 12):
        store.append("t", spark.range(batch), tag=f"batch{batch}")
    assert [store.has_tag("t", f"batch{b}") for b in (1, 2, 12)] == [True, False, True]
    assert store.row_count("t") == 13
