"""Larger tables give more tasks, not larger ones: a task's memory follows its share of the rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel import session
from cartwheel.plans import  upkeep
from cartwheel.session import new_work_dir, session_settings
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import read_sources


def _corrected_sales(spark, folder):
    t = read_sources(spark, folder)
    return upkeep.update_sales_mart(SnapshotStore(spark, new_work_dir(spark, "corrected")), t["order_details"],
                                    t["orders"], t["products"], t["product_categories"])


def test_settings_are_restored_and_stricter_ones_stay(spark):
    key, other = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    with session_settings(spark, {key: "1m"}):
        before = spark.conf.get(other)
        with pytest.raises(ValueError), session.bounded_tasks(spark, spark.range(50 * session.ROWS_PER_TASK)):
            assert spark.conf.get(key) == str(2**20) and spark.conf.get(other) == "50"
            raise ValueError
        assert spark.conf.get(key) == "1m" and spark.conf.get(other) == before
