"""Streamed order totals after moves to other days and after stops, on made-up orders."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from commerce_marts.plans.orders import order_totals_by_store_day
from commerce_marts.sources.readers import read_table
from commerce_marts.sources.schemas import SHOP_ORDERS
from commerce_marts.streaming import order_totals
from commerce_marts.streaming.order_totals import apply_order_batch


def _orders(spark, *rows):
    """Orders of (id, store, day of creation, hour of extraction)."""
    def order(key, store, day, hour):
        known = {"id": key, "number": f"R{key}", "store_id": store, "state": "complete", "total": Decimal(5), "item_count": 1,
                 "created_at": dt.datetime(2024, 1, day), "updated_at": dt.datetime(2024, 1, day),
                 "completed_at": dt.datetime(2024, 1, day), "_airbyte_extracted_at": dt.datetime(2024, 2, 1, hour)}
        return tuple(known.get(f.name) for f in SHOP_ORDERS)
    return spark.createDataFrame([order(*r) for r in rows], SHOP_ORDERS)


def _stored(spark, root):
    return {(r["store_id"], r["day"].day): r["orders"] for r in read_table(spark, f"{root}/totals").collect()}


def test_an_emptied_day_disappears(spark):
    root = tempfile.mkdtemp(prefix="totals-")
    apply_order_batch(spark, _orders(spark, (1, 7, 1, 0), (2, 7, 2, 0)), f"{root}/state", f"{root}/totals", "a")
    assert _stored(spark, root) == {(7, 1): 1, (7, 2): 1}
    moved = _orders(spark, (1, 7, 3, 1), (2, 8, 2, 1))
    apply_order_batch(spark, moved, f"{root}/state", f"{root}/totals", "b")
    assert _stored(spark, root) == {(7, 3): 1, (8, 2): 1} == {
        (r["store_id"], r["day"].day): r["orders"] for r in order_totals_by_store_day(moved).collect()}


def test_a_replay_after_a_stop_corrects_the_old_day(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="totals-")
    apply_order_batch(spark, _orders(spark, (1, 7, 1, 0), (2, 7, 1, 0)), f"{root}/state", f"{root}/totals", "a")
    moved = _orders(spark, (1, 7, 3, 1))
    replace = order_totals.replace_partitions

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(order_totals, "replace_partitions", stop)
    with pytest.raises(RuntimeError):
        apply_order_batch(spark, moved, f"{root}/state", f"{root}/totals", "b")
    monkeypatch.setattr(order_totals, "replace_partitions", replace)
    apply_order_batch(spark, moved, f"{root}/state", f"{root}/totals", "b")
    assert _stored(spark, root) == {(7, 1): 1, (7, 3): 1}


def test_a_batch_is_not_read_again_to_find_its_days(spark):
    root = tempfile.mkdtemp(prefix="totals-")
    read = spark.sparkContext.accumulator(0)

    def counted(tables):
        for table in tables:
            read.add(table.num_rows)
            yield table
    apply_order_batch(spark, _orders(spark, (1, 7, 1, 0), (2, 7, 2, 0)), f"{root}/state", f"{root}/totals", "a")
    # The later version of order 1 counts, and the day of the earlier one stays empty.
    moved = _orders(spark, (1, 7, 4, 1), (1, 7, 3, 2)).mapInArrow(counted, SHOP_ORDERS)
    apply_order_batch(spark, moved, f"{root}/state", f"{root}/totals", "b")
    assert _stored(spark, root) == {(7, 2): 1, (7, 3): 1}
    # For its days, for the orders it replaces, and to merge it.
    assert read.value == 3 * 2
