"""The order-product fact after changes equals one built afresh."""

import datetime as dt
import glob
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commerce_marts.plans.order_products import (PAIR_KEY, PAIR_VALUES, order_side, pairs_of, product_side,
                                                 refresh_order_products)
from commerce_marts.sources import sinks
from commerce_marts.sources.readers import read_table

ORDERS = ("id long, number string, store_id long, vendor_id long, created_at timestamp_ntz, "
          "_airbyte_extracted_at timestamp_ntz")
PRODUCTS = "id long, name string, store_id long, vendor_id long, _airbyte_extracted_at timestamp_ntz"


def _versions(seed, hour):
    """Random versions: some without store or vendor, several of one id."""
    dice, at = random.Random(seed), dt.datetime(2024, 2, 1, hour)
    sides = [None, 1, 1, 2, 3]
    orders = {i: (i, f"R{i}", dice.choice(sides), dice.choice(sides), dt.datetime(2024, 1, dice.randrange(1, 7), 5), at)
              for i in dice.sample(range(40), 25)}
    products = {i: (i, dice.choice(["a", "b", None]), dice.choice(sides), dice.choice(sides), at)
                for i in dice.sample(range(12), 6)}
    return list(orders.values()), list(products.values())


def _rows(df):
    return Counter(tuple(r) for r in df.select(*PAIR_KEY, *PAIR_VALUES).collect())


def _files(target):
    return set(glob.glob(f"{target}/created_at_day=*/*.parquet"))


def test_refreshes_equal_a_fresh_build(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="pairs-") + "/pairs"
    orders, products = _versions(0, 0)
    swap_in = sinks._swap_in
    for step in range(4):
        if step:
            more = _versions(step, step)
            # The last step changes one order only.
            orders, products = (orders + more[0][:1], products) if step == 3 else (orders + more[0], products + more[1])
        tables = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(products, PRODUCTS)
        before = _rows(read_table(spark, target)) if step else Counter()
        files = _files(target)
        if step == 2:
            def stop(*_):
                raise RuntimeError("stopped")
            monkeypatch.setattr(sinks, "_swap_in", stop)
            with pytest.raises(RuntimeError):
                refresh_order_products(spark, *tables, target)
            monkeypatch.setattr(sinks, "_swap_in", swap_in)
        changes = refresh_order_products(spark, *tables, target)
        fresh = _rows(pairs_of(order_side(tables[0]), product_side(tables[1])))
        assert _rows(read_table(spark, target)) == fresh
        if step in (1, 3):
            new = _rows(changes.where("change <> 'delete'"))
            gone = {tuple(r) for r in changes.where("change <> 'insert'").select(*PAIR_KEY).collect()}
            assert Counter({r: n for r, n in before.items() if r[:2] not in gone}) + new == fresh
        if step == 3:
            days = {str(d) for d in orders[-1][4:5] for d in [d.date()]} | {
                str(o[4].date()) for o in orders if o[0] == orders[-1][0]}
            assert all(f.split("created_at_day=")[1][:10] in days for f in files - _files(target))
    files = _files(target)
    assert refresh_order_products(spark, *tables, target).isEmpty() and _files(target) == files


def test_pairs_without_partners_and_empty_tables(spark):
    target = tempfile.mkdtemp(prefix="pairs-") + "/pairs"
    orders, products = _versions(0, 0)
    tables = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(products, PRODUCTS)
    refresh_order_products(spark, *tables, target)
    changes = refresh_order_products(spark, tables[0].limit(0), tables[1], target)
    assert {r["change"] for r in changes.collect()} == {"delete"}
    assert read_table(spark, target).where(F.lit(True)).isEmpty()
