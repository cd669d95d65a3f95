"""Hand-worked cases: change classification, rollups, category tree, versions, calendar, keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from commerce_marts.functions.keys import fingerprint_key, surrogate_key
from commerce_marts.operators.changes import classify_change
from commerce_marts.operators.rollups import primary_taxon, product_rollups
from commerce_marts.plans.dimensions import dim_dates_frame, dim_taxons_frame, dim_variants_frame
from commerce_marts.sources import schemas as S

T0 = dt.datetime(2024, 1, 1)


def test_classification_table(spark):
    # (previous stock, price, present) -> current (stock, price, approved, published) -> event
    cases = [
        (None, None, False, 5, "10", True, True, "stock:update-inc"),
        (None, None, False, -2, "10", True, True, "stock:update-dec"),
        (None, None, False, None, "10", False, False, "price:update-inc"),
        (None, None, False, 0, "0", True, True, "listing:published"),
        (None, None, False, None, None, None, True, "listing:create"),
        (5, "10", True, 3, "12", False, False, "stock:update-dec"),
        (5, "10", True, 5, "9", False, True, "price:update-dec"),
        (5, "1", True, 5, "1.000000001", True, True, "price:update-inc"),
        (5, "10", True, 5, "10", True, True, "listing:published"),
        (5, "10", True, 5, "10", True, False, "listing:unpublished"),
        (5, "10", True, 5, "10", None, True, "listing:unpublished"),
    ]
    rows = [(ps, Decimal(pp) if pp else None, has, s, Decimal(p) if p else None, a, pub, want)
            for ps, pp, has, s, p, a, pub, want in cases]
    df = spark.createDataFrame(rows, "ps long, pp decimal(38,9), has boolean, s long, "
                                     "p decimal(38,9), a boolean, pub boolean, want string")
    ev = classify_change(F.col("s"), F.col("p"), F.col("a"), F.col("pub"), F.col("ps"),
                         F.col("pp"), F.col("has"))
    got = df.select(F.concat(ev.event_type, F.lit(":"), ev.event_action).alias("got"), "want")
    assert [r.got for r in got.collect()] == [r.want for r in got.collect()]


def _variants(spark, rows):
    return spark.createDataFrame(rows, S.VARIANTS)


def test_rollups_pick_first_variant_stock_and_price(spark):
    v = _variants(spark, [
        (10, 1, "a", None, None, None, None, None, T0, T0, T0),
        (11, 1, "b", None, None, None, None, None, T0, None, T0),
        (12, 1, "c", None, None, None, None, None, T0, None, T0)])
    stock = spark.createDataFrame([
        (1, 10, 1, 100, None, T0, T0, None), (2, 11, None, 3, None, T0, T0, None),
        (3, 12, 7, 4, None, T0, T0, None), (4, 12, 2, 50, None, T0, T0, T0)], S.STOCK_ITEMS)
    prices = spark.createDataFrame([
        (1, 10, Decimal(5), "MNT", T0, T0, None), (2, 12, Decimal(20), "MNT", T0, T0, None),
        (3, 11, Decimal(15), "MNT", T0, T0, None)], S.PRICES)
    r = product_rollups(v, stock, prices).collect()[0]
    assert (r.variant_nk, r.stock_quantity, r.stock_location_nk, r.price) == (
        11, 7, 7, Decimal("20.000000000"))
    # A second live copy of variant 11 counts its stock twice.
    v2 = v.unionByName(_variants(spark, [(11, 1, "b", None, None, None, None, None, T0, None, T0)]))
    assert product_rollups(v2, stock, prices).collect()[0].stock_quantity == 10
    # A NULL amount on the first price gives 0.
    p2 = prices.withColumn("amount", F.when(F.col("id") == 2, None).otherwise(F.col("amount")))
    assert product_rollups(v, stock, p2).collect()[0].price == Decimal(0)


def test_primary_taxon_prefers_highest_parent(spark):
    taxons = spark.createDataFrame([(1, None, 0, "a", None, T0, T0), (8, 5, 0, "b", None, T0, T0),
                                    (7, 5, 0, "c", None, T0, T0), (9, 2, 0, "d", None, T0, T0)],
                                   S.TAXONS)
    links = spark.createDataFrame([(100, 1), (100, 8), (100, 7), (100, 9), (100, None)],
                                  S.LISTINGS_TAXONS)
    assert primary_taxon(links, taxons).collect()[0].taxon_nk == 7


def test_category_tree_levels_and_flags(spark):
    rows = [(i, i - 1 if i > 1 else None, 0, f"n{i}", None, T0, T0) for i in range(1, 10)]
    rows += [(20, 0, 0, "r", None, T0, T0), (30, 999, 0, "o", None, T0, T0),
             (40, 40, 0, "s", None, T0, T0), (50, None, 0, None, None, T0, T0),
             (51, 50, 0, "child", None, T0, T0)]
    out = {r.taxon_id: r for r in dim_taxons_frame(spark.createDataFrame(rows, S.TAXONS)).collect()}
    want = {1: (1, 1, True, False), 8: (8, 1, False, False), 9: (8, 2, False, True),
            20: (1, 20, True, True), 30: (1, 30, False, True), 40: (8, 40, False, False),
            51: (2, 50, False, True)}
    for node, (level, top, root, leaf) in want.items():
        r = out[node]
        assert (r.hierarchy_level, r.cat_level_1_id, r.is_root, r.is_leaf) == (level, top, root, leaf)
    assert out[51].cat_level_1 == "child"


def test_variant_versions(spark):
    jan, feb = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    v = _variants(spark, [
        (1, 1, "live-jan", None, None, None, None, None, jan, None, jan),
        (1, 1, "deleted-feb", None, None, None, None, None, feb, feb, feb),
        (2, 1, "early", None, None, None, None, None, jan, None, jan),
        (2, 1, "late", None, None, None, None, None, jan, None, feb),
        (3, 1, "old", None, None, None, None, None, jan, jan, jan),
        (3, 1, "new", None, None, None, None, None, feb, feb, feb)])
    got = {r.id: r for r in dim_variants_frame(v).collect()}
    assert (got[1].sku, got[2].sku, got[3].sku) == ("live-jan", "late", "new")
    assert got[1].weight == Decimal(0)


def test_calendar_and_keys(spark):
    cal = {r.date_actual: r for r in dim_dates_frame(spark, T0).collect()}
    assert len(cal) == 4017
    checks = {dt.date(2020, 1, 1): (0, 4, "Wednesday", "2020-Q1"),
              dt.date(2020, 1, 5): (1, 1, "Sunday", "2020-Q1"),
              dt.date(2023, 12, 31): (53, 1, "Sunday", "2023-Q4"),
              dt.date(2030, 12, 30): (52, 2, "Monday", "2030-Q4")}
    for d, (week, dow, name, quarter) in checks.items():
        r = cal[d]
        assert (r.week_actual, r.day_of_week, r.day_name, r.quarter_name) == (week, dow, name, quarter)
    assert cal[dt.date(2020, 1, 1)].date_sk == "d2b43f346b34ffacafdeb6a38cfcb971"
    keys = spark.range(1).select(
        surrogate_key(F.lit(1)).alias("a"), surrogate_key(F.lit(10), F.lit(1)).alias("b"),
        surrogate_key(F.lit(None).cast("long")).alias("c"),
        fingerprint_key(F.lit(1)).alias("d")).collect()[0]
    assert keys.a == "c4ca4238a0b923820dcc509a6f75849b"
    assert keys.b == "09e25c12765906f32fefca6a9f366e15"
    assert keys.c == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert keys.d == 886263699231969848
