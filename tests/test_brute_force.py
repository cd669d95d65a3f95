"""Queries without reference SQL, checked against exact brute-force answers."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from commerce_marts.plans import approximate, catalog


def _table(folder, name, cols):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")
    return pq.read_table(path, columns=cols).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_estimates_within_bounds(spark, folder):
    rows = _table(folder, "shop_orders", ["store_id", "created_at", "user_id"])
    exact, n_rows = defaultdict(set), Counter()
    for r in rows:
        key = (r["store_id"], r["created_at"].date().replace(day=1))
        n_rows[key] += 1
        if r["user_id"] is not None:
            exact[key].add(r["user_id"])
    got = approximate.approx_customers_per_store_month(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert len(got) == len(n_rows)
    off = 0
    for r in got:
        key = (r.store_id, r.month)
        truth = len(exact[key])
        assert r.order_rows == n_rows[key]
        err = abs(r.customers_estimate - truth)
        limit = 0.02 if truth <= 1000 else 0.10
        assert err <= limit * max(truth, 1)
        off += err > 0.05 * max(truth, 1)
    assert off <= 0.05 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_bounds(spark, folder):
    rows = _table(folder, "prices", ["amount", "currency", "deleted_at"])
    groups = defaultdict(list)
    for r in rows:
        if r["deleted_at"] is None and r["amount"] is not None:
            cur = r["currency"].strip().upper() if r["currency"] is not None else None
            groups[cur].append(r["amount"])
    got = approximate.approx_price_quantiles(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert {r.currency for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.currency])
        n = len(values)
        assert r.prices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, folder):
    rows = _table(folder, "listings", ["product_id"])
    counts = Counter(r["product_id"] for r in rows if r["product_id"] is not None)
    n = sum(counts.values())
    got = approximate.approx_top_listed_products(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    out = {r.product_id for r in got}
    for r in got:
        assert abs(r.updates_estimate - counts[r.product_id]) <= 0.001 * n
        assert counts[r.product_id] >= kth - 0.002 * n
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in out


def _fold(name):
    return " ".join(unicodedata.normalize("NFKC", name).split()).casefold()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_product_names_brute_force(spark, folder):
    rows = _table(folder, "products", ["id", "store_id", "name", "deleted_at",
                                       "_airbyte_extracted_at"])
    current = {}
    for r in rows:
        if r["id"] not in current or r["_airbyte_extracted_at"] > current[r["id"]][
                "_airbyte_extracted_at"]:
            current[r["id"]] = r
    groups = defaultdict(set)
    for r in current.values():
        if r["deleted_at"] is None and r["store_id"] is not None and r["name"] is not None:
            groups[(r["store_id"], _fold(r["name"]))].add(r["id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = catalog.duplicate_product_names(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert {(r.store_id, r.name_key): list(r.product_ids) for r in got} == want
    assert all(r.products == len(r.product_ids) for r in got)


def test_name_folding_of_made_up_names(spark):
    from commerce_marts.functions.columns import name_key
    # Made-up product names: Cyrillic and Latin case, full-width letters, spacing.
    names = [("  Сүү  1л ",), ("сүү 1Л",), ("ＭＩＬＫ",), ("milk",), ("Straße",), ("STRASSE",)]
    df = spark.createDataFrame(names, "name string").select(name_key("name").alias("k"))
    keys = [r.k for r in df.collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[4] == keys[5]
