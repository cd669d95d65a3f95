"""Several ordered load cycles in one pass equal the same cycles loaded one at a time."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from commerce_marts.plans import listing_fact
from commerce_marts.plans.listing_fact import (FACT_COLUMNS, build_cycles, load_cycles, newer_than, read_fact,
                                               replace_fact, with_surrogate_keys)
from commerce_marts.sources import schemas as S
from commerce_marts.sources.readers import Sources, folder_names, read_source


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _sources(spark):
    products = spark.createDataFrame([
        (1, None, "p1", None, None, None, True, None, 7, None, None, 3, _t(1), _t(1), None,
         None, None, None, None, None, None, None, _t(1)),
        (2, None, "p2", None, None, None, True, None, 8, None, None, 4, _t(1), _t(1), None,
         None, None, None, None, None, None, None, _t(1)),
        (2, None, "p2", None, None, None, True, None, 8, None, None, 4, _t(1), _t(1), None,
         None, None, None, None, None, None, None, _t(1)),
    ], S.PRODUCTS)
    variants = spark.createDataFrame([
        (10, 1, "a", None, None, None, None, None, _t(1), None, _t(1)),
        (20, 2, "b", None, None, None, None, None, _t(1), None, _t(1))], S.VARIANTS)
    stock = spark.createDataFrame([(1, 10, 1, 5, None, _t(1), _t(1), None)], S.STOCK_ITEMS)
    prices = spark.createDataFrame([(1, 20, Decimal(3), "MNT", _t(1), _t(1), None)], S.PRICES)
    taxons = spark.createDataFrame([(1, None, 0, "root", None, _t(1), _t(1))], S.TAXONS)
    links = spark.createDataFrame([(100, 1)], S.LISTINGS_TAXONS)
    # Listing versions over four extraction days: late rows (updated before the
    # mark), a tie on updated_at, a NULL updated_at, repeats, a missing product.
    listings = spark.createDataFrame([
        (100, 1, 1, True, True, _t(1), _t(1, 1), _t(1, 2)),
        (100, 1, 1, True, True, _t(1), _t(1, 1), _t(1, 2)),
        (200, 2, 1, False, True, _t(1), _t(1, 3), _t(1, 4)),
        (300, 99, 2, None, True, _t(1), None, _t(1, 5)),
        (100, 1, 1, False, True, _t(1), _t(2, 1), _t(2, 2)),
        (200, 2, 1, True, True, _t(1), _t(1, 2), _t(2, 3)),
        (300, 99, 2, True, True, _t(1), _t(2, 4), _t(2, 5)),
        (100, 1, 1, True, True, _t(1), _t(3, 1), _t(3, 2)),
        (100, 2, 1, True, True, _t(1), _t(3, 1), _t(3, 3)),
        (200, 2, 1, True, False, _t(1), None, _t(3, 4)),
        (400, 1, 3, True, True, _t(1), _t(4, 1), _t(4, 2)),
        (200, 2, 1, True, True, _t(1), _t(3, 1), _t(4, 3)),
    ], S.LISTINGS)
    frames = {"products": products, "variants": variants, "stock_items": stock,
              "prices": prices, "taxons": taxons, "listings_taxons": links,
              "listings": listings, "merchants": spark.createDataFrame([], S.MERCHANTS),
              "websites": spark.createDataFrame([], S.WEBSITES),
              "stock_locations": spark.createDataFrame([], S.STOCK_LOCATIONS)}
    return Sources(spark, "unused", frames)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_cycles_in_one_pass_equal_day_by_day_loads(spark):
    src = _sources(spark)
    listings = src["listings"].withColumn("_day", F.dayofmonth("_airbyte_extracted_at"))
    as_of = dt.datetime(2024, 2, 1)

    one_pass = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    load_cycles(spark, src, one_pass, listings, as_of, cycle_col="_day")

    day_by_day = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    for day in range(1, 5):
        load_cycles(spark, src, day_by_day, src["listings"].where(
            F.dayofmonth("_airbyte_extracted_at") == day), as_of)

    assert _rows(read_fact(spark, one_pass)) == _rows(read_fact(spark, day_by_day))


def test_days_that_arrive_in_parts_equal_whole_days(spark, monkeypatch):
    monkeypatch.setattr(listing_fact, "BATCHES_PER_GENERATION", 2)
    src = _sources(spark)
    listings = src["listings"].withColumn("_day", F.dayofmonth("_airbyte_extracted_at"))
    as_of = dt.datetime(2024, 2, 1)
    whole = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    load_cycles(spark, src, whole, listings, as_of, cycle_col="_day")

    parts = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    cuts = [_t(1), _t(1, 3), _t(1, 5), _t(2, 3), _t(3, 3), _t(3, 4), _t(4, 3), _t(5)]
    for start, end in zip(cuts, cuts[1:]):
        part = listings.where((F.col("_airbyte_extracted_at") >= F.lit(start)) & (F.col("_airbyte_extracted_at") < F.lit(end)))
        load_cycles(spark, src, parts, part, as_of, cycle_col="_day")
    assert _rows(read_fact(spark, parts)) == _rows(read_fact(spark, whole))


def test_rerun_adds_nothing(spark):
    src = _sources(spark)
    target = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    load_cycles(spark, src, target, src["listings"], dt.datetime(2024, 2, 1))
    before = _rows(read_fact(spark, target))
    load_cycles(spark, src, target, src["listings"], dt.datetime(2024, 2, 1))
    assert _rows(read_fact(spark, target)) == before


def test_events_across_days(spark):
    src = _sources(spark)
    listings = src["listings"].withColumn("_day", F.dayofmonth("_airbyte_extracted_at"))
    got = build_cycles(src, listings, cycle_col="_day")
    events = {(r.listing_id, r.updated_at, r.event_type, r.event_action)
              for r in got.collect()}
    # Day 1 is a first load: listing 100 has stock 5 against nothing stored.
    assert (100, _t(1, 1), "stock", "update-inc") in events
    # Day 2: listing 200's late version (updated before day 1's mark) is skipped.
    assert not any(e[0] == 200 and e[1] == _t(1, 2) for e in events)
    # Day 2: listing 100 keeps stock 5 and is no longer approved -> unpublished.
    assert (100, _t(2, 1), "listing", "unpublished") in events
    # Day 4: listing 400 appears with stock 5 and no stored row -> stock rose.
    assert (400, _t(4, 1), "stock", "update-inc") in events


def test_crash_after_staging_is_finished_by_the_next_run(spark, monkeypatch):
    from commerce_marts.sources import sinks

    src = _sources(spark)
    listings = src["listings"]
    as_of = dt.datetime(2024, 2, 1)
    day1 = listings.where(F.dayofmonth("_airbyte_extracted_at") == 1)

    clean = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    load_cycles(spark, src, clean, day1, as_of)
    load_cycles(spark, src, clean, listings, as_of)

    crashed = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    load_cycles(spark, src, crashed, day1, as_of)
    real_merge = sinks._merge_staged

    def crash(*args, **kwargs):
        raise RuntimeError("simulated executor loss during commit")

    monkeypatch.setattr(sinks, "_merge_staged", crash)
    try:
        load_cycles(spark, src, crashed, listings, as_of)
    except RuntimeError:
        pass
    monkeypatch.setattr(sinks, "_merge_staged", real_merge)
    # The next run first finishes the staged batch, then finds nothing newer.
    load_cycles(spark, src, crashed, listings, as_of)
    assert _rows(read_fact(spark, crashed)) == _rows(read_fact(spark, clean))


def test_replaced_fact_forgets_states_and_staged_batches(spark):
    src = _sources(spark)
    target = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    as_of = dt.datetime(2024, 2, 1)
    day = F.dayofmonth("_airbyte_extracted_at")
    for last in (1, 4):
        load_cycles(spark, src, target, src["listings"].where(day <= last), as_of)
    replace_fact(spark, src, target, src["listings"].where(day == 1), as_of)
    load_cycles(spark, src, target, src["listings"].where(day <= 2), as_of)

    expected = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    for last in (1, 2):
        load_cycles(spark, src, expected, src["listings"].where(day <= last), as_of)
    assert _rows(read_fact(spark, target)) == _rows(read_fact(spark, expected))


def test_states_start_anew_after_many_batches(spark, monkeypatch):
    monkeypatch.setattr(listing_fact, "BATCHES_PER_GENERATION", 1)
    src = _sources(spark)
    target = tempfile.mkdtemp(prefix="cycles-") + "/fact"
    day = F.dayofmonth("_airbyte_extracted_at")
    for last in range(1, 5):
        load_cycles(spark, src, target, src["listings"].where(day == last), dt.datetime(2024, 2, 1))
    newest = {r.listing_id: r.t for r in read_fact(spark, target).groupBy("listing_id")
              .agg(F.max("updated_at").alias("t")).collect()}
    states = listing_fact.listing_states(spark, target)
    assert {r.listing_id: r.t for r in states.groupBy("listing_id")
            .agg(F.max("updated_at").alias("t")).collect()} == newest
    assert "2" in folder_names(spark, listing_fact.states_path(target))


def test_mark_reaches_the_scan(spark):
    listings = read_source(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "listings")
    plan = newer_than(listings, dt.datetime(2025, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(updated_at,2025-01-01T00:00" in plan


def test_fact_rows_are_moved_before_their_keys_are_hashed(spark):
    kinds = {c: "long" for c in FACT_COLUMNS} | {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz",
                                                 "event_type": "string", "event_action": "string", "_has_product": "boolean"}
    facts = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
    ids = spark.createDataFrame([(1,)], "id long")
    keyed = with_surrogate_keys(spark, facts, {t: ids for t in ("merchants", "websites", "stock_locations")},
                                dt.datetime(2025, 1, 1), laid_out=True)
    above, below = keyed._jdf.queryExecution().analyzed().toString().split("RepartitionByExpression")
    assert "listing_sk#" in above and "_sk#" not in below
