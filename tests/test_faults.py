"""Planted faults: every kind of check reports them, and a bad raw table stops a read."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from commerce_marts.plans import quality
from commerce_marts.sources import schemas as S
from commerce_marts.sources.readers import SchemaMismatch, read_source

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def broken_dir(spark):
    """A copy of the small tables whose listings lack website_id and store approved as text."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="broken-")
    for name in S.RAW_TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "listings":
            df = df.drop("website_id").withColumn("approved", F.col("approved").cast("string"))
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_schema_check_reports_missing_and_mistyped(spark, broken_dir):
    rows = {r.table_name: r for r in quality.check_source_schema(spark, broken_dir).collect()}
    assert rows["listings"].missing_columns == ["website_id"]
    assert rows["listings"].mistyped_columns == ["approved"]
    assert not rows["listings"].valid
    assert all(r.valid for n, r in rows.items() if n != "listings")


def test_read_fails_on_missing_column(spark, broken_dir):
    with pytest.raises(SchemaMismatch):
        read_source(spark, broken_dir, "listings")


def test_rule_not_null_unique_and_accepted_values_fail_on_planted_rows(spark):
    stock = spark.createDataFrame([
        (1, 10, 1, -3, False, T0, T0, None),   # breaks the rule
        (2, 10, 1, -3, True, T0, T0, None),    # backorders allowed
        (3, 10, 1, -3, None, T0, T0, T0),      # deleted
        (4, 10, 1, None, None, T0, T0, None),  # unknown count
    ], S.STOCK_ITEMS)
    rule = ~((F.col("deleted_at").isNull()) & (F.col("count_on_hand") < 0)
             & ~F.coalesce(F.col("backorderable"), F.lit(False)))
    assert [r.id for r in quality.check_rule(stock, rule).collect()] == [1]

    nulls = {r.column_name: r.failures
             for r in quality.check_not_null(stock, ["id", "count_on_hand"]).collect()}
    assert nulls == {"id": 0, "count_on_hand": 1}

    dup = quality.check_unique(stock, "stock_items", ["variant_id"]).collect()
    assert [(r.value, r.occurrences) for r in dup] == [("10", 4)]

    events = spark.createDataFrame([("stock",), ("stock-ish",), (None,)], "event_type string")
    bad = quality.check_accepted_values(events, "event_type", ["stock"]).collect()
    assert [(r.value, r.occurrences) for r in bad] == [("stock-ish", 1)]


def test_relationship_counts_nulls_and_orphans(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    dim = spark.createDataFrame([(1,)], "id long")
    r = quality.check_relationship(fact, "k", dim, "dim").collect()[0]
    assert (r.null_rows, r.orphan_rows, r.passed) == (1, 1, False)
    r = quality.check_relationship(fact.limit(0), "k", dim, "dim").collect()[0]
    assert (r.null_rows, r.orphan_rows, r.passed) == (0, 0, True)


def test_volume_flags_empty_and_busy_days(spark):
    rows = spark.createDataFrame([(T0,), (T0,), (T0 + dt.timedelta(days=2),)],
                                 "updated_at timestamp_ntz")
    out = {r.day: (r.row_count, r.status) for r in quality.check_volume(
        spark, rows, "updated_at", "2024-01-01", "2024-01-04", 1, 1).collect()}
    # Day 3 holds one row, inside [1, 1], so only days 1 and 2 are flagged.
    assert out == {dt.date(2024, 1, 1): (2, "high"), dt.date(2024, 1, 2): (0, "low")}
