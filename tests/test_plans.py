"""Plan shape: no row-at-a-time Python, no nested-loop or cartesian joins, partial aggregation."""

import os

import pytest

from commerce_marts.plans import catalog


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark):
    df = catalog.top_stocked_products_per_store(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_distinct_sketch_is_built_before_the_shuffle(spark):
    from commerce_marts.plans import approximate
    df = approximate.approx_customers_per_store_month(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert "partial_theta_sketch_agg" in _plan(df)


def test_distinct_sketch_estimates_large_groups(spark):
    from pyspark.sql import functions as F
    from commerce_marts.plans.approximate import distinct_estimate
    # 50,000 distinct values in one group, each repeated: far above the sketch size.
    df = spark.range(200_000).select(F.lit(1).alias("g"), (F.col("id") % 50_000).alias("v"))
    est = df.groupBy("g").agg(distinct_estimate("v").alias("estimate")).collect()[0].estimate
    assert abs(est - 50_000) <= 0.10 * 50_000


def test_reconciliation_moves_each_row_once(spark):
    from commerce_marts.plans.quality import reconcile
    columns = "k long, v string"
    full = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c"), (4, "d")], columns)
    incremental = spark.createDataFrame([(1, "a"), (2, None), (None, "c"), (None, "c"), (5, None)], columns)
    differences = reconcile(full, incremental, ["k", "v"])
    assert {tuple(r) for r in differences.collect()} == {
        ("full_only", 1, "a", 1), ("full_only", 4, "d", 1),
        ("incremental_only", None, "c", 1), ("incremental_only", 5, None, 1)}
    assert _plan(differences).split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
