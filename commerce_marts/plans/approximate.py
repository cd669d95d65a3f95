"""Approximate reports for large volumes: distinct customers, price quantiles, heavy hitters.

Each uses one of Spark's mergeable sketches, computed per partition and merged after the
shuffle, so the cost is one pass over the data and a shuffle of small sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, trim_upper
from ..functions.dates import date_spine
from .common import open_sources

# Log2 of the hashes kept by the distinct-count sketch: exact for up to 4,096 values,
# with a relative standard error of 1.6% beyond.
DISTINCT_SKETCH_BITS = 12
# Rank accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Values tracked by the heavy-hitter sketch: counts are off by at most 0.03% of the rows.
HEAVY_HITTER_CAPACITY = 10_000


def distinct_estimate(value: str) -> Column:
    """Estimated number of distinct non-NULL values: a theta sketch per group."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, DISTINCT_SKETCH_BITS))


def approx_customers_per_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct registered customers per store and month, with exact row counts."""
    orders = open_sources(spark, source_dir)["shop_orders"]
    return orders.groupBy("store_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(distinct_estimate("user_id"), F.lit(0)).cast("long").alias("customers_estimate"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live prices per currency."""
    prices = open_sources(spark, source_dir)["prices"]
    live = prices.where(F.col("deleted_at").isNull() & F.col("amount").isNotNull())
    agg = live.groupBy(trim_upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("prices"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("currency", "prices",
                      *[F.col("_q")[i].cast("decimal(38,9)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(df: DataFrame, key: str, k: int,
                  capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Approximate top-``k`` values of ``key`` with estimated counts, in one pass."""
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(capacity)})").alias("top")) \
        .select(F.inline("top"))
    w = Window.orderBy(F.desc("count"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("item").alias(key), F.col("count").cast("long").alias("estimate"))


def approx_top_listed_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Products with the most listing updates, estimated in one pass."""
    listings = open_sources(spark, source_dir)["listings"].where(F.col("product_id").isNotNull())
    return heavy_hitters(listings, "product_id", k).withColumnRenamed(
        "estimate", "updates_estimate")


def daily_volume_anomalies(spark: SparkSession, source_dir: str, lookback_days: int = 28,
                           threshold: float = 3.0) -> DataFrame:
    """Days whose listing or order volume is far from the trailing ``lookback_days`` days.

    Each source's daily counts are laid over a full calendar (empty days count
    0). A day is flagged when its count differs from the trailing mean by more
    than ``threshold`` trailing standard deviations (a z-score); days without
    enough history, or with a flat history, are not flagged. The daily series
    is one row per day and source, so its windows are small.
    """
    src = open_sources(spark, source_dir)
    series = []
    for name, df, ts in (("listings", src["listings"], "updated_at"),
                         ("shop_orders", src["shop_orders"], "created_at")):
        counts = (df.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("day"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        bounds = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        if bounds["lo"] is None:
            continue
        days = date_spine(spark, bounds["lo"], bounds["hi"] + dt.timedelta(days=1), "day")
        series.append(days.join(counts, "day", "left").select(
            F.lit(name).alias("source"), "day",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    daily = spark.createDataFrame([], "source string, day date, row_count long")
    for s in series:
        daily = daily.unionByName(s)
    w = Window.partitionBy("source").orderBy("day").rowsBetween(-lookback_days, -1)
    stats = daily.select("*", F.avg("row_count").over(w).alias("baseline_mean"),
                         F.stddev_samp("row_count").over(w).alias("baseline_std"),
                         F.count("row_count").over(w).alias("_history"))
    z = (F.col("row_count") - F.col("baseline_mean")) / F.col("baseline_std")
    scored = stats.withColumn("z_score", F.when(
        (F.col("_history") >= lookback_days) & (F.col("baseline_std") > 0), z))
    return scored.select("source", "day", "row_count", "baseline_mean", "baseline_std",
                         "z_score",
                         F.coalesce(F.abs("z_score") > threshold, F.lit(False))
                         .alias("is_anomaly"))


def _daily_series_sql(source: str, table: str, ts: str) -> str:
    return f"""
SELECT '{source}' AS source, CAST(g AS DATE) AS day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT min(CAST({ts} AS DATE)) AS lo, max(CAST({ts} AS DATE)) AS hi FROM {table}) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g)
LEFT JOIN (SELECT CAST({ts} AS DATE) AS d, count(*) AS n FROM {table}
           WHERE {ts} IS NOT NULL GROUP BY 1) c ON c.d = CAST(g AS DATE)
"""


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH daily AS ({_daily_series_sql('listings', 'listings', 'updated_at')}
               UNION ALL {_daily_series_sql('shop_orders', 'shop_orders', 'created_at')}),
stats AS (
  SELECT *, avg(row_count) OVER w AS baseline_mean, stddev_samp(row_count) OVER w AS baseline_std,
         count(row_count) OVER w AS history
  FROM daily
  WINDOW w AS (PARTITION BY source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), scored AS (
  SELECT *, CASE WHEN history >= 28 AND baseline_std > 0
                 THEN (row_count - baseline_mean) / baseline_std END AS z_score
  FROM stats
)
SELECT source, day, row_count, baseline_mean, baseline_std, z_score,
       coalesce(abs(z_score) > 3.0, false) AS is_anomaly
FROM scored
"""
