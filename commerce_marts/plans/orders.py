"""Staging tables and order reports over each order's current state.

An order's current state is its most recently extracted version; picking it
is a partial aggregate per order id (see :func:`current_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, trim_lower
from ..operators.versions import current_rows
from .common import open_sources, output_dir, replace_and_read, replace_partitioned_and_read

STG_ORDERS_RENAMES = {"id": "order_id", "number": "order_number", "state": "order_state",
                      "total": "order_total", "_airbyte_extracted_at": "extracted_at"}
STG_ORDERS_COLUMNS = [
    "order_id", "order_number", "email", "order_state", "channel", "user_id", "store_id",
    "vendor_id", "order_total", "item_total", "item_count", "promo_total", "payment_total",
    "shipment_total", "included_tax_total", "additional_tax_total", "payment_state",
    "shipment_state", "created_at", "updated_at", "completed_at", "canceled_at", "extracted_at"]

STG_PRODUCTS_COLUMNS = [
    "product_id", "code", "name", "slug", "unit", "title", "active", "featured", "store_id",
    "condition", "gift_card", "vendor_id", "created_at", "updated_at", "product_cat",
    "available_on", "available_until", "cancel_duration", "tax_category_id",
    "shipping_category_id", "extracted_at"]

CHECKED_OUT_STATES = ["complete", "canceled", "returned", "awaiting_return"]


def stg_orders_frame(orders: DataFrame) -> DataFrame:
    renamed = orders
    for old, new in STG_ORDERS_RENAMES.items():
        renamed = renamed.withColumnRenamed(old, new)
    return renamed.select(*STG_ORDERS_COLUMNS)


def stg_products_frame(products: DataFrame) -> DataFrame:
    renamed = (products.withColumnRenamed("id", "product_id")
               .withColumnRenamed("_airbyte_extracted_at", "extracted_at"))
    return renamed.select(*STG_PRODUCTS_COLUMNS)


def stg_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every order row under warehouse names, by day of creation, clustered by store/vendor."""
    src = open_sources(spark, source_dir)
    return replace_partitioned_and_read(
        spark, stg_orders_frame(src["shop_orders"]), output_dir(spark, "stg_orders", out_dir),
        "created_at", ["store_id", "vendor_id"])


def stg_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every product row (deleted ones and all versions) under warehouse names."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, stg_products_frame(src["products"]),
                            output_dir(spark, "stg_products", out_dir))


def current_orders(orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each order's most recently extracted row, carrying only ``cols`` (all when None).

    Projecting first keeps the Parquet scan narrow: the version pick packs the
    carried columns into one aggregate value, which the optimizer cannot prune.
    """
    if cols is not None:
        orders = orders.select("id", "_airbyte_extracted_at",
                               *[c for c in cols if c not in ("id", "_airbyte_extracted_at")])
    return current_rows(orders)


def order_totals_by_store_day(orders: DataFrame) -> DataFrame:
    """Orders, completed orders, completed revenue and items per store and creation day."""
    complete = F.col("state") == "complete"
    return (orders.groupBy("store_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(complete).alias("completed"),
                 F.coalesce(F.sum(F.when(complete, F.col("total"))),
                            F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)")
                 .alias("revenue"),
                 F.coalesce(F.sum(F.when(complete, F.col("item_count"))), F.lit(0))
                 .cast("long").alias("item_count")))


def store_daily_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day of creation, from each order's current state."""
    return order_totals_by_store_day(current_orders(
        open_sources(spark, source_dir)["shop_orders"],
        ["store_id", "created_at", "state", "total", "item_count"]))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per (order, payment, shipment) state combination, with their share."""
    cur = current_orders(open_sources(spark, source_dir)["shop_orders"],
                         ["state", "payment_state", "shipment_state"])
    combos = cur.groupBy("state", "payment_state", "shipment_state").agg(
        F.count(F.lit(1)).alias("orders"))
    # One row per state combination: a bounded vocabulary, so one window is cheap.
    total = F.sum("orders").over(Window.partitionBy())
    return combos.withColumn("share", (F.col("orders") / total).cast("double"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered customer: completed orders, first/last order, spend, distinct e-mails."""
    cur = current_orders(open_sources(spark, source_dir)["shop_orders"],
                         ["state", "user_id", "created_at", "total", "email"])
    done = cur.where((F.col("state") == "complete") & F.col("user_id").isNotNull())
    return done.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)")
        .alias("lifetime_total"),
        F.countDistinct(trim_lower("email")).alias("distinct_emails"))


def store_monthly_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: checked-out orders, how many ended canceled, and the rate."""
    cur = current_orders(open_sources(spark, source_dir)["shop_orders"],
                         ["store_id", "created_at", "state"])
    placed = cur.where(F.col("state").isin(*CHECKED_OUT_STATES))
    agg = placed.groupBy("store_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count_if(F.col("state") == "canceled").alias("canceled"))
    return agg.withColumn("cancel_rate", (F.col("canceled") / F.col("placed")).cast("double"))


def channel_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and revenue per unified channel spelling and month."""
    cur = current_orders(open_sources(spark, source_dir)["shop_orders"],
                         ["state", "channel", "created_at", "total"])
    done = cur.where(F.col("state") == "complete")
    key = F.coalesce(trim_lower("channel"), F.lit("unknown"))
    agg = done.groupBy(key.alias("channel_key"), month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("_sum"),
        F.count("total").alias("_n"))
    return agg.select(
        "channel_key", "month", "orders",
        F.coalesce("_sum", F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)").alias("revenue"),
        F.when(F.col("_n") > 0, (F.col("_sum") / F.col("_n")).cast("double"))
        .alias("average_order"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
"""

STG_ORDERS_SQL = """
SELECT id AS order_id, number AS order_number, email, state AS order_state, channel, user_id,
       store_id, vendor_id, total AS order_total, item_total, item_count, promo_total,
       payment_total, shipment_total, included_tax_total, additional_tax_total, payment_state,
       shipment_state, created_at, updated_at, completed_at, canceled_at,
       _airbyte_extracted_at AS extracted_at
FROM shop_orders
"""

STG_PRODUCTS_SQL = """
SELECT id AS product_id, code, name, slug, unit, title, active, featured, store_id, condition,
       gift_card, vendor_id, created_at, updated_at, product_cat, available_on, available_until,
       cancel_duration, tax_category_id, shipping_category_id,
       _airbyte_extracted_at AS extracted_at
FROM products
"""

STORE_DAILY_ORDER_TOTALS_SQL = f"""
SELECT store_id, CAST(created_at AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE state = 'complete') AS completed,
       CAST(coalesce(sum(total) FILTER (WHERE state = 'complete'), 0) AS DECIMAL(38,9))
         AS revenue,
       CAST(coalesce(sum(item_count) FILTER (WHERE state = 'complete'), 0) AS BIGINT)
         AS item_count
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT state, payment_state, shipment_state, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS orders, min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,9)) AS lifetime_total,
       count(DISTINCT lower(trim(email))) AS distinct_emails
FROM ({CURRENT_ORDERS_SQL}) WHERE state = 'complete' AND user_id IS NOT NULL
GROUP BY user_id
"""

STORE_MONTHLY_CANCELLATION_RATE_SQL = f"""
SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS placed,
       count(*) FILTER (WHERE state = 'canceled') AS canceled,
       count(*) FILTER (WHERE state = 'canceled') / count(*) AS cancel_rate
FROM ({CURRENT_ORDERS_SQL})
WHERE state IN ('complete', 'canceled', 'returned', 'awaiting_return')
GROUP BY ALL
"""

CHANNEL_MONTHLY_REVENUE_SQL = f"""
SELECT coalesce(lower(trim(channel)), 'unknown') AS channel_key,
       CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,9)) AS revenue,
       CASE WHEN count(total) > 0 THEN CAST(sum(total) AS DOUBLE) / count(total) END
         AS average_order
FROM ({CURRENT_ORDERS_SQL}) WHERE state = 'complete'
GROUP BY ALL
"""
