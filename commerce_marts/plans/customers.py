"""Customers, known only from their orders: who they are and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, trim_lower
from ..operators.components import connected_components
from .common import open_sources, output_dir, replace_and_read
from .orders import CURRENT_ORDERS_SQL, current_orders


def dim_customers_frame(orders: DataFrame) -> DataFrame:
    """One row per customer: accounts and guest e-mails linked by shared orders.

    ``orders`` has one row per order. They are first reduced to one row per (account,
    e-mail) pair, so an address that a large share of orders carries is counted
    map-side. Pairs with both parts are the links of a graph whose connected parts are
    the customers. Orders with neither an account nor an e-mail belong to nobody.
    """
    email = trim_lower("email")
    pairs = orders.groupBy("user_id", F.when(email != "", email).alias("email")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"))
    account = F.concat(F.lit("account "), F.col("user_id").cast("string"))
    address = F.concat(F.lit("email "), F.col("email"))
    nodes = connected_components(
        pairs.where("user_id is not null and email is not null")
        .select(account.alias("a"), address.alias("b")))
    placed = pairs.withColumn("own", F.coalesce(account, address)).where("own is not null")
    labelled = placed.join(nodes, placed["own"] == nodes["node"], "left")
    return labelled.groupBy(F.coalesce("component", "own").alias("customer")).agg(
        F.min("user_id").alias("user_id"), F.min("email").alias("email"),
        F.countDistinct("user_id").alias("accounts"), F.countDistinct("email").alias("emails"),
        F.sum("orders").alias("orders"), F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at")).drop("customer")


def dim_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the customer dimension, inferred from orders, and return it."""
    orders = current_orders(open_sources(spark, source_dir)["shop_orders"],
                            ["user_id", "email", "created_at"])
    return replace_and_read(spark, dim_customers_frame(orders),
                            output_dir(spark, "dim_customers", out_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order: how many customers order again in later months, and for how much."""
    orders = current_orders(open_sources(spark, source_dir)["shop_orders"],
                            ["state", "user_id", "created_at", "total"])
    # One row per customer and month, so the window holds a customer's months, not orders.
    months = (orders.where((F.col("state") == "complete") & F.col("user_id").isNotNull())
              .groupBy("user_id", month_start("created_at").alias("month"))
              .agg(F.sum("total").alias("spent")))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = (months.withColumn("cohort_month", cohort)
              .groupBy("cohort_month",
                       F.months_between("month", "cohort_month").cast("long").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("revenue")))
    # All customers of a cohort are active in its first month.
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", customers).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,9)").alias("revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH done AS (SELECT user_id, total, date_trunc('month', created_at) AS month
              FROM ({CURRENT_ORDERS_SQL}) WHERE state = 'complete' AND user_id IS NOT NULL),
first AS (SELECT user_id, min(month) AS cohort FROM done GROUP BY user_id),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_since,
       any_value(n) AS cohort_customers, count(DISTINCT user_id) AS active_customers,
       count(DISTINCT user_id) / any_value(n) AS retention,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,9)) AS revenue
FROM done JOIN first USING (user_id) JOIN size USING (cohort) GROUP BY cohort, month
"""
