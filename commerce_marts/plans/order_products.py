"""The order-product fact, kept right as orders and products change.

The fact pairs every order with the products of its store and vendor. Each refresh leaves
the two sides it was built from beside the table. The next one compares them with the current
versions, joins only what changed, and so finds the pairs that the fact gains, loses or alters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import current_rows
from ..session import new_work_dir
from ..sources.readers import read_table, table_exists
from ..sources.sinks import (day_column, last_stage, partition_filter, record_stage, replace_partitions, replay_pending,
                             write_partitioned, write_table)
from .common import open_sources

PAIR_KEY = ["order_id", "product_id"]
PAIR_VALUES = ["order_number", "store_id", "vendor_id", "product_name", "created_at"]
MEETING = ["store_id", "vendor_id"]


def order_side(orders: DataFrame) -> DataFrame:
    """Current orders that have a store and a vendor."""
    return current_rows(orders.select("id", "number", *MEETING, "created_at", "_airbyte_extracted_at")) \
        .where("store_id IS NOT NULL AND vendor_id IS NOT NULL") \
        .select(F.col("id").alias("order_id"), F.col("number").alias("order_number"), *MEETING, "created_at")


def product_side(products: DataFrame) -> DataFrame:
    """Current products that have a store and a vendor."""
    return current_rows(products.select("id", "name", *MEETING, "_airbyte_extracted_at")) \
        .where("store_id IS NOT NULL AND vendor_id IS NOT NULL") \
        .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), *MEETING)


def pairs_of(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order with every product of its store and vendor; an order's total must not be summed over them."""
    return orders.join(products, MEETING).select(*PAIR_KEY, *PAIR_VALUES)


def split_by_change(before: DataFrame, after: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of ``before`` that changed or went, rows of ``after`` that changed or came, and rows equal in both."""
    values = [c for c in before.columns if c != key]
    both = before.select(key, F.struct(*values).alias("old")).join(
        after.select(key, F.struct(*values).alias("new")), key, "full")
    same = F.col("old").eqNullSafe(F.col("new"))

    def rows(side: str, condition: Column) -> DataFrame:
        return both.where(condition & F.col(side).isNotNull()).select(key, f"{side}.*")
    return rows("old", ~same), rows("new", ~same), rows("new", same)


def pair_changes(old_orders: DataFrame, new_orders: DataFrame, old_products: DataFrame,
                 new_products: DataFrame) -> DataFrame:
    """Pairs that differ between both states: ``change`` and the row before (``old``) and after (``new``).

    Pairs of changed orders and of changed products are joined in both states; all others are the same.
    """
    orders_before, orders_after, orders_kept = split_by_change(old_orders, new_orders, "order_id")
    products_before, products_after, _ = split_by_change(old_products, new_products, "product_id")
    before = pairs_of(orders_before, old_products).unionByName(pairs_of(orders_kept, products_before))
    after = pairs_of(orders_after, new_products).unionByName(pairs_of(orders_kept, products_after))
    value = F.struct(*PAIR_VALUES)
    return before.select(*PAIR_KEY, value.alias("old")).join(after.select(*PAIR_KEY, value.alias("new")), PAIR_KEY, "full") \
        .where(~F.col("old").eqNullSafe(F.col("new"))) \
        .withColumn("change", F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update"))


def refresh_order_products(spark: SparkSession, orders: DataFrame, products: DataFrame, target: str) -> DataFrame | None:
    """Bring the fact at ``target`` up to date and return the changed pairs; None if it was written whole.

    Only days that gain, lose or alter pairs are rewritten; without new versions nothing is. An
    interrupted refresh is finished first. A fact without the sides it was built from is written anew.
    """
    staging = f"{target}__staging"
    replay_pending(spark, staging, target)
    last, stage = last_stage(spark, staging), f"{staging}/{uuid.uuid4().hex[:12]}"
    sides = []
    for name, rows in (("orders", order_side(orders)), ("products", product_side(products))):
        write_table(rows, f"{stage}/{name}")
        sides.append(read_table(spark, f"{stage}/{name}"))
    if last is None or not table_exists(spark, f"{staging}/{last}/products"):
        write_partitioned(pairs_of(*sides), target, "created_at", PAIR_KEY)
        record_stage(spark, stage)
        return None
    before = [read_table(spark, f"{staging}/{last}/{name}") for name in ("orders", "products")]
    write_table(pair_changes(before[0], sides[0], before[1], sides[1]), f"{stage}/changes")
    changes = read_table(spark, f"{stage}/changes")
    day = day_column("created_at")
    # Bounded by the number of calendar days.
    days = [r[0] for r in changes.select(F.explode(F.array("old", "new")).alias("pair")).where("pair IS NOT NULL")
            .select(F.to_date("pair.created_at")).distinct().collect()]
    if days:
        stored = read_table(spark, target).where(partition_filter(day, days))
        added = changes.where("new IS NOT NULL").select(*PAIR_KEY, "new.*").withColumn(day, F.to_date("created_at"))
        merged = stored.join(changes.select(*PAIR_KEY), PAIR_KEY, "left_anti").unionByName(added, allowMissingColumns=True)
        replace_partitions(spark, merged, days, target, day, PAIR_KEY[0], stage)
    return changes.select(*PAIR_KEY, "change", F.coalesce("new", "old").alias("pair")).select(*PAIR_KEY, "change", "pair.*")


def fct_orders_products(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the order-product fact up to date with the current orders and products, and return it."""
    src = open_sources(spark, source_dir)
    target = target or new_work_dir(spark, "fct_orders_products") + "/fct_orders_products"
    refresh_order_products(spark, src["shop_orders"], src["products"], target)
    stored = read_table(spark, target).select(
        "order_id", "order_number", *MEETING, "product_id", "product_name", "created_at")
    if not stored.where("order_id IS NULL").isEmpty():
        raise ValueError("fct_orders_products has rows without order_id")
    return stored


# ---------------------------------------------------------------- reference SQL (DuckDB)

FCT_ORDERS_PRODUCTS_SQL = """
WITH o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
)
SELECT o.id AS order_id, o.number AS order_number, o.store_id, o.vendor_id,
       p.id AS product_id, p.name AS product_name, o.created_at
FROM o JOIN p ON p.store_id = o.store_id AND p.vendor_id = o.vendor_id
"""
