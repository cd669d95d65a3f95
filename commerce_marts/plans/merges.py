"""Current-state tables maintained by merging extraction batches on the row id.

A batch row replaces the stored row of its id only when its extraction time
is strictly greater, so batches may arrive in any order or twice and the
table converges to each id's most recently extracted row. Each merge rewrites
only the partitions that receive rows or hold the stored rows of the batch's
ids (see :func:`upsert_latest`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.readers import read_table
from ..sources.schemas import PRODUCTS, SHOP_ORDERS
from ..sources.sinks import upsert_latest

# Products are spread over hash buckets of their id (an id never changes bucket).
PRODUCT_BUCKETS = 64


def product_bucket() -> F.Column:
    return F.pmod(F.xxhash64("id"), F.lit(PRODUCT_BUCKETS)).cast("int")


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], target: str, key: str,
                  version_col: str, part_col: str, part_expr) -> None:
    for i, batch in enumerate(batches):
        upsert_latest(spark, batch, target, key, version_col, f"{target}__staging",
                      part_col, part_expr)


def merge_products(spark: SparkSession, batches: Iterable[DataFrame], target: str) -> DataFrame:
    """Merge product batches into the current products table and return it."""
    merge_batches(spark, batches, target, "id", "_airbyte_extracted_at", "id_bucket",
                  product_bucket())
    return read_table(spark, target).select(*PRODUCTS.fieldNames())


def merge_orders(spark: SparkSession, batches: Iterable[DataFrame], target: str) -> DataFrame:
    """Merge order batches into the current orders table (partitioned by creation day)."""
    merge_batches(spark, batches, target, "id", "_airbyte_extracted_at", "created_at_day",
                  F.to_date("created_at"))
    return read_table(spark, target).select(*SHOP_ORDERS.fieldNames())


CURRENT_PRODUCTS_SQL = """
SELECT * FROM products
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
"""

CURRENT_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
"""
