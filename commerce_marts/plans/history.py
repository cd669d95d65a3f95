"""Type 2 history tables of variants, products and listings (validity intervals per distinct state)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import both_true
from ..operators.versions import as_of, scd2_history
from .common import open_sources, output_dir, replace_and_read, replace_partitioned_and_read
from .listing_fact import fct_listing_first_load

VARIANT_TRACKED = ["product_id", "sku", "barcode", "weight", "height", "width", "depth",
                   "deleted_at"]
PRODUCT_TRACKED = ["name", "store_id", "vendor_id", "active", "deleted_at"]
VERSION_ORDER = ["updated_at", "_airbyte_extracted_at"]


def variant_scd2_history(spark: SparkSession, source_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Replace the variant history table and return it."""
    variants = open_sources(spark, source_dir)["variants"]
    hist = scd2_history(variants, "id", VARIANT_TRACKED, VERSION_ORDER, "updated_at")
    return replace_and_read(spark, hist, output_dir(spark, "variant_scd2_history", out_dir),
                            ["id", "valid_from"])


def product_scd2_history(spark: SparkSession, source_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Replace the product history table and return it."""
    products = open_sources(spark, source_dir)["products"]
    hist = scd2_history(products, "id", PRODUCT_TRACKED, VERSION_ORDER, "updated_at")
    return replace_and_read(spark, hist, output_dir(spark, "product_scd2_history", out_dir),
                            ["id", "valid_from"])


def listing_status_intervals(fact: DataFrame) -> DataFrame:
    """Intervals in which a listing's approved and published flags stay the same.

    ``fact`` is the stored listing fact. Rows of one listing and update time are
    reduced to the highest state first (published counts after approved, NULL lowest),
    so repeats of any number reach the ordered comparison as one row.
    """
    state = F.max(F.struct("approved", "published")).alias("state")
    states = fact.where("updated_at is not null").groupBy("listing_id", "updated_at").agg(state) \
        .select("listing_id", "updated_at", "state.*")
    hist = scd2_history(states, "listing_id", ["approved", "published"], ["updated_at"], "updated_at")
    return hist.select("listing_id", "approved", "published",
                       both_true("approved", "published").alias("is_active"),
                       "valid_from", "valid_to", "is_current")


def listing_status_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the listing fact, replace the status history built from the stored rows, and return it."""
    fact = fct_listing_first_load(spark, source_dir)
    return replace_and_read(spark, listing_status_intervals(fact),
                            output_dir(spark, "fct_listing_scd2", out_dir), ["listing_id", "valid_from"])


def products_as_of(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Listing versions with the product as it was at the time of each update; NULL where no product version fits."""
    intervals = scd2_history(products, "id", PRODUCT_TRACKED, VERSION_ORDER, "updated_at") \
        .where("valid_to IS NULL OR valid_from < valid_to").withColumnRenamed("id", "product_nk")
    updates = listings.select(F.col("id").alias("listing_id"), F.col("product_id").alias("product_nk"),
                              F.col("website_id").alias("website_nk"), "approved", "published", "updated_at")
    deleted = F.col("version.deleted_at")
    return as_of(updates, intervals, "product_nk", "updated_at", "valid_from").select(
        *updates.columns, F.col("version.name").alias("product_name"), F.col("version.store_id").alias("store_nk"),
        F.col("version.vendor_id").alias("vendor_nk"), F.col("version.active").alias("product_active"),
        F.when(F.col("version").isNotNull(), deleted.isNull() | (deleted > F.col("updated_at"))).alias("product_live"),
        F.col("version.valid_from").alias("product_valid_from"))


def listing_products_as_of(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the table of listing updates with the product of their time, and return it."""
    src = open_sources(spark, source_dir)
    return replace_partitioned_and_read(spark, products_as_of(src["listings"], src["products"]), output_dir(
        spark, "fct_listing_product_as_of", out_dir), "updated_at", ["listing_id"])


def _scd2_sql(table: str, tracked: list[str]) -> str:
    cols = ", ".join(tracked)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    return f"""
WITH o AS (
  SELECT id, {cols}, updated_at, _airbyte_extracted_at, {lags},
         row_number() OVER w AS rn
  FROM {table} WINDOW w AS (PARTITION BY id ORDER BY updated_at, _airbyte_extracted_at)
), kept AS (
  SELECT * FROM o WHERE rn = 1 OR NOT ({same})
)
SELECT id, {cols}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, _airbyte_extracted_at)
         AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, _airbyte_extracted_at)
         IS NULL AS is_current
FROM kept
"""


VARIANT_SCD2_HISTORY_SQL = _scd2_sql("variants", VARIANT_TRACKED)
PRODUCT_SCD2_HISTORY_SQL = _scd2_sql("products", PRODUCT_TRACKED)

LISTING_PRODUCTS_AS_OF_SQL = f"""
SELECT l.id AS listing_id, l.product_id AS product_nk, l.website_id AS website_nk, l.approved, l.published, l.updated_at,
       h.name AS product_name, h.store_id AS store_nk, h.vendor_id AS vendor_nk, h.active AS product_active,
       CASE WHEN h.id IS NOT NULL THEN h.deleted_at IS NULL OR h.deleted_at > l.updated_at END AS product_live,
       h.valid_from AS product_valid_from
FROM listings l LEFT JOIN ({PRODUCT_SCD2_HISTORY_SQL}) h
  ON h.id = l.product_id AND h.valid_from <= l.updated_at AND (h.valid_to IS NULL OR l.updated_at < h.valid_to)
"""

LISTING_STATUS_HISTORY_SQL = """
WITH states AS (
  SELECT id AS listing_id, approved, published, updated_at FROM listings WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at
                             ORDER BY approved DESC NULLS LAST, published DESC NULLS LAST) = 1
), changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY listing_id ORDER BY updated_at)
  QUALIFY lag(updated_at) OVER w IS NULL OR approved IS DISTINCT FROM lag(approved) OVER w
       OR published IS DISTINCT FROM lag(published) OVER w
)
SELECT listing_id, approved, published, coalesce(approved AND published, false) AS is_active,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY listing_id ORDER BY updated_at)
"""
