"""Catalogue reports: merchants, stock locations, duplicate SKUs and names, category stock.

Store 1 owns a large share of products, and store/vendor groups are uneven;
every per-store ranking uses ``row_number() <= k`` (a partial group limit
before the shuffle) and every count is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import both_true, is_live, name_key, trim_upper
from ..operators.rollups import primary_taxon, product_rollups
from ..operators.versions import best_version, current_rows, top_per_group
from .common import open_sources
from .dimensions import DIM_TAXONS_SQL, dim_taxons_frame
from .listings import CURRENT_LISTINGS_SQL, LISTING_PRIMARY_TAXON_SQL, current_listings


def live_current_products(products: DataFrame, cols: list[str]) -> DataFrame:
    """Each product id's most recently extracted row carrying ``cols``, kept when not deleted.

    Only the needed columns are carried into the version pick, so the scan stays
    narrow (product descriptions can run to kilobytes).
    """
    keep = [c for c in cols if c not in ("id", "deleted_at", "_airbyte_extracted_at")]
    narrow = products.select("id", "deleted_at", "_airbyte_extracted_at", *keep)
    return current_rows(narrow).where(is_live())


def merchant_inventory_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock value of each merchant's live products at their first price, per currency."""
    src = open_sources(spark, source_dir)
    products = live_current_products(src["products"], ["vendor_id"]).where(
        F.col("vendor_id").isNotNull())
    rollups = product_rollups(src["variants"], src["stock_items"], src["prices"])
    valued = (products.select(F.col("id").alias("product_id"), "vendor_id")
              .join(rollups, "product_id", "inner")
              .where(F.col("currency").isNotNull() & (F.col("stock_quantity") > 0)))
    # Exact money: decimal(27,9) x decimal(10,0) still fits decimal(38,9).
    value = F.col("price").cast("decimal(27,9)") * F.col("stock_quantity").cast("decimal(10,0)")
    return (valued.groupBy("vendor_id", trim_upper("currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("stock_quantity").cast("long").alias("units"),
                 F.sum(value).cast("decimal(38,9)").alias("stock_value")))


def top_stocked_products_per_store(spark: SparkSession, source_dir: str, k: int = 5
                                   ) -> DataFrame:
    """For each store, the ``k`` live products with the most stock (ties by product id)."""
    src = open_sources(spark, source_dir)
    products = live_current_products(src["products"], ["store_id"]).where(
        F.col("store_id").isNotNull())
    stock = product_rollups(src["variants"], src["stock_items"], src["prices"]).select(
        "product_id", "stock_quantity")
    ranked = (products.select("store_id", F.col("id").alias("product_id"))
              .join(stock, "product_id", "left")
              .withColumn("stock_quantity", F.coalesce("stock_quantity", F.lit(0)).cast("long")))
    top = top_per_group(ranked, ["store_id"],
                        [F.desc("stock_quantity"), F.asc("product_id")], k)
    return top.select("store_id", F.col("rank").cast("int").alias("rank"), "product_id",
                      "stock_quantity")


def duplicate_sku_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs (ignoring case and surrounding spaces) held by more than one live variant."""
    variants = open_sources(spark, source_dir)["variants"]
    best = best_version(variants.select(
        "id", "product_id", "sku", "updated_at", "deleted_at", "_airbyte_extracted_at"
    )).where(is_live() & F.col("sku").isNotNull())
    grouped = best.groupBy(trim_upper("sku").alias("sku_key")).agg(
        F.array_sort(F.collect_set("id")).alias("variant_ids"),
        F.countDistinct("product_id").alias("product_count"))
    return grouped.where(F.size("variant_ids") > 1)


def duplicate_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live products of one store whose names match after Unicode, case and space folding."""
    products = open_sources(spark, source_dir)["products"]
    live = live_current_products(products, ["store_id", "name"]).where(
        F.col("store_id").isNotNull() & F.col("name").isNotNull())
    keyed = live.select("store_id", "id", name_key(F.col("name")).alias("name_key"))
    grouped = keyed.groupBy("store_id", "name_key").agg(
        F.countDistinct("id").alias("products"),
        F.array_sort(F.collect_set("id")).alias("product_ids"))
    return grouped.where(F.col("products") > 1)


def merchant_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant: live products and variants, stock locations, storefronts, current orders.

    Each count is reduced to one row per vendor id before the left joins to
    the merchant table, so no join fans out.
    """
    src = open_sources(spark, source_dir)
    products = live_current_products(src["products"], ["vendor_id"]).select(
        F.col("id").alias("product_id"), "vendor_id")
    live_products = products.groupBy("vendor_id").agg(
        F.countDistinct("product_id").alias("live_products"))
    variants = (best_version(src["variants"].select(
        "id", "product_id", "updated_at", "deleted_at", "_airbyte_extracted_at")).where(is_live())
                .select(F.col("id").alias("variant_id"), "product_id"))
    live_variants = (variants.join(products, "product_id", "inner")
                     .groupBy("vendor_id").agg(F.countDistinct("variant_id")
                                               .alias("live_variants")))
    locations = src["stock_locations"].groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("stock_locations"))
    sites = src["websites"].groupBy("vendor_id").agg(F.count(F.lit(1)).alias("websites"))
    orders = current_rows(src["shop_orders"].select(
        "id", "vendor_id", "_airbyte_extracted_at")).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("current_orders"))
    out = src["merchants"].select(F.col("id").alias("merchant_id"), "name")
    for part in (live_products, live_variants, locations, sites, orders):
        out = out.join(part.withColumnRenamed("vendor_id", "merchant_id"), "merchant_id", "left")
    counts = ["live_products", "live_variants", "stock_locations", "websites", "current_orders"]
    return out.select("merchant_id", "name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def stock_location_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stock location: live stock rows, variants, units and negative-stock rows."""
    src = open_sources(spark, source_dir)
    live = src["stock_items"].where(is_live())
    agg = live.groupBy("stock_location_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("variant_id").alias("variants"),
        F.coalesce(F.sum("count_on_hand"), F.lit(0)).cast("long").alias("units_on_hand"),
        F.count_if(F.col("count_on_hand") < 0).alias("negative_items"))
    names = src["stock_locations"].select(F.col("id").alias("stock_location_id"),
                                          F.col("name").alias("location_name"))
    return agg.join(names, "stock_location_id", "left").select(
        "stock_location_id", "location_name", "items", "variants", "units_on_hand",
        "negative_items")


def category_stock_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per top-level category: active listings, their distinct products and those products' stock."""
    src = open_sources(spark, source_dir)
    active = current_listings(src["listings"]).where(both_true("approved", "published"))
    primary = primary_taxon(src["listings_taxons"], src["taxons"])
    taxons = dim_taxons_frame(src["taxons"])
    tops = taxons.select(F.col("taxon_id").alias("taxon_nk"), "cat_level_1_id")
    base = (active.join(primary, "listing_id", "inner").join(tops, "taxon_nk", "inner")
            .select("cat_level_1_id", "listing_id", "product_id"))
    counts = base.groupBy("cat_level_1_id").agg(
        F.count(F.lit(1)).alias("active_listings"),
        F.countDistinct("product_id").alias("products"))
    stock = product_rollups(src["variants"], src["stock_items"], src["prices"]).select(
        "product_id", "stock_quantity")
    units = (base.where(F.col("product_id").isNotNull())
             .select("cat_level_1_id", "product_id").distinct()
             .join(stock, "product_id", "left")
             .groupBy("cat_level_1_id").agg(
                 F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("long").alias("units")))
    names = taxons.select(F.col("taxon_id").alias("cat_level_1_id"),
                          F.col("cat_level_1").alias("top_category"))
    return (counts.join(units, "cat_level_1_id", "left").join(names, "cat_level_1_id", "left")
            .select("cat_level_1_id", "top_category", "active_listings", "products",
                    F.coalesce("units", F.lit(0)).cast("long").alias("units")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT_PRODUCTS_SQL = """
SELECT * FROM products
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
"""

_ROLLUPS_SQL = """
WITH lv AS (
  SELECT id AS vid, product_id FROM variants
  WHERE deleted_at IS NULL AND product_id IS NOT NULL
), st AS (
  SELECT variant_id, sum(count_on_hand) AS units FROM stock_items
  WHERE deleted_at IS NULL GROUP BY variant_id
), pr AS (
  SELECT variant_id, min(id) AS first_id FROM prices GROUP BY variant_id
), roll AS (
  SELECT lv.product_id, sum(st.units) AS units, min(pr.first_id) AS first_price_id
  FROM lv LEFT JOIN st ON st.variant_id = lv.vid LEFT JOIN pr ON pr.variant_id = lv.vid
  GROUP BY lv.product_id
)
SELECT r.product_id, CAST(coalesce(r.units, 0) AS BIGINT) AS stock_quantity,
       CAST(coalesce(p.amount, 0) AS DECIMAL(38,9)) AS price, p.currency
FROM roll r LEFT JOIN prices p ON p.id = r.first_price_id
"""

MERCHANT_INVENTORY_VALUE_SQL = f"""
SELECT p.vendor_id, upper(trim(r.currency)) AS currency, count(*) AS products,
       CAST(sum(r.stock_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(r.price AS DECIMAL(27,9)) * CAST(r.stock_quantity AS DECIMAL(10,0)))
            AS DECIMAL(38,9)) AS stock_value
FROM ({_CURRENT_PRODUCTS_SQL}) p JOIN ({_ROLLUPS_SQL}) r ON r.product_id = p.id
WHERE p.deleted_at IS NULL AND p.vendor_id IS NOT NULL AND r.currency IS NOT NULL
  AND r.stock_quantity > 0
GROUP BY ALL
"""

TOP_STOCKED_PRODUCTS_PER_STORE_SQL = f"""
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, stock_quantity FROM (
  SELECT p.store_id, p.id AS product_id, coalesce(r.stock_quantity, 0) AS stock_quantity,
         row_number() OVER (PARTITION BY p.store_id
                            ORDER BY coalesce(r.stock_quantity, 0) DESC, p.id) AS rank
  FROM ({_CURRENT_PRODUCTS_SQL}) p LEFT JOIN ({_ROLLUPS_SQL}) r ON r.product_id = p.id
  WHERE p.deleted_at IS NULL AND p.store_id IS NOT NULL
) WHERE rank <= 5
"""

DUPLICATE_SKU_REPORT_SQL = """
WITH best AS (
  SELECT * FROM variants
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY (deleted_at IS NULL) DESC,
          updated_at DESC NULLS LAST, _airbyte_extracted_at DESC) = 1
)
SELECT upper(trim(sku)) AS sku_key, list_sort(list(DISTINCT id)) AS variant_ids,
       count(DISTINCT product_id) AS product_count
FROM best WHERE deleted_at IS NULL AND sku IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) > 1
"""

STOCK_LOCATION_SUMMARY_SQL = """
SELECT s.stock_location_id, any_value(l.name) AS location_name, count(*) AS items,
       count(DISTINCT s.variant_id) AS variants,
       CAST(coalesce(sum(s.count_on_hand), 0) AS BIGINT) AS units_on_hand,
       count(*) FILTER (WHERE s.count_on_hand < 0) AS negative_items
FROM stock_items s LEFT JOIN stock_locations l ON l.id = s.stock_location_id
WHERE s.deleted_at IS NULL GROUP BY s.stock_location_id
"""

MERCHANT_CATALOG_SUMMARY_SQL = f"""
WITH lp AS (SELECT id, vendor_id FROM ({_CURRENT_PRODUCTS_SQL}) WHERE deleted_at IS NULL),
bv AS (
  SELECT * FROM variants
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY (deleted_at IS NULL) DESC,
          updated_at DESC NULLS LAST, _airbyte_extracted_at DESC) = 1
),
co AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC) = 1
)
SELECT m.id AS merchant_id, m.name,
  (SELECT count(DISTINCT id) FROM lp WHERE lp.vendor_id = m.id) AS live_products,
  (SELECT count(DISTINCT bv.id) FROM bv JOIN lp ON lp.id = bv.product_id
   WHERE bv.deleted_at IS NULL AND lp.vendor_id = m.id) AS live_variants,
  (SELECT count(*) FROM stock_locations s WHERE s.vendor_id = m.id) AS stock_locations,
  (SELECT count(*) FROM websites w WHERE w.vendor_id = m.id) AS websites,
  (SELECT count(*) FROM co WHERE co.vendor_id = m.id) AS current_orders
FROM merchants m
"""

CATEGORY_STOCK_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL}),
pt AS ({LISTING_PRIMARY_TAXON_SQL}),
dt AS ({DIM_TAXONS_SQL}),
base AS (
  SELECT d.cat_level_1_id, c.listing_id, c.product_id
  FROM cur c JOIN pt ON pt.listing_id = c.listing_id
  JOIN dt d ON d.taxon_id = pt.taxon_nk
  WHERE coalesce(c.approved AND c.published, false)
), roll AS ({_ROLLUPS_SQL}),
units AS (
  SELECT b.cat_level_1_id, CAST(coalesce(sum(r.stock_quantity), 0) AS BIGINT) AS units
  FROM (SELECT DISTINCT cat_level_1_id, product_id FROM base WHERE product_id IS NOT NULL) b
  LEFT JOIN roll r ON r.product_id = b.product_id GROUP BY 1
)
SELECT b.cat_level_1_id, any_value(t.cat_level_1) AS top_category,
       count(*) AS active_listings, count(DISTINCT b.product_id) AS products,
       coalesce(any_value(u.units), 0) AS units
FROM base b LEFT JOIN dt t ON t.taxon_id = b.cat_level_1_id
LEFT JOIN units u ON u.cat_level_1_id = b.cat_level_1_id
GROUP BY b.cat_level_1_id
"""
