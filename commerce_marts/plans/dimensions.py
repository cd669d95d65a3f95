"""Dimensions of the warehouse (Type 1: rebuilt in full and replaced on each run).

Each ``*_frame`` function is the pure DataFrame transformation; the job of the
same name reads the raw tables, replaces the stored dimension and returns it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import audit_columns, concat_label, fill_defaults
from ..functions.dates import date_key, date_names, date_parts, date_spine
from ..functions.keys import fingerprint_key, surrogate_key
from ..operators.changes import EVENT_ACTIONS, EVENT_TYPES
from ..operators.hierarchy import flatten_hierarchy, leaf_flags
from ..operators.versions import best_version
from ..sources.readers import read_source
from ..sources.schemas import OPTION_TYPES, OPTION_VALUES
from .common import extraction_as_of, open_sources, output_dir, replace_and_read

# Calendar bounds of the date dimension (end excluded).
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

# Business defaults for missing storefront settings.
WEBSITE_DEFAULTS = {
    "bonus": Decimal("0.02"), "cancel_hour": 48, "sms_fee": 55, "is_active": True,
    "is_group": False, "wallet": False, "coupon": False, "gift_card": False,
    "ticket": False, "candy": False, "leasing": False,
}

# Defaults for missing merchant flags and counters.
VENDOR_DEFAULTS = {"is_individual": False, "impressions_count": 0, "pos": False}

# Missing variant sizes count as zero.
VARIANT_SIZE_DEFAULTS = {c: Decimal("0") for c in ("weight", "height", "width", "depth")}


# ---------------------------------------------------------------- frames

def dim_product_frame(products: DataFrame) -> DataFrame:
    """Every product row (versions, repeats and deleted rows included) with its key."""
    return products.select(
        surrogate_key("id").alias("product_sk"), F.col("id").alias("product_nk"),
        F.col("id").alias("product_id"), "name", "slug", "tax_category_id",
        "shipping_category_id", "description", "unit")


def dim_variants_frame(variants: DataFrame) -> DataFrame:
    """Best version of each variant id; missing sizes become 0."""
    best = best_version(variants.select(
        "id", "sku", "weight", "height", "width", "depth", "barcode", "updated_at",
        "deleted_at", "_airbyte_extracted_at"))
    best = fill_defaults(best, VARIANT_SIZE_DEFAULTS)
    return best.select(
        surrogate_key("id").alias("variant_sk"), F.col("id").alias("variant_nk"), "id", "sku",
        "weight", "height", "width", "depth", "barcode")


def dim_taxons_frame(taxons: DataFrame, levels: int = 8) -> DataFrame:
    """Categories with up to eight root-first ancestor levels, depth and flags.

    ``cat_level_1`` is the first non-NULL name walking down from the top of
    the (possibly truncated) chain; deeper levels take their node's own name.
    """
    nodes = taxons.select("id", "parent_id", "name")
    chains = flatten_hierarchy(nodes, levels=levels)
    top_down = F.reverse(F.col("_chain"))
    cols = [F.size("_chain").cast("long").alias("hierarchy_level")]
    named = F.filter(top_down, lambda x: x["name"].isNotNull())
    cols.append(F.get(named, 0)["name"].alias("cat_level_1"))
    for j in range(2, levels + 1):
        cols.append(F.get(top_down, j - 1)["name"].alias(f"cat_level_{j}"))
    for j in range(1, levels + 1):
        cols.append(F.get(top_down, j - 1)["id"].alias(f"cat_level_{j}_id"))
    flat = chains.select("id", *cols)
    leaves = leaf_flags(taxons)
    return (taxons.join(flat, "id", "left").join(leaves, "id", "left")
            .select(surrogate_key("id").alias("taxon_sk"), F.col("id").alias("taxon_nk"),
                    F.col("id").alias("taxon_id"), F.col("name").alias("taxon_name"),
                    F.col("permalink").alias("taxon_permalink"), "parent_id", "position",
                    "hierarchy_level",
                    *[f"cat_level_{j}" for j in range(1, levels + 1)],
                    *[f"cat_level_{j}_id" for j in range(1, levels + 1)],
                    (F.col("parent_id").isNull() | (F.col("parent_id") == 0)).alias("is_root"),
                    F.coalesce(F.col("is_leaf"), F.lit(True)).alias("is_leaf")))


def dim_stores_frame(orders: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stores known only by id, inferred from orders and products with activity span.

    Both sides are reduced per store before the union (partial aggregation), so
    a store owning a large share of rows never reaches one task unreduced.
    """
    def span(df: DataFrame) -> DataFrame:
        return (df.where(F.col("store_id").isNotNull()).groupBy("store_id")
                .agg(F.min("created_at").alias("first"), F.max("updated_at").alias("last")))

    both = span(orders).unionByName(span(products)).groupBy("store_id").agg(
        F.min("first").alias("first_activity_date"), F.max("last").alias("last_activity_date"))
    out = both.select(
        surrogate_key("store_id").alias("store_sk"), F.col("store_id").alias("store_nk"),
        F.concat(F.lit("Store "), F.col("store_id").cast("string")).alias("store_name"),
        F.lit("Active").alias("store_status"), F.lit("Unknown").alias("store_region"),
        "first_activity_date", "last_activity_date")
    return audit_columns(out, as_of)


def dim_vendor_frame(products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Vendors inferred from the vendor ids on products, with product activity span."""
    span = (products.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(F.min("created_at").alias("first_product_created_at"),
                 F.max("updated_at").alias("last_product_updated_at")))
    out = span.select(
        surrogate_key("vendor_id").alias("vendor_sk"), F.col("vendor_id").alias("vendor_nk"),
        F.col("vendor_id").cast("string").alias("vendor_name"),
        F.lit("Active").alias("vendor_status"),
        "first_product_created_at", "last_product_updated_at")
    return audit_columns(out, as_of)


def dim_vendors_frame(merchants: DataFrame) -> DataFrame:
    """The merchant master with a hashed key and three defaults."""
    rest = [c for c in merchants.columns if c != "id"]
    out = merchants.select(surrogate_key("id").alias("vendor_sk"),
                           F.col("id").alias("vendor_nk"), F.col("id").alias("vendor_id"),
                           *[F.col(c) for c in rest])
    return fill_defaults(out, VENDOR_DEFAULTS)


WEBSITE_COLUMNS = [
    "id", "name", "domain", "vendor_id", "created_at", "updated_at", "parent_id", "sms_from",
    "email_from", "index", "version", "bonus", "cancel_hour", "category_header", "is_active",
    "is_group", "wallet", "coupon", "gift_card", "ticket", "phone1", "phone2", "email",
    "address", "copyright_text", "white_content_type", "search_suggestion", "candy", "leasing",
    "alternate_domain", "lease_account", "lease_name", "currency", "payment_guide_text",
    "ebarimt", "payment_account_data", "commission", "min_cart_amount", "auto_ebarimt",
    "listing_bonus", "show_user", "auto_accept_merchants", "auto_accept_business_clients",
    "delivery_until", "vat_register", "vat_secret", "vat_group", "use_custom_prototypes",
    "use_wallet", "shipment_hours", "vat_district", "use_alternate_password",
    "order_cancellation_fee", "order_cancellation_base", "use_delivery_code", "sms_fee",
    "preferences", "sms_delay"]


def dim_websites_frame(websites: DataFrame) -> DataFrame:
    """Storefront settings with a hashed key and business defaults."""
    renamed = websites.withColumnRenamed("group", "is_group")
    out = renamed.select(surrogate_key("id").alias("website_sk"),
                         F.col("id").alias("website_nk"),
                         *[F.col(f"`{c}`") for c in WEBSITE_COLUMNS])
    return fill_defaults(out, WEBSITE_DEFAULTS)


STOCK_LOCATION_COLUMNS = [
    "name", "code", "admin_name", "vendor_id", "created_at", "updated_at", "address1",
    "address2", "city", "state_id", "state_name", "country_id", "zipcode", "phone", "active",
    "time_sheets", "backorderable_default", "propagate_all_variants", "store_location_id",
    "position"]


def dim_stock_locations_frame(stock_locations: DataFrame) -> DataFrame:
    return stock_locations.select(
        surrogate_key("id").alias("stock_location_sk"), F.col("id").alias("stock_location_nk"),
        F.col("id").alias("stock_location_id"), *STOCK_LOCATION_COLUMNS)


def dim_dates_frame(spark: SparkSession, as_of: dt.datetime, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> DataFrame:
    """Calendar with Sunday-based weeks; the key hashes the day's midnight timestamp text."""
    days = date_spine(spark, start, end, "date_actual")
    d = F.col("date_actual")
    midnight = F.date_format(d.cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    parts, names = date_parts(d), date_names(d)
    out = days.select(
        surrogate_key(midnight).alias("date_sk"), date_key(d).alias("date_nk"), d,
        *[v.alias(k) for k, v in parts.items()], *[v.alias(k) for k, v in names.items()],
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofweek(d).between(2, 6).alias("is_weekday"))
    return audit_columns(out, as_of)


def dim_listing_events_frame(spark: SparkSession) -> DataFrame:
    """Every event type paired with every action (36 rows), keyed by ``type:action``."""
    pairs = spark.createDataFrame([(t, a) for t in EVENT_TYPES for a in EVENT_ACTIONS],
                                  "event_type string, action string")
    label = concat_label(F.col("event_type"), F.lit(":"), F.col("action"))
    return pairs.select(
        fingerprint_key(label).alias("id"), fingerprint_key(label).alias("event_id"),
        "event_type", "action", F.lit(None).cast("string").alias("comment"))


def dim_options_frame(option_values: DataFrame, option_types: DataFrame) -> DataFrame:
    """Option values joined to their option types, with ``type: value`` labels."""
    v = option_values.alias("v")
    t = option_types.alias("t")
    joined = v.join(t, F.col("v.option_type_id") == F.col("t.id"), "inner")
    return joined.select(
        surrogate_key(F.col("v.id"), F.col("t.id")).alias("option_sk"),
        F.col("v.id").alias("option_value_nk"), F.col("v.id").alias("option_value_id"),
        F.col("v.code").alias("option_value_code"), F.col("v.name").alias("option_value_name"),
        F.col("v.presentation").alias("option_value_presentation"),
        F.col("v.position").alias("option_value_position"),
        F.col("t.id").alias("option_type_nk"), F.col("t.id").alias("option_type_id"),
        F.col("t.name").alias("option_type_name"),
        F.col("t.presentation").alias("option_type_presentation"),
        F.col("t.position").alias("option_type_position"), F.col("t.website_id"),
        concat_label(F.col("t.name"), F.lit(": "), F.col("v.name")).alias("option_full_name"),
        concat_label(F.col("t.presentation"), F.lit(": "), F.col("v.presentation")
                     ).alias("option_full_presentation"),
        F.col("v.created_at").alias("option_value_created_at"),
        F.col("v.updated_at").alias("option_value_updated_at"),
        F.col("t.created_at").alias("option_type_created_at"),
        F.col("t.updated_at").alias("option_type_updated_at"))


# ---------------------------------------------------------------- jobs

def dim_product(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the product dimension and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_product_frame(src["products"]),
                            output_dir(spark, "dim_product", out_dir))


def dim_variants(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the variant dimension (best version of each id) and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_variants_frame(src["variants"]),
                            output_dir(spark, "dim_variants", out_dir))


def dim_taxons(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the category dimension (eight flattened levels, depth, flags) and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_taxons_frame(src["taxons"]),
                            output_dir(spark, "dim_taxons", out_dir))


def dim_stores(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Replace the store dimension (clustered by store) and return it."""
    src = open_sources(spark, source_dir)
    orders, products = src["shop_orders"], src["products"]
    as_of = as_of or extraction_as_of(orders, products)
    return replace_and_read(spark, dim_stores_frame(orders, products, as_of),
                            output_dir(spark, "dim_stores", out_dir), ["store_nk"])


def dim_vendor(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Replace the vendor dimension inferred from products (clustered by vendor) and return it."""
    src = open_sources(spark, source_dir)
    products = src["products"]
    as_of = as_of or extraction_as_of(products)
    return replace_and_read(spark, dim_vendor_frame(products, as_of),
                            output_dir(spark, "dim_vendor", out_dir), ["vendor_nk"])


def dim_vendors(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the vendor master dimension (merchants with defaults) and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_vendors_frame(src["merchants"]),
                            output_dir(spark, "dim_vendors", out_dir))


def dim_websites(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the storefront dimension (settings with business defaults) and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_websites_frame(src["websites"]),
                            output_dir(spark, "dim_websites", out_dir))


def dim_stock_locations(spark: SparkSession, source_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Replace the stock location dimension and return it."""
    src = open_sources(spark, source_dir)
    return replace_and_read(spark, dim_stock_locations_frame(src["stock_locations"]),
                            output_dir(spark, "dim_stock_locations", out_dir))


def dim_options(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the option dimension (option values with their types) and return it."""
    values = read_source(spark, source_dir, "option_values", OPTION_VALUES)
    types = read_source(spark, source_dir, "option_types", OPTION_TYPES)
    return replace_and_read(spark, dim_options_frame(values, types),
                            output_dir(spark, "dim_options", out_dir))


def dim_dates(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Replace the calendar; ``as_of`` defaults to the newest listing extraction."""
    src = open_sources(spark, source_dir)
    as_of = as_of or extraction_as_of(src["listings"])
    return replace_and_read(spark, dim_dates_frame(spark, as_of),
                            output_dir(spark, "dim_dates", out_dir), ["date_nk"])


def dim_listing_events(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Replace the 36-row listing event vocabulary and return it."""
    return replace_and_read(spark, dim_listing_events_frame(spark),
                            output_dir(spark, "dim_listing_events", out_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_PRODUCT_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS product_sk, id AS product_nk, id AS product_id, name, slug,
       tax_category_id, shipping_category_id, description, unit
FROM products
"""

DIM_VARIANTS_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS variant_sk, id AS variant_nk, id, sku,
       coalesce(weight, 0)::DECIMAL(38,9) AS weight, coalesce(height, 0)::DECIMAL(38,9) AS height,
       coalesce(width, 0)::DECIMAL(38,9) AS width, coalesce(depth, 0)::DECIMAL(38,9) AS depth,
       barcode
FROM variants
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (deleted_at IS NULL) DESC,
        updated_at DESC NULLS LAST, _airbyte_extracted_at DESC) = 1
"""

DIM_STORES_SQL = """
WITH acts AS (
  SELECT store_id, created_at, updated_at FROM shop_orders WHERE store_id IS NOT NULL
  UNION ALL
  SELECT store_id, created_at, updated_at FROM products WHERE store_id IS NOT NULL
), stamp AS (
  SELECT max(m) AS as_of FROM (SELECT max(_airbyte_extracted_at) m FROM shop_orders
                               UNION ALL SELECT max(_airbyte_extracted_at) FROM products)
)
SELECT md5(CAST(store_id AS VARCHAR)) AS store_sk, store_id AS store_nk,
       'Store ' || CAST(store_id AS VARCHAR) AS store_name, 'Active' AS store_status,
       'Unknown' AS store_region, min(created_at) AS first_activity_date,
       max(updated_at) AS last_activity_date,
       (SELECT as_of FROM stamp) AS dw_created_at, (SELECT as_of FROM stamp) AS dw_updated_at
FROM acts GROUP BY store_id
"""

DIM_VENDOR_SQL = """
SELECT md5(CAST(vendor_id AS VARCHAR)) AS vendor_sk, vendor_id AS vendor_nk,
       CAST(vendor_id AS VARCHAR) AS vendor_name, 'Active' AS vendor_status,
       min(created_at) AS first_product_created_at, max(updated_at) AS last_product_updated_at,
       (SELECT max(_airbyte_extracted_at) FROM products) AS dw_created_at,
       (SELECT max(_airbyte_extracted_at) FROM products) AS dw_updated_at
FROM products WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""

DIM_VENDORS_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS vendor_sk, id AS vendor_nk, id AS vendor_id, name, address,
       phone, email, created_at, updated_at, register, vat, ebarimt_type, data, name_en, website,
       parent_id, manager, note1, note2, note3, note4, note5, note6, note7, note8, category,
       is_verified, is_city_tax_payer, coalesce(is_individual, false) AS is_individual,
       employee_count, description, country_id, state_id, district_id, quarter_id, zip_id,
       coalesce(impressions_count, 0) AS impressions_count, coalesce(pos, false) AS pos,
       currency, personal_number, tax_number
FROM merchants
"""

DIM_WEBSITES_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS website_sk, id AS website_nk, id, name, domain, vendor_id,
       created_at, updated_at, parent_id, sms_from, email_from, "index", version,
       coalesce(bonus, 0.02)::DECIMAL(38,9) AS bonus, coalesce(cancel_hour, 48) AS cancel_hour,
       category_header, coalesce(is_active, true) AS is_active,
       coalesce("group", false) AS is_group, coalesce(wallet, false) AS wallet,
       coalesce(coupon, false) AS coupon, coalesce(gift_card, false) AS gift_card,
       coalesce(ticket, false) AS ticket, phone1, phone2, email, address, copyright_text,
       white_content_type, search_suggestion, coalesce(candy, false) AS candy,
       coalesce(leasing, false) AS leasing, alternate_domain, lease_account, lease_name,
       currency, payment_guide_text, ebarimt, payment_account_data, commission,
       min_cart_amount, auto_ebarimt, listing_bonus, show_user, auto_accept_merchants,
       auto_accept_business_clients, delivery_until, vat_register, vat_secret, vat_group,
       use_custom_prototypes, use_wallet, shipment_hours, vat_district,
       use_alternate_password, order_cancellation_fee, order_cancellation_base,
       use_delivery_code, coalesce(sms_fee, 55) AS sms_fee, preferences, sms_delay
FROM websites
"""

DIM_STOCK_LOCATIONS_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS stock_location_sk, id AS stock_location_nk,
       id AS stock_location_id, name, code, admin_name, vendor_id, created_at, updated_at,
       address1, address2, city, state_id, state_name, country_id, zipcode, phone, active,
       time_sheets, backorderable_default, propagate_all_variants, store_location_id, position
FROM stock_locations
"""

DIM_OPTIONS_SQL = """
SELECT md5(CAST(v.id AS VARCHAR) || '-' || CAST(t.id AS VARCHAR)) AS option_sk,
       v.id AS option_value_nk, v.id AS option_value_id, v.code AS option_value_code,
       v.name AS option_value_name, v.presentation AS option_value_presentation,
       v.position AS option_value_position, t.id AS option_type_nk, t.id AS option_type_id,
       t.name AS option_type_name, t.presentation AS option_type_presentation,
       t.position AS option_type_position, t.website_id, t.name || ': ' || v.name AS option_full_name,
       t.presentation || ': ' || v.presentation AS option_full_presentation,
       v.created_at AS option_value_created_at, v.updated_at AS option_value_updated_at,
       t.created_at AS option_type_created_at, t.updated_at AS option_type_updated_at
FROM option_values v JOIN option_types t ON t.id = v.option_type_id
"""

DIM_TAXONS_SQL = """
WITH RECURSIVE walk(id, k, node_id, node_name, next_parent) AS (
  SELECT id, 0, id, name, parent_id FROM taxons
  UNION ALL
  SELECT w.id, w.k + 1, p.id, p.name, p.parent_id
  FROM walk w JOIN taxons p ON p.id = w.next_parent
  WHERE w.k < 7 AND w.next_parent IS NOT NULL AND w.next_parent <> 0
), depth AS (
  SELECT id, max(k) AS m FROM walk GROUP BY id
), lv AS (
  SELECT w.id, d.m, d.m + 1 - w.k AS j, w.node_id, w.node_name
  FROM walk w JOIN depth d USING (id)
), flat AS (
  SELECT id, m + 1 AS hierarchy_level,
    max(node_name) FILTER (WHERE j = 2) AS l2, max(node_name) FILTER (WHERE j = 3) AS l3,
    max(node_name) FILTER (WHERE j = 4) AS l4, max(node_name) FILTER (WHERE j = 5) AS l5,
    max(node_name) FILTER (WHERE j = 6) AS l6, max(node_name) FILTER (WHERE j = 7) AS l7,
    max(node_name) FILTER (WHERE j = 8) AS l8,
    arg_min(node_name, j) FILTER (WHERE node_name IS NOT NULL) AS l1,
    max(node_id) FILTER (WHERE j = 1) AS i1, max(node_id) FILTER (WHERE j = 2) AS i2,
    max(node_id) FILTER (WHERE j = 3) AS i3, max(node_id) FILTER (WHERE j = 4) AS i4,
    max(node_id) FILTER (WHERE j = 5) AS i5, max(node_id) FILTER (WHERE j = 6) AS i6,
    max(node_id) FILTER (WHERE j = 7) AS i7, max(node_id) FILTER (WHERE j = 8) AS i8
  FROM lv GROUP BY id, m
)
SELECT md5(CAST(t.id AS VARCHAR)) AS taxon_sk, t.id AS taxon_nk, t.id AS taxon_id,
       t.name AS taxon_name, t.permalink AS taxon_permalink, t.parent_id, t.position,
       CAST(f.hierarchy_level AS BIGINT) AS hierarchy_level,
       f.l1 AS cat_level_1, f.l2 AS cat_level_2, f.l3 AS cat_level_3, f.l4 AS cat_level_4,
       f.l5 AS cat_level_5, f.l6 AS cat_level_6, f.l7 AS cat_level_7, f.l8 AS cat_level_8,
       f.i1 AS cat_level_1_id, f.i2 AS cat_level_2_id, f.i3 AS cat_level_3_id,
       f.i4 AS cat_level_4_id, f.i5 AS cat_level_5_id, f.i6 AS cat_level_6_id,
       f.i7 AS cat_level_7_id, f.i8 AS cat_level_8_id,
       (t.parent_id IS NULL OR t.parent_id = 0) AS is_root,
       NOT EXISTS (SELECT 1 FROM taxons c WHERE c.parent_id = t.id) AS is_leaf
FROM taxons t JOIN flat f USING (id)
"""

DIM_LISTING_EVENTS_SQL = """
WITH t(event_type) AS (VALUES ('listing'), ('order'), ('price'), ('price-sales'), ('stock'),
                              ('erp_stock')),
a(action) AS (VALUES ('create'), ('update-inc'), ('update-dec'), ('delete'), ('published'),
                     ('unpublished')),
p AS (SELECT event_type, action FROM t, a)
SELECT CAST(('0x' || substr(md5(event_type || ':' || action), 1, 15)) AS BIGINT) AS id,
       CAST(('0x' || substr(md5(event_type || ':' || action), 1, 15)) AS BIGINT) AS event_id,
       event_type, action, CAST(NULL AS VARCHAR) AS comment
FROM p
"""

DIM_DATES_SQL = """
WITH d AS (
  SELECT CAST(g AS DATE) AS date_actual
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY) t(g)
), stamp AS (SELECT max(_airbyte_extracted_at) AS t FROM listings)
SELECT md5(strftime(date_actual, '%Y-%m-%d') || ' 00:00:00') AS date_sk,
       CAST(strftime(date_actual, '%Y%m%d') AS BIGINT) AS date_nk, date_actual,
       CAST(year(date_actual) AS BIGINT) AS year_actual,
       CAST(quarter(date_actual) AS BIGINT) AS quarter_actual,
       CAST(month(date_actual) AS BIGINT) AS month_actual,
       CAST(strftime(date_actual, '%U') AS BIGINT) AS week_actual,
       CAST(dayofweek(date_actual) + 1 AS BIGINT) AS day_of_week,
       CAST(dayofyear(date_actual) AS BIGINT) AS day_of_year,
       strftime(date_actual, '%B') AS month_name, strftime(date_actual, '%A') AS day_name,
       CAST(year(date_actual) AS VARCHAR) || '-Q' || CAST(quarter(date_actual) AS VARCHAR)
         AS quarter_name,
       dayofweek(date_actual) IN (0, 6) AS is_weekend,
       dayofweek(date_actual) BETWEEN 1 AND 5 AS is_weekday,
       (SELECT t FROM stamp) AS dw_created_at, (SELECT t FROM stamp) AS dw_updated_at
FROM d
"""
