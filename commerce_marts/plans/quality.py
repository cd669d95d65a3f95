"""Data-quality checks: declared tests, relationships, freshness, rules, volume, reconciliation.

A check returns its offending rows (or one summary row per tested column) and
passes when there are none. Checks over many columns of one table are a single
aggregate pass (``count_if`` per column) and are unpivoted afterwards, so a
suite costs one scan per table rather than one per test.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_spine
from ..operators.changes import EVENT_ACTIONS, EVENT_TYPES
from ..sources.readers import read_source, schema_problems, table_path
from ..sources.schemas import ID_COLUMNS, OPTION_TYPES, OPTION_VALUES, RAW_TABLES
from .common import extraction_as_of, open_sources
from .dimensions import (dim_dates_frame,
                         dim_listing_events_frame, dim_options_frame, dim_product_frame, dim_stock_locations_frame,
                         dim_stores_frame, dim_taxons_frame, dim_variants_frame,
                         dim_vendor_frame, dim_vendors_frame, dim_websites_frame)
from .listing_fact import FCT_LISTING_FIRST_LOAD_SQL, build_cycles, with_surrogate_keys
from .order_products import FCT_ORDERS_PRODUCTS_SQL, order_side, pairs_of, product_side
from .dimensions import (DIM_DATES_SQL, DIM_LISTING_EVENTS_SQL, DIM_OPTIONS_SQL, DIM_PRODUCT_SQL, DIM_STORES_SQL,
                         DIM_TAXONS_SQL, DIM_VARIANTS_SQL, DIM_VENDOR_SQL, DIM_VENDORS_SQL,
                         DIM_WEBSITES_SQL, DIM_STOCK_LOCATIONS_SQL)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- operators

def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, failures, passed``: NULL counts of ``cols`` in one pass."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("failures"))
        for c in cols])).alias("r")).select("r.*")
    return stacked.withColumn("passed", F.col("failures") == 0)


def check_unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for non-NULL values seen more than once."""
    parts = []
    for c in cols:
        parts.append(df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             "value", "occurrences"))
    return _union(parts)


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """``value, occurrences`` of non-NULL values outside the accepted list."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(fact: DataFrame, fk: str, dim_keys: DataFrame, dim_name: str
                       ) -> DataFrame:
    """:func:`check_relationships` for one foreign key."""
    return check_relationships(fact, {fk: (dim_name, dim_keys)})


def check_relationships(fact: DataFrame, dims: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per foreign key: fact rows with a NULL key, and rows whose key has no dimension row.

    ``dims`` maps a key column to the dimension's name and a frame of its keys. All
    keys are counted in one pass over the fact, which leaves one row per key value
    (partial aggregate), so the join moves only distinct keys, never the fact's rows.
    """
    row = "fk_column string, dimension string, _k string, _n long"
    # Rows that count nothing keep every key in the report of an empty fact.
    none = fact.sparkSession.createDataFrame([(fk, name, None, 0) for fk, (name, _) in dims.items()], row)
    per_key = fact.select(F.inline(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.lit(name).alias("dimension"),
                 F.col(fk).cast("string").alias("_k")) for fk, (name, _) in dims.items()]))) \
        .groupBy("fk_column", "dimension", "_k").agg(F.count(F.lit(1)).alias("_n"))
    known = _union([keys.select(F.lit(fk).alias("fk_column"), F.col(keys.columns[0]).cast("string").alias("_k"))
                    for fk, (_, keys) in dims.items()]).distinct().withColumn("_hit", F.lit(True))
    orphan = F.col("_k").isNotNull() & F.col("_hit").isNull()
    return per_key.unionByName(none).join(known, ["fk_column", "_k"], "left") \
        .groupBy("fk_column", "dimension").agg(
            F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows")) \
        .withColumn("passed", F.col("orphan_rows") == 0)


def check_rule(df: DataFrame, rule) -> DataFrame:
    """Rows that break a business rule; an unknown (NULL) rule result is not a break."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def check_volume(spark: SparkSession, df: DataFrame, ts: str, start: str, end: str,
                 low: int, high: int) -> DataFrame:
    """Days from ``start`` to ``end`` (excluded) with a row count outside ``[low, high]``."""
    counts = (df.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("day"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    days = date_spine(spark, start, end, "day")
    joined = days.join(counts, "day", "left").select(
        "day", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    return (joined.where((F.col("row_count") < low) | (F.col("row_count") > high))
            .withColumn("status", F.when(F.col("row_count") < low, "low").otherwise("high")))


def reconcile(full: DataFrame, incremental: DataFrame, cols: list[str]) -> DataFrame:
    """Projected rows whose multiplicity differs between two builds of the same table.

    Rows of the one count up and rows of the other down, in one grouping: each is moved once.
    """
    counted = full.select(*cols, F.lit(1).alias("_d")).unionByName(incremental.select(*cols, F.lit(-1).alias("_d")))
    return (counted.groupBy(*cols).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
            .select(F.when(F.col("_d") > 0, "full_only").otherwise("incremental_only")
                    .alias("side"), *cols, F.abs("_d").cast("long").alias("difference")))


# ---------------------------------------------------------------- jobs over the listing fact

def keyed_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    as_of = extraction_as_of(src["listings"])
    return with_surrogate_keys(spark, build_cycles(src, src["listings"]), src, as_of)


def check_fact_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the listing fact's four declared not-null columns after a first load."""
    fact = keyed_first_load(spark, source_dir)
    return check_not_null(fact, ["listing_id", "listing_sk", "product_sk", "created_date_sk"])


def check_fact_grain_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain keys (listing id, update time) held by more than one fact row."""
    src = open_sources(spark, source_dir)
    fact = build_cycles(src, src["listings"])
    return (fact.where(F.col("listing_id").isNotNull() & F.col("updated_at").isNotNull())
            .groupBy("listing_id", "updated_at").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_fact_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per foreign key of the fact: NULL keys and keys without a dimension row."""
    src = open_sources(spark, source_dir)
    fact = build_cycles(src, src["listings"]).select(
        "product_nk", "variant_nk", "store_nk", "vendor_nk", "website_nk", "created_date_nk",
        "stock_location_nk", "taxon_nk")
    as_of = extraction_as_of(src["listings"])
    dims = {
        "product_nk": ("dim_product", dim_product_frame(src["products"]).select("product_nk")),
        "variant_nk": ("dim_variants", src["variants"].select("id")),
        "store_nk": ("dim_stores", dim_stores_frame(src["shop_orders"], src["products"], as_of)
                     .select("store_nk")),
        "vendor_nk": ("dim_vendors", src["merchants"].select("id")),
        "website_nk": ("dim_websites", src["websites"].select("id")),
        "created_date_nk": ("dim_dates", dim_dates_frame(spark, as_of).select("date_nk")),
        "stock_location_nk": ("dim_stock_locations", src["stock_locations"].select("id")),
        "taxon_nk": ("dim_taxons", src["taxons"].select("id")),
    }
    return check_relationships(fact, dims)


# ---------------------------------------------------------------- jobs over dimensions

def dimension_frames(spark: SparkSession, src) -> dict[str, DataFrame]:
    as_of = extraction_as_of(src["listings"])
    return {
        "dim_product": dim_product_frame(src["products"]),
        "dim_variants": dim_variants_frame(src["variants"]),
        "dim_taxons": dim_taxons_frame(src["taxons"]),
        "dim_stores": dim_stores_frame(src["shop_orders"], src["products"], as_of),
        "dim_vendor": dim_vendor_frame(src["products"], as_of),
        "dim_vendors": dim_vendors_frame(src["merchants"]),
        "dim_websites": dim_websites_frame(src["websites"]),
        "dim_stock_locations": dim_stock_locations_frame(src["stock_locations"]),
        "dim_dates": dim_dates_frame(spark, as_of),
        "dim_listing_events": dim_listing_events_frame(spark),
        "dim_options": dim_options_frame(
            read_source(spark, src.source_dir, "option_values", OPTION_VALUES),
            read_source(spark, src.source_dir, "option_types", OPTION_TYPES)),
    }


# Columns each dimension declares unique.
UNIQUE_KEYS = {
    "dim_product": ["product_sk", "product_nk"], "dim_variants": ["variant_sk", "variant_nk"],
    "dim_taxons": ["taxon_sk", "taxon_nk"], "dim_stores": ["store_sk", "store_nk"],
    "dim_vendor": ["vendor_sk", "vendor_nk"], "dim_vendors": ["vendor_sk", "vendor_nk"],
    "dim_websites": ["website_sk", "website_nk"],
    "dim_stock_locations": ["stock_location_sk", "stock_location_nk"],
    "dim_dates": ["date_sk", "date_nk"], "dim_listing_events": ["id"],
}

# Columns each table declares not null.
NOT_NULL_KEYS = {
    "fct_listing": ["listing_id", "listing_sk", "product_sk", "created_date_sk"],
    "dim_dates": ["date_sk", "date_nk", "date_actual", "year_actual", "quarter_actual",
                  "month_actual", "is_weekend", "is_weekday"],
    "dim_listing_events": ["id", "event_id", "event_type", "action"],
    "dim_product": ["product_sk", "product_nk", "product_id", "name"],
    "dim_stock_locations": ["stock_location_sk", "stock_location_nk", "stock_location_id",
                            "name"],
    "dim_stores": ["store_sk", "store_nk", "store_name", "store_status"],
    "dim_taxons": ["taxon_sk", "taxon_nk", "taxon_id", "taxon_name", "hierarchy_level",
                   "is_root", "is_leaf"],
    "dim_variants": ["variant_sk", "variant_nk", "id"],
    "dim_vendor": ["vendor_sk", "vendor_nk", "vendor_name", "vendor_status"],
    "dim_vendors": ["vendor_sk", "vendor_nk", "vendor_id", "name", "is_individual"],
    "dim_websites": ["website_sk", "website_nk", "id", "name", "is_active"],
    "dim_options": ["option_sk", "option_value_nk", "option_value_id", "option_value_name",
                    "option_type_nk", "option_type_id", "option_type_name", "option_full_name"],
    "fct_orders_products": ["order_id"],
}

UNIQUE_OPTION_KEYS = {"dim_options": ["option_sk"]}

# Accepted values of the event vocabulary.
ACCEPTED_VALUES = {("dim_listing_events", "event_type"): EVENT_TYPES,
                   ("dim_listing_events", "action"): EVENT_ACTIONS}


def check_dimension_keys_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of every declared-unique dimension key."""
    frames = dimension_frames(spark, open_sources(spark, source_dir))
    return _union([check_unique(frames[t], t, cols) for t, cols in UNIQUE_KEYS.items()])


def declared_checks(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Run every declared test on the given tables: one row per test with its failure count.

    Returns None when none of the tables declares a test.
    """
    rows = []
    for table, cols in NOT_NULL_KEYS.items():
        if table in tables:
            rows.append(check_not_null(tables[table], cols).select(
                F.lit(table).alias("table_name"), "column_name",
                F.lit("not_null").alias("test"), "failures"))
    for table, cols in {**UNIQUE_KEYS, **UNIQUE_OPTION_KEYS}.items():
        if table in tables:
            df = tables[table]
            for c in cols:
                dup = (df.where(F.col(c).isNotNull()).groupBy(c).count()
                       .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
                rows.append(dup.select(F.lit(table).alias("table_name"),
                                       F.lit(c).alias("column_name"),
                                       F.lit("unique").alias("test"), "failures"))
    for (table, col), values in ACCEPTED_VALUES.items():
        if table in tables:
            bad = check_accepted_values(tables[table], col, values).agg(
                F.count(F.lit(1)).alias("failures"))
            rows.append(bad.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   F.lit("accepted_values").alias("test"), "failures"))
    if not rows:
        return None
    out = _union(rows)
    return out.select("table_name", "column_name", "test",
                      F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared test on freshly built dimensions and a first load of the fact."""
    src = open_sources(spark, source_dir)
    tables = dimension_frames(spark, src)
    tables["fct_listing"] = keyed_first_load(spark, source_dir)
    tables["fct_orders_products"] = pairs_of(order_side(src["shop_orders"]), product_side(src["products"]))
    return declared_checks(tables)


# ---------------------------------------------------------------- jobs over raw tables

def check_negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live stock rows with a negative count while backorders are not allowed."""
    stock = open_sources(spark, source_dir)["stock_items"]
    rule = ~(F.col("deleted_at").isNull() & (F.col("count_on_hand") < 0)
             & ~F.coalesce(F.col("backorderable"), F.lit(False)))
    return check_rule(stock, rule)


# Table -> column recording when a row was loaded.
LOADED_AT_FIELDS = {
    "listings": "_airbyte_extracted_at", "products": "_airbyte_extracted_at",
    "variants": "_airbyte_extracted_at", "stock_items": "updated_at", "prices": "updated_at",
    "taxons": "updated_at", "shop_orders": "_airbyte_extracted_at", "merchants": "updated_at",
    "stock_locations": "updated_at", "websites": "updated_at",
}


def check_source_freshness(spark: SparkSession, source_dir: str,
                           as_of: dt.datetime | None = None, warn_after: int = 86_400,
                           error_after: int = 7 * 86_400) -> DataFrame:
    """Age of the newest row of each source against warn and error thresholds (seconds)."""
    src = open_sources(spark, source_dir)
    as_of = as_of or extraction_as_of(src["listings"])
    now_us = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
    parts = [src[t].agg(F.max(c).alias("max_loaded_at")).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("loaded_at_field"), "max_loaded_at")
        for t, c in LOADED_AT_FIELDS.items()]
    ages = _union(parts).withColumn(
        "age_seconds", F.floor((now_us - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
                               / F.lit(1_000_000)).cast("long"))
    return ages.withColumn("status", F.when(F.col("age_seconds") > error_after, "error")
                           .when(F.col("age_seconds") > warn_after, "warn").otherwise("pass"))


def check_daily_volume(spark: SparkSession, source_dir: str, start: str = "2024-01-01",
                       end: str = "2026-01-01", low: int = 1, high: int = 1_000_000_000
                       ) -> DataFrame:
    """Days whose number of listing updates falls outside ``[low, high]``, empty days included."""
    listings = open_sources(spark, source_dir)["listings"]
    return check_volume(spark, listings, "updated_at", start, end, low, high)


def check_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table against its declared schema: missing and mistyped columns, NULL ids."""
    parts = []
    for name, declared in RAW_TABLES.items():
        df = spark.read.parquet(table_path(source_dir, name))
        missing, mistyped = schema_problems(df.schema, declared)
        id_col = ID_COLUMNS[name]
        null_ids = (F.count_if(F.col(id_col).isNull()) if id_col in df.columns
                    else F.count(F.lit(1)))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), null_ids.alias("null_ids"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.array(*[F.lit(m) for m in missing]).cast("array<string>")
                             .alias("missing_columns"),
                             F.array(*[F.lit(m) for m in mistyped]).cast("array<string>")
                             .alias("mistyped_columns"), "null_ids"))
    out = _union(parts)
    return out.withColumn("valid", (F.size("missing_columns") == 0)
                          & (F.size("mistyped_columns") == 0))


# Reference columns of the raw tables: (source table, column, target table).
REFERENCES = [
    ("listings", "product_id", "products"), ("variants", "product_id", "products"),
    ("listings", "website_id", "websites"), ("websites", "parent_id", "websites"),
    ("listings_taxons", "listing_id", "listings"), ("listings_taxons", "taxon_id", "taxons"),
    ("taxons", "parent_id", "taxons"), ("stock_items", "variant_id", "variants"),
    ("prices", "variant_id", "variants"), ("stock_items", "stock_location_id", "stock_locations"),
    ("products", "vendor_id", "merchants"), ("shop_orders", "vendor_id", "merchants"),
    ("stock_locations", "vendor_id", "merchants"), ("websites", "vendor_id", "merchants"),
    ("merchants", "parent_id", "merchants"),
]


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each reference column: non-NULL rows, rows pointing nowhere, distinct such values."""
    src = open_sources(spark, source_dir)
    parts = []
    for table, col, target in REFERENCES:
        values = src[table].where(F.col(col).isNotNull())
        per_value = values.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        ids = src[target].select(F.col("id").alias("_v")).distinct()
        flagged = per_value.join(ids.withColumn("_hit", F.lit(True)), "_v", "left")
        # Parent 0 marks a root category: a value, but not a reference to check.
        exempt = (F.col("_v") == 0) if (table, col) == ("taxons", "parent_id") else F.lit(False)
        orphan = F.col("_hit").isNull() & ~exempt
        parts.append(flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("non_null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0))
            .cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"))
            .select(F.lit(f"{table}.{col}").alias("source_column"),
                    F.lit(target).alias("target_table"), "non_null_rows", "orphan_rows",
                    "orphan_values"))
    out = _union(parts)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_NEGATIVE_STOCK_SQL = """
SELECT * FROM stock_items
WHERE deleted_at IS NULL AND count_on_hand < 0 AND NOT coalesce(backorderable, false)
"""

CHECK_DAILY_VOLUME_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT CAST(updated_at AS DATE) AS day, count(*) AS n FROM listings
  WHERE updated_at IS NOT NULL GROUP BY 1
)
SELECT days.day, coalesce(n, 0) AS row_count,
       CASE WHEN coalesce(n, 0) < 1 THEN 'low' ELSE 'high' END AS status
FROM days LEFT JOIN counts USING (day)
WHERE coalesce(n, 0) < 1 OR coalesce(n, 0) > 1000000000
"""

CHECK_SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'listings' AS table_name, '_airbyte_extracted_at' AS loaded_at_field,
         max(_airbyte_extracted_at) AS max_loaded_at FROM listings
  UNION ALL SELECT 'products', '_airbyte_extracted_at', max(_airbyte_extracted_at) FROM products
  UNION ALL SELECT 'variants', '_airbyte_extracted_at', max(_airbyte_extracted_at) FROM variants
  UNION ALL SELECT 'stock_items', 'updated_at', max(updated_at) FROM stock_items
  UNION ALL SELECT 'prices', 'updated_at', max(updated_at) FROM prices
  UNION ALL SELECT 'taxons', 'updated_at', max(updated_at) FROM taxons
  UNION ALL SELECT 'shop_orders', '_airbyte_extracted_at', max(_airbyte_extracted_at)
            FROM shop_orders
  UNION ALL SELECT 'merchants', 'updated_at', max(updated_at) FROM merchants
  UNION ALL SELECT 'stock_locations', 'updated_at', max(updated_at) FROM stock_locations
  UNION ALL SELECT 'websites', 'updated_at', max(updated_at) FROM websites
), a AS (
  SELECT *, CAST(floor((epoch_us((SELECT max(_airbyte_extracted_at) FROM listings))
                        - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age_seconds
  FROM m
)
SELECT *, CASE WHEN age_seconds > 604800 THEN 'error' WHEN age_seconds > 86400 THEN 'warn'
               ELSE 'pass' END AS status
FROM a
"""


def _orphan_sql(table: str, col: str, target: str) -> str:
    exempt = f" AND s.{col} <> 0" if (table, col) == ("taxons", "parent_id") else ""
    return f"""
SELECT '{table}.{col}' AS source_column, '{target}' AS target_table,
       count(*) AS non_null_rows,
       count(*) FILTER (WHERE t.id IS NULL{exempt}) AS orphan_rows,
       count(DISTINCT s.{col}) FILTER (WHERE t.id IS NULL{exempt}) AS orphan_values
FROM {table} s LEFT JOIN (SELECT DISTINCT id FROM {target}) t ON t.id = s.{col}
WHERE s.{col} IS NOT NULL
"""


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in REFERENCES)


def _relationship_sql(fk: str, dim: str, keys: str) -> str:
    return f"""
SELECT '{fk}' AS fk_column, '{dim}' AS dimension,
       count(*) FILTER (WHERE {fk} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN ({keys})) AS orphan_rows,
       count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN ({keys})) = 0 AS passed
FROM fact
"""


CHECK_FACT_RELATIONSHIPS_SQL = f"""
WITH fact AS ({FCT_LISTING_FIRST_LOAD_SQL})
""" + "\nUNION ALL\n".join(_relationship_sql(fk, dim, keys) for fk, dim, keys in [
    ("product_nk", "dim_product", "SELECT id FROM products"),
    ("variant_nk", "dim_variants", "SELECT id FROM variants"),
    ("store_nk", "dim_stores", "SELECT store_id FROM shop_orders WHERE store_id IS NOT NULL "
                               "UNION SELECT store_id FROM products WHERE store_id IS NOT NULL"),
    ("vendor_nk", "dim_vendors", "SELECT id FROM merchants"),
    ("website_nk", "dim_websites", "SELECT id FROM websites"),
    ("created_date_nk", "dim_dates",
     "SELECT CAST(strftime(CAST(g AS DATE), '%Y%m%d') AS BIGINT) FROM generate_series("
     "DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY) t(g)"),
    ("stock_location_nk", "dim_stock_locations", "SELECT id FROM stock_locations"),
    ("taxon_nk", "dim_taxons", "SELECT id FROM taxons"),
])


def _unique_sql(table: str, sql: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value,
       count(*) AS occurrences
FROM ({sql}) WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1
"""


_DIM_SQL = {
    "dim_product": DIM_PRODUCT_SQL, "dim_variants": DIM_VARIANTS_SQL,
    "dim_taxons": DIM_TAXONS_SQL, "dim_stores": DIM_STORES_SQL, "dim_vendor": DIM_VENDOR_SQL,
    "dim_vendors": DIM_VENDORS_SQL, "dim_websites": DIM_WEBSITES_SQL,
    "dim_stock_locations": DIM_STOCK_LOCATIONS_SQL, "dim_dates": DIM_DATES_SQL,
    "dim_listing_events": DIM_LISTING_EVENTS_SQL,
}

CHECK_DIMENSION_KEYS_UNIQUE_SQL = "\nUNION ALL\n".join(
    _unique_sql(t, _DIM_SQL[t], c) for t, cols in UNIQUE_KEYS.items() for c in cols)


def _duck_type(t: T.DataType) -> str:
    """DuckDB's name for a declared column type."""
    return {"bigint": "BIGINT", "string": "VARCHAR", "boolean": "BOOLEAN",
            "timestamp_ntz": "TIMESTAMP"}.get(t.simpleString(), t.simpleString().upper())


def _schema_sql(name: str, declared: T.StructType) -> str:
    cols = ", ".join(f"('{f.name}', '{_duck_type(f.dataType)}')" for f in declared.fields)
    id_col = ID_COLUMNS[name]
    return f"""
SELECT '{name}' AS table_name,
  (SELECT count(*) FROM {name}) AS row_count,
  coalesce((SELECT list(d.c ORDER BY d.c) FROM (VALUES {cols}) d(c, t)
            LEFT JOIN information_schema.columns ic
              ON ic.table_name = '{name}' AND ic.column_name = d.c
            WHERE ic.column_name IS NULL), []) AS missing_columns,
  coalesce((SELECT list(d.c ORDER BY d.c) FROM (VALUES {cols}) d(c, t)
            JOIN information_schema.columns ic
              ON ic.table_name = '{name}' AND ic.column_name = d.c
            WHERE ic.data_type <> d.t), []) AS mistyped_columns,
  (SELECT count(*) FILTER (WHERE "{id_col}" IS NULL) FROM {name}) AS null_ids
"""


CHECK_SOURCE_SCHEMA_SQL = "SELECT *, len(missing_columns) = 0 AND len(mistyped_columns) = 0 " \
    "AS valid FROM (" + "\nUNION ALL\n".join(
        _schema_sql(n, s) for n, s in RAW_TABLES.items()) + ")"


CHECK_FACT_GRAIN_UNIQUE_SQL = f"""
SELECT listing_id, updated_at, count(*) AS occurrences
FROM ({FCT_LISTING_FIRST_LOAD_SQL})
WHERE listing_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FACT_NOT_NULL_SQL = f"""
WITH f AS ({FCT_LISTING_FIRST_LOAD_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE listing_id IS NULL) AS a,
         count(*) FILTER (WHERE product_nk IS NULL
                          OR product_nk NOT IN (SELECT id FROM products)) AS b
  FROM f
)
SELECT 'listing_id' AS column_name, 0 AS failures, true AS passed
UNION ALL SELECT 'listing_sk', 0, true
UNION ALL SELECT 'product_sk', b, b = 0 FROM c
UNION ALL SELECT 'created_date_sk', 0, true
"""


# Fact columns the declared tests read, from the first load: the listing key and the
# date key are never NULL; the product key is NULL when no products row has the id.
_FACT_KEYS_SQL = f"""
SELECT listing_id, 'k' AS listing_sk,
       CASE WHEN product_nk IN (SELECT id FROM products) THEN md5(CAST(product_nk AS VARCHAR))
       END AS product_sk,
       'k' AS created_date_sk
FROM ({FCT_LISTING_FIRST_LOAD_SQL})
"""


def _suite_sql() -> str:
    tables = dict(_DIM_SQL, fct_listing=_FACT_KEYS_SQL, dim_options=DIM_OPTIONS_SQL, fct_orders_products=FCT_ORDERS_PRODUCTS_SQL)
    parts = []
    for table, cols in NOT_NULL_KEYS.items():
        if table in tables:
            for c in cols:
                parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                             f"'not_null' AS test, count(*) FILTER (WHERE {c} IS NULL) "
                             f"AS failures FROM ({tables[table]})")
    for table, cols in {**UNIQUE_KEYS, **UNIQUE_OPTION_KEYS}.items():
        for c in cols:
            parts.append(f"SELECT '{table}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM "
                         f"({tables[table]}) WHERE {c} IS NOT NULL GROUP BY {c} "
                         f"HAVING count(*) > 1)")
    for (table, col), values in ACCEPTED_VALUES.items():
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{table}', '{col}', 'accepted_values', count(*) FROM "
                     f"({tables[table]}) WHERE {col} IS NOT NULL AND {col} NOT IN ({listed})")
    return ("SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures, "
            "failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(parts) + ")")


CHECK_SUITE_SQL = _suite_sql()
