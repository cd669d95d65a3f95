"""Build the whole warehouse in dependency order, then its declared checks.

Order: raw schema validation, staging, dimensions, the listing fact, the
order-product fact. After each table is written its declared tests run; a
table with a failing test (or an invalid raw input) marks its dependants as
skipped, except for the tests in ``WARN_ONLY``. Returns one report row per build step and per test; the report is
bounded by the number of tables and tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.readers import read_table
from ..sources.sinks import write_partitioned, write_table
from .order_products import order_side, pairs_of, product_side
from .common import extraction_as_of, open_sources, output_dir
from .listing_fact import FACT_CLUSTER, FACT_PARTITION_TS, build_cycles, with_surrogate_keys
from .orders import stg_orders_frame, stg_products_frame
from .quality import check_source_schema, declared_checks, dimension_frames

# Raw inputs and upstream tables of each built table.
DEPENDS_ON = {
    "stg_orders": ["shop_orders"], "stg_products": ["products"],
    "dim_product": ["products"], "dim_variants": ["variants"], "dim_taxons": ["taxons"],
    "dim_stores": ["shop_orders", "products"], "dim_vendor": ["products"],
    "dim_vendors": ["merchants"], "dim_websites": ["websites"],
    "dim_stock_locations": ["stock_locations"], "dim_dates": [], "dim_listing_events": [],
    "dim_options": ["option_values", "option_types"],
    "fct_listing": ["listings", "products", "variants", "stock_items", "prices",
                    "listings_taxons", "taxons", "dim_product", "dim_variants", "dim_taxons",
                    "dim_stores", "dim_vendors", "dim_websites", "dim_stock_locations",
                    "dim_dates", "dim_listing_events"],
    "fct_orders_products": ["shop_orders", "products"],
}

#: Declared tests that report without holding dependants back: the product dimension
#: keeps every stored version, so its keys repeat, and a category without a name can
#: still be referred to.
WARN_ONLY = {("dim_product.product_sk", "unique"), ("dim_product.product_nk", "unique"),
             ("dim_taxons.taxon_name", "not_null")}

REPORT_SCHEMA = "step string, kind string, status string, failures long"


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Build every table into ``out_dir`` and report builds and checks."""
    root = output_dir(spark, "warehouse", out_dir)
    src = open_sources(spark, source_dir)
    report: list[tuple] = []
    bad: set[str] = set()

    for row in check_source_schema(spark, source_dir).collect():
        if not row.valid or row.null_ids:
            bad.add(row.table_name)
        report.append((row.table_name, "source_schema",
                       "failed" if row.table_name in bad else "passed",
                       len(row.missing_columns) + len(row.mistyped_columns) + (row.null_ids or 0)))

    def blocked(table: str) -> bool:
        return any(dep in bad for dep in DEPENDS_ON[table])

    def run_checks(table: str, stored: DataFrame) -> None:
        checks = declared_checks({table: stored})
        for r in (checks.collect() if checks is not None else []):
            warns = (f"{table}.{r.column_name}", r.test) in WARN_ONLY
            report.append((f"{table}.{r.column_name}", r.test,
                           "passed" if r.passed else "warned" if warns else "failed", r.failures))
            if not r.passed and not warns:
                bad.add(table)

    as_of = as_of or extraction_as_of(src["listings"])
    frames = {"stg_orders": stg_orders_frame(src["shop_orders"]),
              "stg_products": stg_products_frame(src["products"])}
    frames.update(dimension_frames(spark, src))
    for table, df in frames.items():
        if blocked(table):
            bad.add(table)
            report.append((table, "build", "skipped", None))
            continue
        path = f"{root}/{table}"
        if table == "stg_orders":
            write_partitioned(df, path, "created_at", ["store_id", "vendor_id"])
        else:
            write_table(df, path)
        report.append((table, "build", "built", None))
        run_checks(table, read_table(spark, path, merge_schema=False))

    for table in ("fct_listing", "fct_orders_products"):
        if blocked(table):
            bad.add(table)
            report.append((table, "build", "skipped", None))
            continue
        path = f"{root}/{table}"
        if table == "fct_listing":
            keyed = with_surrogate_keys(spark, build_cycles(src, src["listings"]), src, as_of, laid_out=True)
            write_partitioned(keyed, path, FACT_PARTITION_TS, laid_out=True)
        else:
            write_partitioned(pairs_of(order_side(src["shop_orders"]), product_side(src["products"])), path,
                              "created_at", ["order_id", "product_id"])
        report.append((table, "build", "built", None))
        run_checks(table, read_table(spark, path))
    return spark.createDataFrame(report, REPORT_SCHEMA)
