"""Product- and listing-level rollups the listing fact attaches.

Each rollup reduces a large child table to one row per parent key before any
join with listings, so listing rows never fan out over variants, stock items,
prices or category links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_live


def product_rollups(variants: DataFrame, stock_items: DataFrame, prices: DataFrame
                    ) -> DataFrame:
    """Per product: first live variant, live stock total and location, first price.

    * live variant rows are raw ``variants`` rows with ``deleted_at`` NULL; a
      variant id with two live rows counts twice (rows, not ids, are joined);
    * ``variant_nk``: least live variant id of the product;
    * ``stock_quantity``: sum of live stock counts over (stock row, live
      variant row) pairs, NULL counts ignored, 0 when nothing remains;
      ``stock_location_nk``: the least non-NULL location among those pairs;
    * ``price``/``currency``: from the least-id price of any live variant of
      the product, deleted prices included; a NULL or missing amount gives 0.

    Stock and prices are first reduced to one row per variant id (partial
    aggregation), then joined to the live variant rows on the same key, and
    finally reduced per product.
    """
    live_variants = (variants.where(is_live())
                     .where(F.col("product_id").isNotNull())
                     .select(F.col("id").alias("variant_id"), "product_id"))
    stock = (stock_items.where(is_live())
             .groupBy("variant_id")
             .agg(F.sum("count_on_hand").alias("_units"),
                  F.min("stock_location_id").alias("_location")))
    first_price = (prices.where(F.col("variant_id").isNotNull())
                   .groupBy("variant_id")
                   .agg(F.min(F.struct("id", "amount", "currency")).alias("_price")))
    per_variant = (live_variants
                   .join(stock, "variant_id", "left")
                   .join(first_price, "variant_id", "left"))
    rolled = per_variant.groupBy("product_id").agg(
        F.min("variant_id").alias("variant_nk"),
        F.sum("_units").alias("_units"),
        F.min("_location").alias("stock_location_nk"),
        F.min("_price").alias("_price"))
    return rolled.select(
        "product_id",
        "variant_nk",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("stock_quantity"),
        "stock_location_nk",
        F.coalesce(F.col("_price.amount"), F.lit(0).cast("decimal(38,9)")
                   ).cast("decimal(38,9)").alias("price"),
        F.col("_price.currency").alias("currency"))


def primary_taxon(listings_taxons: DataFrame, taxons: DataFrame) -> DataFrame:
    """One category per listing: greatest ``parent_id`` (NULL last), then least id.

    Links to unknown or NULL taxon ids are ignored and repeated links change
    nothing. The pick is a single partial aggregate over an ordering struct.
    """
    links = listings_taxons.where(F.col("taxon_id").isNotNull()).select("listing_id", "taxon_id")
    nodes = taxons.select(F.col("id").alias("taxon_id"), "parent_id")
    ranked = links.join(nodes, "taxon_id", "inner")
    order = F.struct(F.col("parent_id").isNotNull().alias("a"),
                     F.coalesce(F.col("parent_id"), F.lit(0)).alias("b"),
                     (-F.col("taxon_id")).alias("c"))
    return (ranked.groupBy("listing_id")
            .agg(F.max_by("taxon_id", order).alias("taxon_nk")))
