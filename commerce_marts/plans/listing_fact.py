"""The listing audit fact: one row per listing version, labelled with a change event.

Build shape (no listing row ever fans out over child tables):

1. rollups reduce variants, stock items and prices to one row per product,
   and category links to one primary category per listing;
2. products are reduced to one row per (id, live store, live vendor) with the
   number of fact rows each listing version yields there;
3. listing versions are joined to the primary category (on listing id) and to
   the product attributes (on product id), then classified against the
   listing's latest stored row;
4. when written, each natural key is resolved to its dimension's surrogate
   key, and the rows are upserted into a table partitioned by the day of
   ``updated_at`` and clustered by listing and product.

First loads, incremental loads and streaming micro-batches share one code
path (:func:`load_cycles`); a first load is a cycle against empty history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import audit_columns, both_true, is_live
from ..functions.dates import date_key
from ..functions.keys import fingerprint_key, surrogate_key
from ..operators.changes import classify_change, cycle_marks, newer_than_mark, previous_states
from ..operators.rollups import primary_taxon, product_rollups
from ..operators.versions import latest_per_key
from ..session import new_work_dir
from ..sources.readers import Sources, folder_names, read_table, recorded_schema, table_exists
from ..sources.sinks import (append_partitioned, clustered, day_column, last_stage, marker_exists, replay_pending, upsert_partitioned, void_stages,
                             write_marker, write_partitioned, write_table)
from .common import extraction_as_of, open_sources
from .dimensions import CALENDAR_END, CALENDAR_START, dim_listing_events_frame
from .listings import LISTING_PRIMARY_TAXON_SQL, PRODUCT_ROLLUPS_SQL

FACT_COLUMNS = [
    "listing_id", "product_nk", "variant_nk", "store_nk", "vendor_nk", "website_nk", "taxon_nk",
    "stock_location_nk", "created_date_nk", "stock_quantity", "price", "currency", "approved",
    "published", "is_active", "has_stock", "created_at", "updated_at", "event_type",
    "event_action"]

# Columns of a stored row that later versions are compared with.
STATE_COLUMNS = ["stock_quantity", "price", "approved", "published"]

# Stored table layout: grain, partition timestamp and clustering keys.
FACT_KEYS = ["listing_id", "updated_at"]
FACT_PARTITION_TS = "updated_at"
FACT_CLUSTER = ["listing_id", "product_nk"]

UNKNOWN = "UNKNOWN"


def product_attributes(products: DataFrame, rollups: DataFrame) -> DataFrame:
    """Per product id: live store/vendor rows with their fact-row multiplicity, plus rollups.

    A listing version yields ``L x P`` fact rows, where ``L`` is the number of
    live product rows with its product id and ``P`` the number of product rows
    of any state (each taken as 1 when 0). Rows are reduced to one per
    (id, store, vendor) with ``_copies`` = live copies x all versions, so the
    only fan-out left is the exact multiplicity the fact must carry.
    """
    versions = products.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    live = (products.where(is_live()).groupBy("id", "store_id", "vendor_id")
            .agg(F.count(F.lit(1)).alias("_live")))
    per_product = versions.join(live, "id", "left").select(
        F.col("id").alias("product_id"),
        F.col("store_id").alias("store_nk"), F.col("vendor_id").alias("vendor_nk"),
        (F.coalesce("_live", F.lit(1)) * F.col("_versions")).alias("_copies"),
        F.lit(True).alias("_has_product"))
    return per_product.join(rollups, "product_id", "full")


def attach_attributes(listings: DataFrame, attrs: DataFrame, primary: DataFrame) -> DataFrame:
    """Listing versions with product, stock, price and category attributes (no event yet)."""
    with_taxon = listings.join(primary, listings["id"] == primary["listing_id"], "left") \
        .drop("listing_id")
    joined = with_taxon.join(attrs, "product_id", "left")
    # Exact multiplicity: one row per live product copy and product version.
    expanded = joined.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_copies"), F.lit(1)))))
    return expanded.select(
        F.col("id").alias("listing_id"), F.col("product_id").alias("product_nk"), "variant_nk",
        "store_nk", "vendor_nk", F.col("website_id").alias("website_nk"), "taxon_nk",
        "stock_location_nk", date_key("created_at").alias("created_date_nk"),
        F.coalesce("stock_quantity", F.lit(0)).cast("long").alias("stock_quantity"),
        F.coalesce("price", F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)").alias("price"),
        "currency", "approved", "published",
        both_true("approved", "published").alias("is_active"),
        F.coalesce(F.col("stock_quantity") > 0, F.lit(False)).alias("has_stock"),
        "created_at", "updated_at",
        F.coalesce(F.col("_has_product"), F.lit(False)).alias("_has_product"),
        *([F.col("_cycle")] if "_cycle" in listings.columns else []))


def classify(rows: DataFrame, prev: DataFrame | None, join_keys: list[str]) -> DataFrame:
    """Add ``event_type`` and ``event_action`` against each listing's previous state."""
    if prev is None:
        rows = rows.withColumn("_prev", F.lit(None).cast(
            "struct<stock_quantity:bigint,price:decimal(38,9),approved:boolean,"
            "published:boolean>"))
    else:
        rows = rows.join(prev, join_keys, "left")
    event = classify_change(
        F.col("stock_quantity"), F.col("price"), F.col("approved"), F.col("published"),
        F.col("_prev.stock_quantity"), F.col("_prev.price"), F.col("_prev").isNotNull())
    return rows.withColumn("_event", event).select(
        *[c for c in rows.columns if c != "_prev"],
        F.col("_event.event_type").alias("event_type"),
        F.col("_event.event_action").alias("event_action"))


def fact_inputs(src: Sources, batch: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Product attributes and primary categories, scoped to ``batch`` when given.

    An incremental batch touches few products and listings, so the child
    tables are first semi-joined to the batch's product and listing ids (a
    small, broadcastable key set): each cycle aggregates only what it uses
    instead of every variant, stock row, price and category link.
    """
    variants, stock, prices = src["variants"], src["stock_items"], src["prices"]
    products, links = src["products"], src["listings_taxons"]
    if batch is not None:
        product_ids = batch.select(F.col("product_id").alias("_pid")).where(
            F.col("_pid").isNotNull()).distinct()
        listing_ids = batch.select(F.col("id").alias("listing_id")).distinct()
        variants = variants.join(product_ids, variants["product_id"] == product_ids["_pid"],
                                 "left_semi")
        variant_ids = variants.select(F.col("id").alias("_vid")).distinct()
        stock = stock.join(variant_ids, stock["variant_id"] == variant_ids["_vid"], "left_semi")
        prices = prices.join(variant_ids, prices["variant_id"] == variant_ids["_vid"],
                             "left_semi")
        products = products.join(product_ids, products["id"] == product_ids["_pid"],
                                 "left_semi")
        links = links.join(listing_ids, "listing_id", "left_semi")
    rollups = product_rollups(variants, stock, prices)
    attrs = product_attributes(products, rollups)
    primary = primary_taxon(links, src["taxons"])
    return attrs, primary


def newer_than(listings: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Listing versions updated after ``mark``, by a literal bound that reaches the scan."""
    if mark is None:
        return listings
    return listings.where(F.col("updated_at") > F.lit(mark).cast("timestamp_ntz"))


def build_cycles(src: Sources, listings: DataFrame, stored: DataFrame | None = None,
                 stored_mark=None, cycle_col: str | None = None) -> DataFrame:
    """Classified fact rows for one or more load cycles over ``listings``.

    ``cycle_col`` orders several cycles (e.g. extraction days) applied in one
    pass; without it all rows form one cycle. ``stored`` are the states of the fact's existing
    rows (None: first load), and ``stored_mark`` the greatest ``updated_at`` stored before
    the first of the cycles. Rows of several cycles keep theirs as ``load_cycle``.
    """
    multi = cycle_col is not None
    rows = newer_than(listings, stored_mark).withColumn(
        "_cycle", F.col(cycle_col).cast("long") if multi else F.lit(1))
    if multi:
        stored = stored.withColumnRenamed("load_cycle", "_cycle") if stored is not None else None
        marks = cycle_marks(rows, stored, "updated_at", "_cycle")
        rows = newer_than_mark(rows, marks, "updated_at", "_cycle")
    if stored is not None:
        stored = stored.join(rows.select(F.col("id").alias("listing_id")).distinct(), "listing_id",
                             "left_semi")
    attrs, primary = fact_inputs(src, rows if stored is not None else None)
    facts = attach_attributes(rows.drop(cycle_col) if multi else rows, attrs, primary)
    prev, keys = previous_states(facts, stored, "listing_id", "updated_at", "_cycle",
                                 STATE_COLUMNS, multi)
    classified = classify(facts, prev, keys)
    return classified.withColumnRenamed("_cycle", "load_cycle") if multi else classified.drop("_cycle")


def first_load_rows(src: Sources) -> DataFrame:
    """The fact's first load over every listing row, in its reported columns (no keys)."""
    return build_cycles(src, src["listings"]).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- surrogate keys and storage

def with_surrogate_keys(spark: SparkSession, facts: DataFrame, src: Sources,
                        as_of: dt.datetime, laid_out: bool = False) -> DataFrame:
    """Resolve natural keys to dimension keys and stamp the audit columns.

    With ``laid_out``, rows come in the stored table's layout, with its day column. They are
    moved before their keys are hashed, as the hashes make up most of a row and hardly compress.

    * product and variant keys stay NULL when missing; the others become
      ``'UNKNOWN'`` when the dimension has no such row;
    * store and category keys come from rows the fact was built from (store
      ids of live products are always in the store dimension, and the primary
      category is always a known category), so they need no lookup;
    * vendors, websites and stock locations are looked up against their
      masters: narrow id projections, broadcast at runtime when small;
    * dates are looked up by range: the calendar holds every day in its bounds.
    """
    def known(ids: DataFrame, nk: str) -> DataFrame:
        return ids.select(F.col("id").alias(nk)).distinct().withColumn(f"_{nk}_known", F.lit(True))

    out = facts
    for nk, table in (("vendor_nk", "merchants"), ("website_nk", "websites"),
                      ("stock_location_nk", "stock_locations")):
        out = out.join(known(src[table], nk), nk, "left")

    def sk(nk: str, known_col: Column | None = None):
        cond = F.col(nk).isNotNull() if known_col is None else F.col(known_col).isNotNull()
        return F.when(cond, surrogate_key(nk)).otherwise(F.lit(UNKNOWN))

    events = dim_listing_events_frame(spark).select(
        F.col("event_type").alias("_et"), F.col("action").alias("_ea"), "event_id")
    out = out.join(F.broadcast(events), (F.col("event_type") == F.col("_et"))
                   & (F.col("event_action") == F.col("_ea")), "left")
    created_day = F.to_date(F.col("created_at"))
    in_calendar = created_day.between(F.lit(CALENDAR_START).cast("date"),
                                      F.date_sub(F.lit(CALENDAR_END).cast("date"), 1))
    day = day_column(FACT_PARTITION_TS)
    if laid_out:
        out = clustered(out.withColumn(day, F.to_date(F.col(FACT_PARTITION_TS))), FACT_CLUSTER, day)
    keyed = out.select(
        "listing_id", fingerprint_key("listing_id").alias("listing_sk"),
        F.when(F.col("_has_product"), surrogate_key("product_nk")).alias("product_sk"),
        F.when(F.col("variant_nk").isNotNull(), surrogate_key("variant_nk")).alias("variant_sk"),
        sk("store_nk").alias("store_sk"), sk("vendor_nk", "_vendor_nk_known").alias("vendor_sk"),
        sk("website_nk", "_website_nk_known").alias("website_sk"),
        F.when(in_calendar, surrogate_key(F.date_format(
            created_day.cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss"))
        ).otherwise(F.lit(UNKNOWN)).alias("created_date_sk"),
        sk("stock_location_nk", "_stock_location_nk_known").alias("stock_location_sk"),
        sk("taxon_nk").alias("taxon_sk"), F.col("event_id").cast("string").alias("listing_event_sk"),
        *[c for c in FACT_COLUMNS if c != "listing_id"], *[c for c in facts.columns if c == "load_cycle"],
        *([day] if laid_out else []))
    return audit_columns(keyed, as_of)


# States of the listings, kept in generations: a folder ``base`` with one row per listing
# and one folder per batch since. A batch only adds its own folder; after so many batches
# the next generation starts with a new base.
BATCHES_PER_GENERATION = 50


def states_path(target: str) -> str:
    """Inside the fact's folder, hidden from its readers: replacing the fact drops its states."""
    return f"{target}/_states"


def _state_rows(facts: DataFrame) -> DataFrame:
    """The compared values of stored rows, with the cycle that brought them if there were several."""
    cycle = F.col("load_cycle") if "load_cycle" in facts.columns else F.lit(None)
    return facts.select("listing_id", "updated_at", *STATE_COLUMNS, cycle.cast("long").alias("load_cycle"))


def _state_folders(spark: SparkSession, target: str) -> tuple[int, list[str]]:
    """The newest generation with a finished base, and its finished folders; (0, []) without one."""
    root = states_path(target)
    for generation in sorted(map(int, folder_names(spark, root)), reverse=True):
        folders = [f"{root}/{generation}/{name}" for name in folder_names(spark, f"{root}/{generation}")]
        if marker_exists(spark, f"{root}/{generation}/base/_SUCCESS"):
            return generation, [f for f in folders if marker_exists(spark, f"{f}/_SUCCESS")]
    return 0, []


def _start_generation(rows: DataFrame, target: str, generation: int) -> None:
    """Reduce states to one per listing, and one more for the newest cycle, which can still go on."""
    states = _state_rows(rows)
    newest = states.agg(F.max("load_cycle")).first()[0]
    latest_per_key(states.withColumn("open", F.coalesce(F.col("load_cycle") == F.lit(newest), F.lit(False))),
                   ["listing_id", "open"], ["updated_at"]).drop("open") \
        .write.mode("overwrite").parquet(f"{states_path(target)}/{generation}/base")


def listing_states(spark: SparkSession, target: str) -> DataFrame | None:
    """States of all stored listings, level with every committed batch; None without a fact.

    The newest row of a listing counts. A batch commits to the fact first, so one cut
    short before its states were added is caught up here; adding one twice changes nothing. A fact without states (after
    a first load) gets them from its rows, once.
    """
    if not table_exists(spark, target):
        return None
    generation, folders = _state_folders(spark, target)
    batch = last_stage(spark, f"{target}__staging")
    if not folders:
        _start_generation(read_table(spark, target), target, 1)
    elif batch and f"{states_path(target)}/{generation}/{batch}" not in folders:
        add_states(spark, target, batch)
    elif len(folders) > BATCHES_PER_GENERATION:
        _start_generation(spark.read.parquet(*folders), target, generation + 1)
    return _state_rows(spark.read.option("mergeSchema", "true").parquet(*_state_folders(spark, target)[1]))


def add_states(spark: SparkSession, target: str, batch: str) -> None:
    generation, _ = _state_folders(spark, target)
    _state_rows(read_table(spark, f"{target}__staging/{batch}/batch")).write.mode("overwrite").parquet(
        f"{states_path(target)}/{generation}/{batch}")


def load_cycles(spark: SparkSession, src: Sources, target: str, listings: DataFrame,
                as_of: dt.datetime, cycle_col: str | None = None,
                batch_id: str | None = None) -> dict:
    """One incremental load of the stored fact (one or several ordered cycles).

    Finishes a staged but uncommitted batch first, so the high-water mark is
    only ever raised by committed rows. The mark and each listing's previous
    state come from the states kept beside the fact, and the new listing versions
    are copied once, so a cycle costs in proportion to its batch. Rows are upserted
    on ``(listing_id, updated_at)``; only the touched day partitions are rewritten. Rows of
    several cycles are appended, and the newest cycle may go on in the next load: its further rows
    are compared with what was stored before it began.

    A missing target, or one whose first write was cut short, is written whole and once.
    """
    staging = f"{target}__staging"
    batch_id = batch_id or uuid.uuid4().hex[:12]
    if recorded_schema(spark, target) is None:
        replace_fact(spark, src, target, listings, as_of, cycle_col)
        write_marker(spark, f"{staging}/{batch_id}/_COMMITTED", {"days": None})
        return {"days": None}
    replay_pending(spark, staging, target)
    states, mark = listing_states(spark, target), None
    if states is not None:
        before = states
        if cycle_col:
            first = listings.agg(F.min(cycle_col).cast("long")).first()[0]
            before = states.where(F.col("load_cycle").isNull() | (F.col("load_cycle") < F.lit(first)))
        mark = before.agg(F.max("updated_at")).first()[0]
        write_table(newer_than(listings, mark), f"{staging}/{batch_id}/listings")
        listings = read_table(spark, f"{staging}/{batch_id}/listings")
    facts = build_cycles(src, listings, states, mark, cycle_col)
    keyed = with_surrogate_keys(spark, facts, src, as_of, laid_out=True)
    if cycle_col and states is not None:
        # A part of a day can bring a version that another part brought before; both stay, as in a whole day.
        append_partitioned(spark, keyed, target, FACT_PARTITION_TS, staging, FACT_CLUSTER, batch_id,
                           laid_out=True, noted=[*FACT_KEYS, *STATE_COLUMNS, "load_cycle"])
        info = {"days": None}
    else:
        info = upsert_partitioned(spark, keyed, target, FACT_KEYS, FACT_PARTITION_TS, staging,
                                  FACT_CLUSTER, batch_id, laid_out=True)
    if states is not None:
        add_states(spark, target, batch_id)
    return info


def replace_fact(spark: SparkSession, src: Sources, target: str, listings: DataFrame,
                 as_of: dt.datetime, cycle_col: str | None = None) -> None:
    """Write the whole fact as a first load of ``listings``, replacing every day partition.

    Batches staged before are void: the next load must not add them again.
    """
    keyed = with_surrogate_keys(spark, build_cycles(src, listings, cycle_col=cycle_col), src, as_of, laid_out=True)
    void_stages(spark, f"{target}__staging")
    write_partitioned(keyed, target, FACT_PARTITION_TS, laid_out=True)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- jobs

def fct_listing_first_load(spark: SparkSession, source_dir: str,
                           as_of: dt.datetime | None = None,
                           target: str | None = None) -> DataFrame:
    """First load of the listing fact into an empty (or missing) table; returns the stored rows."""
    src = open_sources(spark, source_dir)
    as_of = as_of or extraction_as_of(src["listings"])
    target = target or new_work_dir(spark, "fct_listing") + "/fct_listing"
    load_cycles(spark, src, target, src["listings"], as_of)
    return read_fact(spark, target)


def fct_listing_full_refresh(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime | None = None,
                             target: str | None = None) -> DataFrame:
    """Rebuild the fact from scratch over the current tables, discarding history."""
    src = open_sources(spark, source_dir)
    as_of = as_of or extraction_as_of(src["listings"])
    target = target or new_work_dir(spark, "fct_listing") + "/fct_listing"
    replace_fact(spark, src, target, src["listings"], as_of)
    return read_fact(spark, target)


def store_listing_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing updates per store and event kind, from a first load of the fact."""
    facts = first_load_rows(open_sources(spark, source_dir))
    return (facts.groupBy("store_nk", "event_type", "event_action")
            .agg(F.count(F.lit(1)).alias("updates")))


def daily_listing_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing updates per day of ``updated_at`` and event kind, from a first load."""
    facts = first_load_rows(open_sources(spark, source_dir))
    return (facts.groupBy(F.to_date("updated_at").alias("day"), "event_type", "event_action")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count_if(F.col("is_active")).alias("active_updates"),
                 F.countDistinct("listing_id").alias("distinct_listings")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FCT_LISTING_FIRST_LOAD_SQL = f"""
WITH rollups AS ({PRODUCT_ROLLUPS_SQL}),
primary_taxon AS ({LISTING_PRIMARY_TAXON_SQL}),
live AS (SELECT id, store_id, vendor_id FROM products WHERE deleted_at IS NULL),
versions AS (SELECT id, count(*) AS n FROM products GROUP BY id),
base AS (
  SELECT l.*, live.store_id AS store_nk, live.vendor_id AS vendor_nk,
         unnest(range(coalesce(v.n, 1))) AS copy_no
  FROM listings l LEFT JOIN live ON live.id = l.product_id
  LEFT JOIN versions v ON v.id = l.product_id
), attrs AS (
  SELECT b.id AS listing_id, b.product_id AS product_nk, r.variant_nk, b.store_nk, b.vendor_nk,
         b.website_id AS website_nk, pt.taxon_nk, r.stock_location_nk,
         CAST(strftime(b.created_at, '%Y%m%d') AS BIGINT) AS created_date_nk,
         CAST(coalesce(r.stock_quantity, 0) AS BIGINT) AS stock_quantity,
         CAST(coalesce(r.price, 0) AS DECIMAL(38,9)) AS price, r.currency,
         b.approved, b.published, coalesce(b.approved AND b.published, false) AS is_active,
         coalesce(r.stock_quantity, 0) > 0 AS has_stock, b.created_at, b.updated_at
  FROM base b LEFT JOIN rollups r ON r.product_id = b.product_id
  LEFT JOIN primary_taxon pt ON pt.listing_id = b.id
)
SELECT *,
  CASE WHEN stock_quantity <> 0 THEN 'stock' WHEN price <> 0 THEN 'price'
       ELSE 'listing' END AS event_type,
  CASE WHEN stock_quantity > 0 THEN 'update-inc' WHEN stock_quantity < 0 THEN 'update-dec'
       WHEN price > 0 THEN 'update-inc' WHEN price < 0 THEN 'update-dec'
       WHEN is_active THEN 'published' ELSE 'create' END AS event_action
FROM attrs
"""

STORE_LISTING_EVENT_COUNTS_SQL = f"""
SELECT store_nk, event_type, event_action, count(*) AS updates
FROM ({FCT_LISTING_FIRST_LOAD_SQL}) GROUP BY ALL
"""

DAILY_LISTING_EVENT_COUNTS_SQL = f"""
SELECT CAST(updated_at AS DATE) AS day, event_type, event_action, count(*) AS updates,
       count(*) FILTER (WHERE is_active) AS active_updates,
       count(DISTINCT listing_id) AS distinct_listings
FROM ({FCT_LISTING_FIRST_LOAD_SQL}) GROUP BY ALL
"""
