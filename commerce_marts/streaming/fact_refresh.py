"""Keep the listing fact current from listing files arriving as a stream.

Listing versions land as Parquet files (one drop per extraction day, in time
order). A Structured Streaming query picks up new files and hands each
micro-batch to :func:`load_cycles`: the batch's extraction days are applied as
ordered incremental cycles in one vectorised pass, exactly as if every day had
been its own batch. A day may also arrive in parts: until rows of a later day are loaded, its
rows are compared with the fact as it was before the day. Other tables are read as they stand at each batch, and
the lookup dimensions are refreshed inside the batch.

Progress lives in the stream checkpoint; each batch's fact upsert is staged
and committed under the batch id, so a batch replayed after a restart is
recognised and skipped, and a batch interrupted mid-commit is finished before
new work starts. Micro-batches run one at a time (``foreachBatch``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.common import extraction_as_of
from ..plans.dimensions import (dim_product_frame, dim_stock_locations_frame, dim_stores_frame,
                                dim_taxons_frame, dim_variants_frame, dim_vendors_frame, dim_websites_frame)
from ..plans.listing_fact import load_cycles
from ..sources.readers import Sources
from ..sources.schemas import LISTINGS
from ..sources.sinks import marker_exists, replay_pending, write_table


def refresh_lookup_dimensions(src: Sources, warehouse: str, as_of: dt.datetime) -> None:
    """Rewrite the dimensions the fact's keys resolve against."""
    write_table(dim_vendors_frame(src["merchants"]), f"{warehouse}/dim_vendors")
    write_table(dim_websites_frame(src["websites"]), f"{warehouse}/dim_websites")
    write_table(dim_stock_locations_frame(src["stock_locations"]),
                f"{warehouse}/dim_stock_locations")
    write_table(dim_taxons_frame(src["taxons"]), f"{warehouse}/dim_taxons")
    write_table(dim_product_frame(src["products"]), f"{warehouse}/dim_product")
    write_table(dim_variants_frame(src["variants"]), f"{warehouse}/dim_variants")
    write_table(dim_stores_frame(src["shop_orders"], src["products"], as_of),
                f"{warehouse}/dim_stores", ["store_nk"])


def extraction_day_cycle(batch: DataFrame) -> DataFrame:
    """Number each row's extraction day so days apply in ascending order."""
    return batch.withColumn("_extract_day", F.unix_date(F.to_date("_airbyte_extracted_at")))


def start_fact_refresh(spark: SparkSession, source_dir: str, landing_dir: str, warehouse: str,
                       checkpoint_dir: str, as_of: dt.datetime | None = None,
                       available_now: bool = True,
                       processing_time: str = "5 minutes") -> StreamingQuery:
    """Start the refresh stream from ``landing_dir`` into ``warehouse/fct_listing``.

    ``available_now`` processes what has landed and stops (scheduled runs and
    tests); otherwise the stream triggers every ``processing_time``.
    """
    target = f"{warehouse}/fct_listing"
    staging = f"{target}__staging"

    def process(batch: DataFrame, batch_id: int) -> None:
        if marker_exists(spark, f"{staging}/epoch-{batch_id}/_COMMITTED"):
            return
        replay_pending(spark, staging, target)
        if marker_exists(spark, f"{staging}/epoch-{batch_id}/_COMMITTED"):
            return
        src = Sources(spark, source_dir)
        stamp = as_of or extraction_as_of(batch)
        refresh_lookup_dimensions(src, warehouse, stamp)
        load_cycles(spark, src, target, extraction_day_cycle(batch), stamp,
                    cycle_col="_extract_day", batch_id=f"epoch-{batch_id}")

    stream = spark.readStream.schema(LISTINGS).parquet(landing_dir)
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
