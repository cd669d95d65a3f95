"""Hourly listing-update counts per storefront from listings read as a stream.

A row counts when ``updated_at`` is set and it was extracted at most 24 hours
after that update; later rows are dropped and counted in a side output. Each
micro-batch (``foreachBatch``):

1. writes its contribution, one row per (website, hour window, listing) with
   a count, into partitions (window day, batch) with a dynamic overwrite, so a
   replayed batch replaces its own rows and nothing is counted twice;
2. writes the number of rows it dropped as late to the side output;
3. records its progress (the newest extraction seen) in one small marker and
   emits the windows that closed during the batch: those whose end passed the
   24-hour lateness bound now but not before. Only those windows' days are
   read, so the cost of a batch does not grow with the stream's history.

The current result is the contributions summed per window: updates = rows,
listings = distinct listing ids (one contribution row per listing and window).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.readers import read_table
from ..sources.sinks import marker_exists, read_marker, write_marker
from ..sources.schemas import LISTINGS

LATENESS = dt.timedelta(hours=24)
WINDOW = dt.timedelta(hours=1)


def counted(batch: DataFrame) -> F.Column:
    lag_us = (F.unix_micros(F.col("_airbyte_extracted_at").cast("timestamp"))
              - F.unix_micros(F.col("updated_at").cast("timestamp")))
    return F.col("updated_at").isNotNull() & (lag_us <= int(LATENESS.total_seconds() * 1e6))


def window_totals(parts: DataFrame) -> DataFrame:
    per_listing = parts.groupBy("website_id", "window_start", "listing_id").agg(
        F.sum("rows").alias("rows"))
    return per_listing.groupBy("website_id", "window_start").agg(
        F.sum("rows").cast("long").alias("updates"),
        F.count(F.lit(1)).alias("listings")).select(
        "website_id", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "updates", "listings")


def apply_listing_batch(spark: SparkSession, batch: DataFrame, warehouse: str,
                        batch_id: int) -> None:
    parts_path = f"{warehouse}/hourly_parts"
    progress_path = f"{warehouse}/_hourly_progress"
    ok = counted(batch)
    window_start = F.date_trunc("hour", "updated_at").cast("timestamp_ntz")
    contrib = (batch.where(ok)
               .groupBy("website_id", window_start.alias("window_start"),
                        F.col("id").alias("listing_id"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("window_day", F.to_date("window_start"))
               .withColumn("batch", F.lit(batch_id)))
    # Partitioned by (window day, batch) and overwritten dynamically: a replayed batch
    # replaces exactly its own files, and closing windows reads only their days.
    (contrib.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day", "batch").parquet(parts_path))
    stats = batch.agg(F.count_if(~ok).alias("late_rows"),
                      F.max("_airbyte_extracted_at").alias("max_extracted")).first()
    (spark.createDataFrame([(batch_id, stats.late_rows)], "batch_id long, late_rows long")
     .write.mode("overwrite").parquet(f"{warehouse}/hourly_late/batch={batch_id}"))

    # Progress: the newest extraction seen before and after this batch. A replay of the
    # last recorded batch reuses its recorded starting point.
    before = None
    if marker_exists(spark, progress_path):
        rec = read_marker(spark, progress_path)
        before = rec["before"] if rec["batch"] == batch_id else rec["seen"]
        before = dt.datetime.fromisoformat(before) if before else None
    newest = stats.max_extracted
    seen = max([t for t in (before, newest) if t is not None], default=None)
    write_marker(spark, progress_path, {
        "batch": batch_id, "before": before.isoformat() if before else None,
        "seen": seen.isoformat() if seen else None})
    if seen is None:
        return
    # Windows that closed during this batch: their end passed the lateness bound now but
    # had not before. Bands of successive batches never overlap, so each window is
    # emitted once.
    horizon = seen - LATENESS - WINDOW
    floor = (before - LATENESS - WINDOW) if before else None
    band = F.col("window_start") <= F.lit(horizon).cast("timestamp_ntz")
    days = F.col("window_day") <= F.lit(horizon.date())
    if floor is not None:
        band = band & (F.col("window_start") > F.lit(floor).cast("timestamp_ntz"))
        days = days & (F.col("window_day") >= F.lit(floor.date()))
    parts = read_table(spark, parts_path).where(days).where(band)
    (window_totals(parts).write.mode("overwrite")
     .parquet(f"{warehouse}/hourly_closed/batch={batch_id}"))


def start_hourly_updates(spark: SparkSession, landing_dir: str, warehouse: str,
                         checkpoint_dir: str, available_now: bool = True,
                         processing_time: str = "5 minutes") -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_listing_batch(spark, batch, warehouse, batch_id)

    stream = spark.readStream.schema(LISTINGS).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_hourly_updates(spark: SparkSession, warehouse: str) -> DataFrame:
    """All windows with counted rows so far (closed and still open)."""
    return window_totals(read_table(spark, f"{warehouse}/hourly_parts"))


LISTING_UPDATES_HOURLY_SQL = """
SELECT website_id, date_trunc('hour', updated_at) AS window_start,
       date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS updates, count(DISTINCT id) AS listings
FROM listings
WHERE updated_at IS NOT NULL AND _airbyte_extracted_at - updated_at <= INTERVAL 24 HOUR
GROUP BY ALL
"""
