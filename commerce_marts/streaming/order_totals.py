"""Per-store daily order totals kept current while order versions stream in.

Each micro-batch (``foreachBatch``, one at a time):

1. finds the days the batch can change, those of its new versions and those of the stored
   versions they replace, and stores them: once the states are merged, they no longer tell;
2. merges the batch into the per-order state table (newest extraction wins,
   so older or repeated versions change nothing);
3. recomputes the totals of the touched days from the state table and replaces
   just those day partitions of the totals table, also with nothing.

A batch that is replayed after a stop goes on from the days it stored, and every later step gives
the same result again. Progress is kept in the stream checkpoint and the
per-order state in a table under the same shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.orders import order_totals_by_store_day
from ..sources.readers import read_table, table_exists
from ..sources.schemas import SHOP_ORDERS
from ..sources.sinks import marker_exists, partition_filter, replace_partitions, upsert_latest


def touched_days(spark: SparkSession, batch: DataFrame, state: str, path: str) -> list[dt.date | None]:
    """Days whose totals the batch can change, as first found: bounded by the number of calendar days."""
    if not marker_exists(spark, f"{path}/_SUCCESS"):
        days = batch.select(F.to_date("created_at").alias("day"))
        if table_exists(spark, state):
            stored = read_table(spark, state).select("id", F.col("created_at_day").alias("day"))
            days = days.union(stored.join(batch.select("id").distinct(), "id", "left_semi").select("day"))
        days.distinct().write.mode("overwrite").parquet(path)
    return [r[0] for r in spark.read.parquet(path).collect()]


def apply_order_batch(spark: SparkSession, batch: DataFrame, state: str, totals: str,
                      batch_id: str) -> None:
    touched = touched_days(spark, batch, state, f"{totals}__touched/{batch_id}")
    if not touched:
        return
    upsert_latest(spark, batch, state, "id", "_airbyte_extracted_at", f"{state}__staging",
                  "created_at_day", F.to_date("created_at"), batch_id=batch_id, parts=touched)
    current = read_table(spark, state).where(partition_filter("created_at_day", touched))
    replace_partitions(spark, order_totals_by_store_day(current), touched, totals, "day", "store_id",
                       f"{totals}__staging/{batch_id}")


def start_order_totals(spark: SparkSession, landing_dir: str, warehouse: str,
                       checkpoint_dir: str, available_now: bool = True,
                       processing_time: str = "5 minutes") -> StreamingQuery:
    state, totals = f"{warehouse}/orders_current", f"{warehouse}/store_daily_order_totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_order_batch(spark, batch, state, totals, f"epoch-{batch_id}")

    stream = spark.readStream.schema(SHOP_ORDERS).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, f"{warehouse}/store_daily_order_totals").select(
        "store_id", "day", "orders", "completed", "revenue", "item_count")
