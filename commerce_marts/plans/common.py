"""Helpers shared by the jobs: run time stamps and output locations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_settings, new_work_dir
from ..sources.readers import Sources, read_table
from ..sources.sinks import write_partitioned, write_table


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    apply_settings(spark)
    return Sources(spark, source_dir)


def extraction_as_of(*frames: DataFrame, col: str = "_airbyte_extracted_at") -> dt.datetime:
    """Newest extraction time across the inputs: the default ``as_of`` of a build.

    Stamping rebuilt rows with the data's own as-of time (rather than the wall
    clock) makes a rebuild of the same inputs reproduce the same table.
    """
    parts = [f.select(F.max(col).alias("m")) for f in frames]
    value = reduce(lambda a, b: a.unionByName(b), parts).agg(F.max("m")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_dir(spark, name) + "/" + name


def replace_and_read(spark: SparkSession, df: DataFrame, path: str,
                     cluster_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    write_table(df, path, cluster_by)
    return read_table(spark, path, merge_schema=False)


def replace_partitioned_and_read(spark: SparkSession, df: DataFrame, path: str, ts_col: str,
                                 cluster_by: list[str] | None = None) -> DataFrame:
    write_partitioned(df, path, ts_col, cluster_by)
    stored = read_table(spark, path, merge_schema=False)
    return stored.select(*df.columns)
