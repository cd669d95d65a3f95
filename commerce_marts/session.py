"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing),
# dynamic partition overwrite for upserts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Let rank filters up to this size run as partial limits before the shuffle
    # (top-k reports and bottom-k sketches).
    "spark.sql.optimizer.windowGroupLimitThreshold": "4096",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "commerce-marts") -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs.

    Master and shuffle partitions stay as submitted or configured unless given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A local file system lists day-partitioned tables faster on the driver
        # than through a parallel listing job (clusters keep the default).
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change at runtime
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store), and
    every written table, staging area and stream checkpoint lives under it.
    Only a local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="commerce-marts-")
    sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder that the session names."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/commerce_marts/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
