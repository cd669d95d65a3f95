"""Table sinks: full replacement, day partitions, clustering and key upserts.

Tables are Parquet folders. Day-partitioned tables carry a ``<ts>_day`` date
column used as the directory partition, so filters on the day prune folders.
Upserts rewrite only the touched day partitions (dynamic partition overwrite)
after staging the merged rows, because a job must never read the partitions it
is overwriting.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .readers import read_table, record_schema, recorded_schema, table_exists

#: Folder name of the partition that holds NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: File in a staging folder that names its newest batch.
PROGRESS_FILE = "_LAST"
#: Hashed keys are hex text, half of which an entropy coder saves and the default codec does not.
CODEC = "zstd"


def day_column(ts_col: str) -> str:
    return f"{ts_col}_day"


def clustered(df: DataFrame, cols: list[str], partition_col: str | None = None) -> DataFrame:
    """Lay rows out so close keys share files (range partitions, sorted within).

    The partition column goes first so each task writes few day folders; the
    sort makes Parquet min/max statistics selective on the cluster keys.
    """
    keys = ([partition_col] if partition_col else []) + list(cols)
    return df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> None:
    """Replace a table (dimension or staging): a static overwrite of the folder."""
    out = clustered(df, cluster_by) if cluster_by else df
    out.write.mode("overwrite").option("compression", CODEC).parquet(path)
    record_schema(df.sparkSession, path, out.schema)


def write_partitioned(df: DataFrame, path: str, ts_col: str,
                      cluster_by: list[str] | None = None, laid_out: bool = False) -> None:
    """Replace a table partitioned by the calendar day of ``ts_col``, days without new rows too.

    Rows that are ``laid_out`` have their day column and come :func:`clustered` by it: they are not moved again.
    """
    day = day_column(ts_col)
    out = df if laid_out else clustered(df.withColumn(day, F.to_date(F.col(ts_col))), cluster_by or [], day)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
     .partitionBy(day).parquet(path))
    record_schema(df.sparkSession, path, out.schema)


def _touched_days(staged: DataFrame, day: str) -> list:
    # Bounded by the number of calendar days in one batch.
    return [r[0] for r in staged.select(day).distinct().collect()]


def partition_filter(day: str, days: list) -> Column:
    non_null = [d for d in days if d is not None]
    cond = F.col(day).isin(non_null) if non_null else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(day).isNull()
    return cond


def upsert_partitioned(spark: SparkSession, batch: DataFrame, target: str, keys: list[str],
                       ts_col: str, staging_root: str, cluster_by: list[str] | None = None,
                       batch_id: str | None = None, laid_out: bool = False) -> dict:
    """Merge ``batch`` into a day-partitioned table on ``keys``.

    Rows of the target whose key appears in the batch are replaced and the rest
    of the batch is inserted. Only the days present in the batch are rewritten,
    which is exact when the key determines the day (the key includes
    ``ts_col``). New columns are appended; old rows read them as NULL.

    Steps, each restartable:
      1. the batch is written to ``staging_root/<id>/batch`` (the job that
         computed it may read the target, so it must finish first);
      2. of the touched days that the target has, its rows minus replaced keys, plus
         the batch, are written to ``staging_root/<id>/merged``;
      3. the merged rows overwrite just those day partitions of the target, and
         days new to it are filled from the staged batch;
      4. a commit marker is written. :func:`replay_pending` finishes any batch
         with step 1 done but no marker before new work starts.

    A batch that is ``laid_out``, see :func:`write_partitioned`, fills new days without being moved again.
    """
    replay_pending(spark, staging_root, target)
    day = day_column(ts_col)
    batch_id = batch_id or uuid.uuid4().hex[:12]
    stage = f"{staging_root}/{batch_id}"
    batch.withColumn(day, F.to_date(F.col(ts_col))).write.mode("overwrite").option("compression", CODEC).parquet(
        f"{stage}/batch")
    _mark_staged(spark, stage, {"keys": keys, "ts_col": ts_col, "cluster_by": cluster_by or [], "laid_out": laid_out})
    return _merge_staged(spark, stage, target, keys, ts_col, cluster_by or [], laid_out)


def _merge_staged(spark: SparkSession, stage: str, target: str, keys: list[str],
                  ts_col: str, cluster_by: list[str], laid_out: bool = False) -> dict:
    day = day_column(ts_col)
    staged = read_table(spark, f"{stage}/batch")

    def fill(rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(day).parquet(target))

    if table_exists(spark, target):
        days = _touched_days(staged, day)
        if not days:
            _write_marker(spark, f"{stage}/_COMMITTED", {"days": 0})
            return {"days": 0}
        current = read_table(spark, target).where(partition_filter(day, days))
        # NULL keys match too, or a replayed batch would add its rows a second time.
        replaced = staged.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        kept = current.join(replaced, reduce(and_, [
            F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]), "left_anti")
        schema = kept.unionByName(staged, allowMissingColumns=True).schema
        held = _touched_days(current, day)
        in_held = F.coalesce(partition_filter(day, held), F.lit(False))
        if held:
            # The merged rows are staged too: the target's partitions cannot be
            # read by the job that overwrites them.
            merged = kept.unionByName(staged.where(in_held), allowMissingColumns=True)
            clustered(merged, cluster_by, day).write.mode("overwrite").option("compression", CODEC) \
                .parquet(f"{stage}/merged")
            fill(read_table(spark, f"{stage}/merged"))
        new = staged.where(~in_held)
    else:
        # Nothing stored yet: the staged batch is the whole new table.
        days, new, schema = None, staged, staged.schema
    fill(new if laid_out else clustered(new, cluster_by, day))
    record_schema(spark, target, schema)
    info = {"days": len(days) if days is not None else None}
    _write_marker(spark, f"{stage}/_COMMITTED", info)
    return info


def append_partitioned(spark: SparkSession, batch: DataFrame, target: str, ts_col: str, staging_root: str,
                       cluster_by: list[str], batch_id: str | None = None, laid_out: bool = False,
                       noted: Sequence[str] = ()) -> None:
    """Add ``batch`` to a day-partitioned table, also beside equal rows, without rewriting a stored file.

    The batch's files are staged whole, then each is moved into its day's folder. A file keeps its
    name, so a move that was interrupted is finished by :func:`replay_pending` and no row
    is lost or stored twice. Columns new to the table read as NULL in its older rows. The columns
    ``noted`` also stay in the stage, under ``batch``: after the move nothing else tells the batch's rows.
    """
    replay_pending(spark, staging_root, target)
    day = day_column(ts_col)
    stage = f"{staging_root}/{batch_id or uuid.uuid4().hex[:12]}"
    write_partitioned(batch, f"{stage}/files", ts_col, cluster_by, laid_out)
    if noted:
        write_table(read_table(spark, f"{stage}/files").select(*noted), f"{stage}/batch")
    _mark_staged(spark, stage, {"kind": "append"})
    _move_in(spark, stage, target)


def _move_in(spark: SparkSession, stage: str, target: str) -> None:
    fs, jvm = _fs(spark, target)
    root = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{stage}/files")).toString()
    files = fs.listFiles(jvm.org.apache.hadoop.fs.Path(root), True)
    while files.hasNext():
        file = files.next().getPath()
        place = jvm.org.apache.hadoop.fs.Path(f"{target}{file.toString()[len(root):]}")
        if file.getName().endswith(".parquet") and not fs.exists(place):
            fs.mkdirs(place.getParent())
            if not fs.rename(file, place):
                raise OSError(f"cannot move {file} to {place}")
    held = read_table(spark, target).schema
    added = recorded_schema(spark, f"{stage}/files")
    record_schema(spark, target, T.StructType(held.fields + [f for f in added if f.name not in held.names]))
    _write_marker(spark, f"{stage}/_COMMITTED", {"kind": "append"})


def last_stage(spark: SparkSession, staging_root: str) -> str | None:
    """Name of the newest staged batch, from one small file, however many batches came before."""
    progress = f"{staging_root}/{PROGRESS_FILE}"
    return _read_marker(spark, progress)["stage"] if marker_exists(spark, progress) else None


def _mark_staged(spark: SparkSession, stage: str, meta: dict) -> None:
    root, name = stage.rsplit("/", 1)
    _write_marker(spark, f"{stage}/_STAGED", meta)
    _write_marker(spark, f"{root}/{PROGRESS_FILE}", {"stage": name})


def record_stage(spark: SparkSession, stage: str) -> None:
    """Name a batch whose rows are already in the table as the newest finished one."""
    _write_marker(spark, f"{stage}/_COMMITTED", {})
    _mark_staged(spark, stage, {})


def replay_pending(spark: SparkSession, staging_root: str, target: str) -> int:
    """Finish the newest staged batch if it is uncommitted.

    Every upsert does this first, so no older batch can be pending.
    """
    name = last_stage(spark, staging_root)
    if name is None or marker_exists(spark, f"{staging_root}/{name}/_COMMITTED"):
        return 0
    stage = f"{staging_root}/{name}"
    meta = _read_marker(spark, f"{stage}/_STAGED")
    if meta.get("kind") == "latest":
        _swap_in(spark, stage, target, meta["part_col"], meta.get("key"), meta.get("emptied", []))
    elif meta.get("kind") == "append":
        _move_in(spark, stage, target)
    else:
        _merge_staged(spark, stage, target, meta["keys"], meta["ts_col"], meta["cluster_by"],
                      meta.get("laid_out", False))
    return 1


def void_stages(spark: SparkSession, staging_root: str) -> None:
    """Forget the staged batches of a target that is rebuilt without them."""
    _write_marker(spark, f"{staging_root}/{PROGRESS_FILE}", {"stage": None})


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    fs, jvm = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path), True)
    out.write(bytearray(json.dumps(payload, default=str).encode("utf-8")))
    out.close()


def _read_marker(spark: SparkSession, path: str) -> dict:
    fs, jvm = _fs(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = "".join(iter(reader.readLine, None))
    reader.close()
    return json.loads(text)


def marker_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    _write_marker(spark, path, payload)


def read_marker(spark: SparkSession, path: str) -> dict:
    return _read_marker(spark, path)


def upsert_latest(spark: SparkSession, batch: DataFrame, target: str, key: str,
                  version_col: str, staging_root: str, part_col: str, part_expr,
                  batch_id: str | None = None, parts: Sequence | None = None) -> dict:
    """Merge a batch into a one-row-per-key table, newest ``version_col`` winning.

    A batch row replaces the stored row only when its version is strictly
    greater, so late or repeated batches change nothing and the result does not
    depend on batch order or repetition. The table is partitioned by
    ``part_col`` (computed by the Column ``part_expr``, e.g. a day or a hash
    bucket of the key). Only partitions that receive batch rows, or that hold
    the stored rows of batch keys, are rewritten. A caller that has found them already passes them
    as ``parts``, maybe with others; otherwise the batch is read once more to find them. The merged rows of those
    partitions are staged (a job cannot read partitions it overwrites), marked
    staged, then swapped in with a dynamic partition overwrite and marked
    committed; :func:`replay_pending` finishes a staged swap after a crash.
    """
    from ..operators.versions import latest_per_key

    replay_pending(spark, staging_root, target)
    batch_id = batch_id or uuid.uuid4().hex[:12]
    stage = f"{staging_root}/{batch_id}"
    if marker_exists(spark, f"{stage}/_COMMITTED"):
        return {"batch": batch_id, "replayed": True}
    newest = latest_per_key(batch, [key], [version_col]).withColumn(part_col, part_expr)
    if table_exists(spark, target):
        stored = read_table(spark, target)
        if parts is None:
            old_parts = stored.select(key, part_col).join(
                newest.select(key).distinct(), key, "left_semi").select(part_col)
            # Bounded by the number of partitions (days or hash buckets).
            parts = [r[0] for r in newest.select(part_col).union(old_parts).distinct().collect()]
        current = stored.where(partition_filter(part_col, parts))
        merged = latest_per_key(current.unionByName(newest, allowMissingColumns=True),
                                [key], [version_col])
    else:
        merged, parts = newest, []
    replace_partitions(spark, merged, parts, target, part_col, key, stage)
    return {"batch": batch_id}


def replace_partitions(spark: SparkSession, merged: DataFrame, parts: Sequence, target: str, part_col: str,
                       key: str, stage: str) -> None:
    """Make ``merged`` the whole content of the partitions ``parts`` of a table, by way of the folder ``stage``.

    The rows may come from these partitions themselves. Once staged, an interrupted swap is finished by
    :func:`replay_pending`. Partitions that ``merged`` has no rows for are emptied.
    """
    merged.write.mode("overwrite").parquet(f"{stage}/merged")
    filled = {r[0] for r in read_table(spark, f"{stage}/merged").select(part_col).distinct().collect()}
    emptied = [NULL_PARTITION if p is None else str(p) for p in parts if p not in filled]
    _mark_staged(spark, stage, {"kind": "latest", "part_col": part_col, "key": key, "emptied": emptied})
    _swap_in(spark, stage, target, part_col, key, emptied)


def _swap_in(spark: SparkSession, stage: str, target: str, part_col: str,
             key: str | None = None, emptied: Sequence[str] = ()) -> None:
    # Range partitions on (partition, key): each task writes few partition folders,
    # and one large partition still spreads over several tasks.
    merged = read_table(spark, f"{stage}/merged")
    merged = clustered(merged, [key] if key else [], part_col)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(target))
    # A dynamic overwrite leaves partitions alone that all rows have moved out of.
    nothing = merged.drop(part_col).limit(0)
    for value in emptied:
        nothing.write.mode("overwrite").parquet(f"{target}/{part_col}={value}")
    record_schema(spark, target, merged.schema)
    _write_marker(spark, f"{stage}/_COMMITTED", {"kind": "latest"})


def describe_table(spark: SparkSession, path: str, text: str, columns: dict[str, str]) -> None:
    """Store a table's description beside its data, and its columns' as comments of the recorded schema."""
    schema = read_table(spark, path).schema
    record_schema(spark, path, T.StructType([
        T.StructField(f.name, f.dataType, f.nullable, f.metadata | (
            {"comment": columns[f.name]} if f.name in columns else {})) for f in schema]))
    _write_marker(spark, f"{path}/_description.json", {"description": text})
