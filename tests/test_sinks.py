"""Table sinks: upserts replace keys, append new columns and leave other days alone."""

import datetime as dt
import tempfile
from pathlib import Path

from commerce_marts.sources.readers import read_table
from commerce_marts.sources.sinks import append_partitioned, upsert_latest, upsert_partitioned, write_partitioned
from pyspark.sql import functions as F

D1, D2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)


def test_upsert_appends_new_columns_and_keeps_other_days(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    first = spark.createDataFrame([(1, D1, 5), (2, D2, 6)], "k long, ts timestamp_ntz, a long")
    upsert_partitioned(spark, first, target, ["k", "ts"], "ts", target + "__s", ["k"])
    second = spark.createDataFrame([(2, D2, 7, "new"), (3, D2, 8, "x")],
                                   "k long, ts timestamp_ntz, a long, b string")
    upsert_partitioned(spark, second, target, ["k", "ts"], "ts", target + "__s", ["k"])
    rows = {r.k: (r.a, r.b) for r in read_table(spark, target).collect()}
    # Key 2 replaced, key 3 inserted, key 1 (another day) untouched and reading NULL for b.
    assert rows == {1: (5, None), 2: (7, "new"), 3: (8, "x")}


def test_upsert_merges_only_days_that_the_table_has(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    for batch, rows in (("a", [(1, D1), (2, D1), (3, None)]), ("b", [(2, D1), (4, D2), (5, D2), (3, None), (6, None)])):
        upsert_partitioned(spark, spark.createDataFrame([(*r, batch) for r in rows], "k long, ts timestamp_ntz, batch string"),
                           target, ["k", "ts"], "ts", target + "__s", ["k"], batch)
    rows = {r.k: r.batch for r in read_table(spark, target).collect()}
    assert rows == {1: "a", 2: "b", 3: "b", 4: "b", 5: "b", 6: "b"} and read_table(spark, target).count() == 6
    assert {r.k for r in spark.read.parquet(f"{target}__s/b/merged").collect()} == {1, 2, 3, 6}


def test_appended_batch_is_written_once(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    for batch in ("a", "b"):
        rows = spark.createDataFrame([(1, D1, batch), (2, D2, batch), (3, None, batch)], "k long, ts timestamp_ntz, batch string")
        append_partitioned(spark, rows, target, "ts", target + "__s", ["k"], batch, noted=["k"])
    assert sorted((r.k, r.batch) for r in read_table(spark, target).collect()) == [(k, b) for k in (1, 2, 3) for b in "ab"]
    # Beside the stored rows, the stage holds only what is noted of the batch.
    assert {tuple(spark.read.parquet(str(f.parent)).columns) for f in Path(target + "__s").rglob("*.parquet")} == {("k",)}


def test_latest_upsert_ignores_older_and_repeated_batches(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    new = spark.createDataFrame([(1, D2, "new")], "id long, v timestamp_ntz, s string")
    old = spark.createDataFrame([(1, D1, "old"), (2, D1, "two")],
                                "id long, v timestamp_ntz, s string")
    for batch in (new, old, new, old):
        upsert_latest(spark, batch, target, "id", "v", target + "__s", "bucket",
                      F.pmod(F.col("id"), F.lit(4)))
    rows = {r.id: r.s for r in read_table(spark, target).collect()}
    assert rows == {1: "new", 2: "two"}


def test_interrupted_swap_is_finished_before_the_next_batch(spark, monkeypatch):
    from commerce_marts.sources import sinks

    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    bucket = F.pmod(F.col("id"), F.lit(4))
    first = spark.createDataFrame([(1, D1, "a")], "id long, v timestamp_ntz, s string")
    upsert_latest(spark, first, target, "id", "v", target + "__s", "bucket", bucket)
    real_swap = sinks._swap_in

    def crash(*args, **kwargs):
        raise RuntimeError("simulated executor loss during the swap")

    monkeypatch.setattr(sinks, "_swap_in", crash)
    second = spark.createDataFrame([(1, D2, "b")], "id long, v timestamp_ntz, s string")
    try:
        upsert_latest(spark, second, target, "id", "v", target + "__s", "bucket", bucket)
    except RuntimeError:
        pass
    monkeypatch.setattr(sinks, "_swap_in", real_swap)
    third = spark.createDataFrame([(2, D1, "c")], "id long, v timestamp_ntz, s string")
    upsert_latest(spark, third, target, "id", "v", target + "__s", "bucket", bucket)
    rows = {r.id: r.s for r in read_table(spark, target).collect()}
    assert rows == {1: "b", 2: "c"}


def test_replaced_table_keeps_no_old_day(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    for k, day in ((1, D1), (2, D2)):
        write_partitioned(spark.createDataFrame([(k, day)], "k long, ts timestamp_ntz"), target, "ts")
    assert [r.k for r in read_table(spark, target).collect()] == [2]


def test_replayed_batch_with_null_keys_adds_nothing(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    batch = spark.createDataFrame([(1, None), (None, D1), (2, D2)], "k long, ts timestamp_ntz")
    for _ in range(2):
        upsert_partitioned(spark, batch, target, ["k", "ts"], "ts", target + "__s")
    assert read_table(spark, target).count() == 3


def test_row_that_moves_leaves_no_copy_in_its_old_partition(spark):
    target = tempfile.mkdtemp(prefix="sink-") + "/t"
    for version, day in ((D1, "2024-01-01"), (D2, "2024-02-01")):
        row = spark.createDataFrame([(1, version, day)], "id long, v timestamp_ntz, day_text string")
        upsert_latest(spark, row, target, "id", "v", target + "__s", "day", F.to_date("day_text"))
    assert [r.day_text for r in read_table(spark, target).collect()] == ["2024-02-01"]
