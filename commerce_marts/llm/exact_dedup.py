"""Exact duplicates: rows grouped by a 128-bit digest of their text, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .tables import read_corpus, text_or_empty


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Find the rows that hold the same text and the one of each group that stays.

    Texts are grouped by their MD5 digest. The group's least and greatest text are
    computed along with its size, so equal ends prove that every member has the same
    bytes; a digest shared by different texts is regrouped by the text itself. All of
    this is partial aggregation, so a text copied into a third of all rows reaches the
    shuffle once per task.

    ``keep`` is ``"smallest"`` or ``"largest"`` id. Returns one row per input row:
    the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. NULL texts count
    as empty and empty texts are equal to each other. Rows that repeat an id count
    separately in ``group_size``; a NULL id stays only where its group has no other.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")) \
        .withColumn("digest", F.unhex(F.md5("text")))
    groups = checkpointed(rows.groupBy("digest").agg(
        best("id").alias("keep_id"), F.count("*").alias("group_size"),
        (F.min("text") == F.max("text")).alias("same_bytes")))

    def members(rows: DataFrame, classes: DataFrame, on: list[str]) -> DataFrame:
        return rows.join(classes, on).select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    hashed = rows.withColumn("text_sha256", F.sha2("text", 256))
    result = members(hashed.drop("text"), groups.where("same_bytes"), ["digest"])
    collisions = groups.where("not same_bytes").select("digest")
    if collisions.isEmpty():
        return result
    apart = hashed.join(collisions, "digest", "left_semi")
    classes = apart.groupBy("digest", "text").agg(best("id").alias("keep_id"),
                                                  F.count("*").alias("group_size"))
    return result.unionByName(members(apart, classes, ["digest", "text"]))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies among all documents; of equal texts the newest (largest) id stays."""
    return exact_duplicates(read_corpus(spark, source_dir, "documents"), keep="largest")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
