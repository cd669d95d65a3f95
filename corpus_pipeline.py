"""From raw documents to a training mix: five filters, each written before the next one reads.

The stages drop toxic documents, then lines that a source repeats on its pages, then
near copies, then documents that hold benchmark items; what is left is mixed to weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.decontamination import drop_leaking
from commerce_marts.llm.line_dedup import drop_site_boilerplate, further_copies
from commerce_marts.llm.mixing import mixed_texts, plan_mix
from commerce_marts.llm.simhash import near_duplicates
from commerce_marts.llm.tables import read_corpus, stored
from commerce_marts.llm.toxicity import score_toxicity

TOXIC_FROM = 0.3


def without_ids(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows without an id stay."""
    return docs.join(stored(dropped.select(F.col("id").alias("doc_id")).distinct(), name), "doc_id", "left_anti") \
        .select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of ``TOXIC_FROM`` or more."""
    scores = score_toxicity(docs, read_corpus(spark, source_dir, "labels"))
    return without_ids(docs, scores.where(F.col("score") >= TOXIC_FROM), "toxic_ids")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that stand in more than a tenth of their source's documents.

    Copies are still among the documents. Within a source each group of near copies counts
    as one document, or the lines of a widely copied text would go from all its copies.
    """
    copies = further_copies(docs, "source")
    return drop_site_boilerplate(docs, "source", counted=without_ids(docs, copies, "further_copies")) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    return without_ids(docs, near_duplicates(docs).where("id <> component"), "near_copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, read_corpus(spark, source_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix: the words taken of each document, one row per pass over it."""
    return mixed_texts(docs, plan_mix(docs))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_boilerplate", drop_boilerplate),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the stored mix."""
    docs = read_corpus(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
