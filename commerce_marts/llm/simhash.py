"""Near duplicates by SimHash: fingerprints within a few bits, found by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpointed
from .tables import read_corpus

SEED = 42
HALF = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of non-space characters with A-Z in lower case. A bit is set if more
    than half of the shingle hashes have it. A text with fewer words than a shingle is
    hashed as a whole; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    first = (ends - lengths + 1)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (bigint) of every row; NULL texts count as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])

    return rows.mapInArrow(run, "id long, fingerprint long")


def ball(half: Column, radius: int) -> Column:
    """All values of a half within ``radius`` bits of it, itself included."""
    values = F.array(half)
    for _ in range(radius):
        flipped = F.transform(values, lambda v: F.transform(
            F.sequence(F.lit(0), F.lit(HALF - 1)),
            lambda bit: v.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))))
        values = F.array_distinct(F.concat(values, F.flatten(flipped)))
    return values


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds each ``fingerprint`` once. If two fingerprints differ in at most d
    bits, then either their upper halves differ in at most d // 2 bits, or their lower
    halves in at most (d - 1) // 2. So upper halves are looked up in a ball of the first
    radius and lower halves in one of the second, in one table keyed by half and value,
    and each match is verified on all 64 bits inside the join. Hot values are split by
    adaptive execution, and only verified links leave the join.
    """
    upper = F.shiftrightunsigned("fingerprint", HALF)
    lower = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))

    def keys(high: Column, low: Column) -> Column:
        return F.explode_outer(F.concat(
            F.transform(high, lambda v: F.struct(F.lit(0).alias("half"), v.alias("value"))),
            F.transform(low, lambda v: F.struct(F.lit(1).alias("half"), v.alias("value")))))

    table = prints.select(F.col("fingerprint").alias("b"), keys(F.array(upper), F.array(lower)).alias("key"))
    around_lower = ball(lower, (max_distance - 1) // 2) if max_distance else F.array().cast("array<bigint>")
    probes = prints.select(F.col("fingerprint").alias("a"),
                           keys(ball(upper, max_distance // 2), around_lower).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.select("a", "key.*").join(
        table.select("b", "key.*").withColumnsRenamed({"half": "half_b", "value": "value_b"}),
        (F.col("half") == F.col("half_b")) & (F.col("value") == F.col("value_b"))
        & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of few bits.

    Returns one row per input row: ``id``, ``fingerprint`` and ``component``, the
    smallest id that can be reached, the row's own included. Equal fingerprints are
    linked, those of empty texts too; copies are folded into one fingerprint before the
    search. Ids must be integers; a NULL id gets its fingerprint's component.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    labels = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    grouped = classes.join(labels, classes["fingerprint"] == labels["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("smallest"))
    of_print = grouped.join(smallest, "component").select("fingerprint", "smallest")
    return prints.join(of_print, "fingerprint").select(
        "id", "fingerprint", F.col("smallest").alias("component"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_corpus(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
