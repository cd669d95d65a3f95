"""Exact search for the vectors of greatest inner product, over an impact-ordered index.

The index holds the non-zero components of integer vectors as postings. In each block of vectors, postings
of similar size, their impact, form a segment. A search adds up segments from the greatest
impact down, and stops once what is left cannot bring more than a few vectors among
the best. Only these are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import top_per_group
from .tables import read_corpus, stored

#: Vectors in one block of the index, and queries in one block of theirs.
BLOCK = 4096
#: A search of a block stops when this share of its vectors or fewer can still be among the best.
FEW = 1 / 64
#: Vectors from which the least score of a block's best is estimated, from below.
LOOK_AHEAD = 1024
#: Pairs that are scored in full at a time.
PAIRS = 1 << 16

INDEX_SCHEMA = "ids binary, width int, segments array<struct<places: binary, values: binary>>"
QUERY_SCHEMA = "rows binary, ids binary, width int, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector holds finite numbers only; NULL for a NULL vector."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(1, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, BLOCK) for batch in batches for start in range(0, len(batch), BLOCK))


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors: its postings in segments of falling impact.

    The impact of a component is its size in bits. A posting's place is its vector's
    number in the block times the vectors' width, plus its dimension.
    """
    for block in _blocks(batches):
        matrix = _matrix(block["vector"])
        impacts = np.frexp(np.abs(matrix).astype(float))[1]
        segments = []
        for impact in sorted(set(impacts[matrix != 0].tolist()), reverse=True):
            places = np.flatnonzero((impacts == impact) & (matrix != 0))
            segments.append({"places": places.astype(np.int32).tobytes(), "values": matrix.flat[places].tobytes()})
        yield pa.RecordBatch.from_pydict({
            "ids": [block["id"].to_numpy().tobytes()], "width": pa.array([matrix.shape[1]], pa.int32()),
            "segments": pa.array([segments], pa.list_(pa.struct([("places", pa.binary()), ("values", pa.binary())])))})


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        matrix = _matrix(block["vector"])
        yield pa.RecordBatch.from_pydict({
            "rows": [block["row"].to_numpy().tobytes()], "ids": [block["id"].to_numpy().tobytes()],
            "width": pa.array([matrix.shape[1]], pa.int32()), "vectors": [matrix.tobytes()]})


class Best:
    """The best ``k`` vectors found so far for each query of a block."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, k: int):
        self.rows, self.ids, self.k = rows, ids, k
        self.floor = np.full(len(ids), -np.inf)
        self.query, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        """Take in scored pairs; of equal scores the smaller id is better."""
        query, found, score = (np.concatenate(p) for p in (
            (self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[rank < self.k]
        self.query, self.found, self.score = query[kept], found[kept], score[kept]
        last = order[rank == self.k - 1]
        self.floor[query[last]] = score[last]


def _search_block(queries: np.ndarray, best: Best, ids: np.ndarray, width: int, segments: list) -> None:
    """Find the vectors of one index block that belong to the ``best`` of the ``queries``."""
    vectors = np.zeros((len(ids), width), np.int64)
    parts = [(np.frombuffer(s["places"], np.int32), np.frombuffer(s["values"], np.int64)) for s in segments]
    for places, values in parts:
        vectors.flat[places] = values
    shared = min(width, queries.shape[1])
    queries, vectors = queries[:, :shared], vectors[:, :shared]
    # No score is greater than this; up to 2 ** 24 single precision adds whole numbers exactly.
    limit = float(np.abs(queries).max(initial=0)) * np.abs(vectors).max(initial=0) * shared
    kind = np.float32 if limit < 2 ** 24 else np.float64
    asked = queries.astype(kind)
    lengths = np.sqrt((asked.astype(float) ** 2).sum(axis=1))
    left = (vectors.astype(float) ** 2).sum(axis=1)
    scores = np.zeros((len(queries), len(ids)), kind)
    other = best.ids[:, None] != ids if np.isin(best.ids, ids).any() else None
    possible = np.ones(scores.shape, bool)
    for places, values in parts:
        segment = np.zeros((len(ids), width), kind)
        segment.flat[places] = values
        segment = segment[:, :shared]
        scores += asked @ segment.T
        left = np.maximum(left - (segment.astype(float) ** 2).sum(axis=1), 0)
        # The postings left add at most the product of both lengths (Cauchy-Schwarz), and rounding a little.
        open_ = np.outer(lengths, np.sqrt(left)).astype(kind) * kind(1.0001) + kind(limit * 2 ** -40)
        floor = best.floor
        ahead = slice(0, LOOK_AHEAD)
        least = scores[:, ahead] - open_[:, ahead]
        if other is not None:
            least[~other[:, ahead]] = -np.inf
        if least.shape[1] >= best.k:
            floor = np.maximum(floor, -np.partition(-least, best.k - 1, axis=1)[:, best.k - 1])
        possible = scores + open_ >= floor[:, None]
        if np.count_nonzero(possible) <= FEW * possible.size:
            break
    if other is not None:
        possible &= other
    query, found = np.nonzero(possible)
    exact = [np.einsum("ij,ij->i", queries[query[i:i + PAIRS]], vectors[found[i:i + PAIRS]])
             for i in range(0, len(query), PAIRS)]
    best.add(query, ids[found], np.concatenate(exact) if exact else np.zeros(0, np.int64))


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search every index block for every query block beside it, and give each query's best of the task."""
        bests: dict[bytes, Best] = {}
        for batch in batches:
            for pair in range(len(batch)):
                row = {c: batch[c][pair].as_py() for c in batch.schema.names}
                if row["query_rows"] not in bests:
                    bests[row["query_rows"]] = Best(np.frombuffer(row["query_rows"], np.int64),
                                                    np.frombuffer(row["query_ids"], np.int64), k)
                _search_block(np.frombuffer(row["vectors"], np.int64).reshape(-1, row["query_width"]),
                              bests[row["query_rows"]], np.frombuffer(row["ids"], np.int64), row["width"],
                              row["segments"])
        for best in bests.values():
            yield pa.RecordBatch.from_pydict({
                "query_row": best.rows[best.query], "query_id": best.ids[best.query],
                "id": best.found, "score": best.score})
    return search


def build_index(vectors: DataFrame, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """Store the impact-ordered index of integer vectors, one row per block of ``BLOCK`` vectors.

    Rows without an id or vector are left out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    return stored(rows.where("id IS NOT NULL AND vector IS NOT NULL").mapInArrow(_index_blocks, INDEX_SCHEMA),
                  "impact_index")


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "id",
                 vector_col: str = "vector") -> DataFrame:
    """The ``k`` indexed vectors of greatest inner product with each query, all of them if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; of equal scores the smaller id comes
    first. A vector with the query's own id is not found. Shorter vectors count as filled with zeros, and queries
    that share an id are searched each for itself. Scores must fit 64 bits.

    Blocks of queries meet blocks of the index. Queries are broadcast while their stored size is below Spark's
    threshold; otherwise each task reads one part of both. A task carries each query's best from
    block to block and returns ``k`` rows per query, however many vectors it has seen.
    """
    asked = queries.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<bigint>").alias("vector")) \
        .where("id IS NOT NULL AND vector IS NOT NULL")
    blocks = stored(asked.mapInArrow(_query_blocks, QUERY_SCHEMA), "query_blocks") \
        .withColumnsRenamed({"rows": "query_rows", "ids": "query_ids", "width": "query_width"})
    found = index.crossJoin(blocks).mapInArrow(_searcher(k), "query_row long, query_id long, id long, score long")
    return top_per_group(found, ["query_row"], [F.desc("score"), F.asc("id")], k) \
        .select("query_id", "rank", "id", "score")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, in steps of 1/64, of every twentieth embedding."""
    embeddings = read_corpus(spark, source_dir, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    index = build_index(embeddings, "vec_id")
    return search_index(index, embeddings.where("vec_id % 20 = 0"), 20, "vec_id") \
        .withColumnRenamed("id", "vec_id")
