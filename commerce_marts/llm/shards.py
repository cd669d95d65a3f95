"""Questions that every document has about the whole corpus, asked in bulk.

Documents are dealt by id into shards of a bounded amount of text. To look something up
in the whole corpus, a shard sends each different key once to the key's bucket, packed
into one row per bucket. A bucket sees all shards' keys and answers in the same way. Hot
keys so reach a bucket at most once per shard, and texts are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 12_000_000
CHUNK_BYTES = 1_000_000

#: Odd multipliers of the hash functions (from the golden ratio and pi).
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x243F6A8885A308D3)
BYTES = np.random.default_rng(1).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

ASKED = "bucket int, shard int, keys binary, extra binary"
ANSWERED = "shard int, bucket int, answer binary"


def in_shards(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> tuple[DataFrame, int]:
    """``shard``, ``id``, ``text`` and ``more`` of every row, and how many shards (and buckets) there are."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[column.alias(name) for name, column in more.items()])
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = int(size // SHARD_BYTES) + 1
    return rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("shard"), "*"), n


@dataclass
class Words:
    """All words of a shard's texts in order of id: hashes, document numbers and bytes."""

    ids: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    text: list[bytes]

    def rolling(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words and where they start, within documents."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        sums = np.zeros(count, np.uint64)
        for i in range(n):
            sums = sums * STEP + self.hashes[i:i + count]
        starts = np.flatnonzero(self.doc[:count] == self.doc[n - 1:])
        return mixed(sums[starts]), starts

    def place(self) -> np.ndarray:
        """Each word's position in its document."""
        first = np.searchsorted(self.doc, np.arange(len(self.ids)))
        return np.arange(len(self.doc)) - first[self.doc]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * SPREAD
    return values ^ (values >> np.uint64(29))


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash for each run of bytes other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8))
    starts, lengths = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), STEP))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(BYTES[data[solid]] * powers[place], first))


def read_words(table: pa.Table, lower: bool = False) -> Words:
    """The words of a shard (``id``, ``text``); ``lower`` lower-cases A-Z."""
    table = table.sort_by("id")
    texts = [text.as_py().encode() for text in table.column("text")]
    texts = [text.lower() for text in texts] if lower else texts
    hashes, counts, at = [], [], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size < CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        hashes.append(hash_words(b"\n".join(texts[at:end])))
        counts += [len(text.split()) for text in texts[at:end]]
        at = end
    ids = table.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
    return Words(ids, np.concatenate([np.zeros(0, np.uint64), *hashes]),
                 np.repeat(np.arange(len(texts)), counts), texts)


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted 64-bit ``keys`` begins, and the end."""
    owners = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(owners, np.arange(buckets + 1).astype(np.uint64))


def planes(values: np.ndarray) -> bytes:
    """Bytes of ``values`` with equal places together, so that leading zeros compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def packed(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table with the columns of a Spark schema string."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(),
             "double": pa.float64(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})
