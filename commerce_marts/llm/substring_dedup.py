"""Repeated passages: fixed blocks anchor the search, and hits extend to maximal exact repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shards import (ANSWERED, ASKED, Words, bucket_bounds, from_planes, in_shards, packed, planes,
                     read_words)
from .tables import read_corpus

KEPT = "id long, n_words long, n_removed long, kept_text string"


def probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shard's different rolling blocks, how often each occurs, which it has at every
    rolling position, and where these start."""
    hashes, starts = words.rolling(block)
    keys, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return keys, counts, which, starts


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start earlier.

    Earlier means in a document of smaller id, or before in the same one. Each document
    is indexed by its non-overlapping blocks of half a window, of which any window holds
    one whole. All rolling blocks probe that index. Only windows around a hit are then
    compared as a whole, by 64-bit hash, to find which occurrence is first. The union of
    the later ones are the maximal repeats.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by
    one space, for every row. NULL, empty and shorter texts lose nothing. Rows that
    repeat an id are read one after the other, so a repeated row loses its long passages.
    """
    block = (window + 1) // 2
    texts, buckets = in_shards(docs, id_col, text_col)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        words = read_words(table)
        keys, _, which, starts = probes(words, block)
        anchored = np.zeros(len(keys), bool)
        anchored[which[words.place()[starts] % block == 0]] = True
        low, bounds = keys.astype(np.uint32), bucket_bounds(keys, buckets)
        return packed([(b, key[0].as_py(), low[i:j].tobytes(), np.packbits(anchored[i:j]).tobytes())
                       for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j], ASKED)

    def find_anchors(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]
        anchored = [np.unpackbits(np.frombuffer(e, np.uint8), count=len(k)).astype(bool)
                    for e, k in zip(table.column("extra").to_pylist(), asked)]
        _, which, counts = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        index = np.zeros(len(counts), bool)
        index[which[np.concatenate(anchored)]] = True
        hits = np.split((index & (counts > 1))[which], np.cumsum([len(k) for k in asked])[:-1])
        return packed([(s, key[0].as_py(), np.packbits(h).tobytes())
                       for s, h in zip(table.column("shard").to_pylist(), hits)], ANSWERED)

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = read_words(table)
        keys, counts, which, starts = probes(words, block)
        hit, bounds = counts > 1, bucket_bounds(keys, buckets)
        for b, answer in zip(answers.column("bucket").to_pylist(), answers.column("answer").to_pylist()):
            i, j = bounds[b:b + 2]
            hit[i:j] |= np.unpackbits(np.frombuffer(answer, np.uint8), count=j - i).astype(bool)
        hits_before = np.zeros(len(words.hashes) + 1, np.int64)
        hits_before[starts[hit[which]] + 1] = 1
        hits_before = np.cumsum(hits_before)
        hashes, begin = words.rolling(window)
        near = hits_before[begin + window - block + 1] > hits_before[begin]
        whole, first = np.unique(hashes[near], return_index=True)
        owner, bounds = words.ids[words.doc[begin[near][first]]], bucket_bounds(whole, buckets)
        return packed([(b, key[0].as_py(), whole[i:j].tobytes(), planes(owner[i:j]))
                       for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j], ASKED)

    def find_first(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        owner = np.concatenate([from_planes(e, np.int64) for e in table.column("extra").to_pylist()])
        keys = np.concatenate(asked)
        order = np.lexsort((owner, keys))
        later = np.zeros(len(keys), bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        parts = np.split(later, np.cumsum([len(k) for k in asked])[:-1])
        return packed([(s, key[0].as_py(), k[part].tobytes())
                       for s, k, part in zip(table.column("shard").to_pylist(), asked, parts) if part.any()],
                      ANSWERED)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = read_words(table)
        hashes, begin = words.rolling(window)
        elsewhere = np.frombuffer(b"".join(answers.column("answer").to_pylist()), np.uint64)
        repeated = np.ones(len(hashes), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        repeated |= np.isin(hashes, elsewhere)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, begin[repeated], 1)
        np.add.at(change, begin[repeated] + window, -1)
        removed = np.cumsum(change)[:-1] > 0
        ends = np.searchsorted(words.doc, np.arange(len(words.ids)), side="right")
        rows, start = [], 0
        for doc_id, text, end in zip(table.sort_by("id").column("id").to_pylist(), words.text, ends.tolist()):
            gone = removed[start:end]
            kept = [w for w, g in zip(text.split(), gone.tolist()) if not g]
            rows.append((doc_id, end - start, int(gone.sum()), b" ".join(kept).decode()))
            start = end
        return packed(rows, KEPT)

    def answer(asked: DataFrame, how) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(how, ANSWERED)

    def meet(answers: DataFrame, how, schema: str) -> DataFrame:
        return texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(how, schema)

    hits = answer(texts.groupBy("shard").applyInArrow(ask, ASKED), find_anchors)
    earlier = answer(meet(hits, extend, ASKED), find_first)
    return meet(earlier, cut, KEPT)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand in an earlier one."""
    kept = drop_repeated_passages(read_corpus(spark, source_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
