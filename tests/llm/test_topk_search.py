"""Search results against all inner products, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import topk_search
from commerce_marts.llm.topk_search import build_index, search_index, vector_neighbours

VECTORS = "id long, vector array<bigint>"


def nearest(rows, queries, k):
    width = max((len(v) for _, v in rows), default=0)
    ids, matrix = [i for i, _ in rows], np.array([v + [0] * (width - len(v)) for _, v in rows], object)
    found = []
    for i, v in queries:
        scores = matrix @ np.array((v + [0] * width)[:width], object)
        others = sorted((-s, j) for s, j in zip(scores, ids) if j != i)[:k]
        found += [(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [3, 8, 10 ** 6])
def test_search_equals_all_products(spark, monkeypatch, scale):
    """Small blocks, so that a task carries results on; few different values, so that scores tie."""
    monkeypatch.setattr(topk_search, "BLOCK", 64)
    monkeypatch.setattr(topk_search, "LOOK_AHEAD", 32)
    dice = np.random.default_rng(scale)
    rows = [(int(i), np.rint(dice.normal(0, scale, 12)).astype(int).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)] + [(2000, []), (2001, [5]), (2002, [0] * 12)]
    docs = spark.createDataFrame(rows, VECTORS).withColumns({"row": F.lit("x"), "ids": F.lit(1)}).repartition(3)
    queries = docs.where("id % 20 = 0")
    got = search_index(build_index(docs), queries, 7)
    assert sorted(map(tuple, got.collect())) == nearest(rows, [r for r in rows if r[0] % 20 == 0], 7)


def test_few_and_no_vectors(spark):
    rows = [(20, [1, 2]), (21, [3, 4]), (None, [9, 9]), (22, None)]
    docs = spark.createDataFrame(rows, VECTORS)
    index = build_index(docs)
    assert [tuple(r) for r in search_index(index, docs.where("id = 20")).collect()] == [(20, 1, 21, 11)]
    assert search_index(index, docs.limit(0)).count() == 0
    assert search_index(build_index(docs.limit(0)), docs).count() == 0


def test_unusable_embeddings_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (20, [float("nan"), 1.0]), (1, [0.26, 0.5]), (2, [1.0, None]), (3, [float("inf"), 0.0]),
            (40, None), (4, [-0.5, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_neighbours(spark, str(tmp_path))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 32 * 16 - 32), (0, 2, 4, -32 * 32)]
