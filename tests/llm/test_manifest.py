"""The manifest and its proofs against a plain tree, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import manifest
from commerce_marts.llm.manifest import document_proofs, manifest_proofs, row_hash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_of(row):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(digests):
    """The root, and for each leaf the digests before and after it on every level."""
    ways, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        starts = range(0, len(digests), 3)
        for i in starts:
            run = digests[i:i + 3]
            for k in range(len(run)):
                for leaf in owners[i + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        digests, owners = [digest("".join(digests[i:i + 3])) for i in starts], [sum(owners[i:i + 3], []) for i in starts]
    return digests[0], ways


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots, found = [], []
    for name in names:
        group = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, hash_of(r)))
        subroot, ways = tree([hash_of(r) for r in group])
        subroots.append(subroot)
        found.append((group, ways))
    root, tops = tree(subroots)
    out = []
    for (group, ways), subroot, top in zip(found, subroots, tops):
        for row, way in zip(group, ways):
            out.append((row["doc_id"], hash_of(row), subroot, root, digest("".join(a + b for a, b in way + top))))
    return sorted(out, key=str)


@pytest.mark.parametrize("span", [1, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, span):
    """With a span of one level the trees take several steps; sizes include one, and one left over."""
    monkeypatch.setattr(manifest, "SPAN", span)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** span)
    dice = random.Random(3)
    rows = [(i, f"text\n{i}" if i % 7 else None, "en", dice.choice(["a", "b", "b", "b", "é", None]), i) for i in range(60)]
    rows += [(1000, "alone", None, "z", None), (5, "text\n5", "en", "b", 5), (5, "text\n5", "en", "b", 5), (None, "", "", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"leaf": F.lit(1), "root": F.lit("x"), "place": F.lit(2)})
    leaf = row_hash(*map(F.col, FIELDS))
    altered = F.when(F.col("doc_id") % 3 == 0, row_hash(F.lit("other"))).otherwise(leaf)
    got = manifest_proofs(docs, leaf, altered).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected([r.asDict() for r in docs.collect()])
    for r in got:
        intact = r["id"] is None or r["id"] % 3 != 0
        assert r["verified"] == intact == (r["folded_root"] == r["root"])


def test_an_empty_dataset_has_no_proofs(spark):
    leaf = row_hash(F.col("doc_id"))
    assert manifest_proofs(spark.createDataFrame([], DOCS), leaf, leaf).count() == 0


def test_lost_line_breaks_are_noticed(spark, tmp_path):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(["a\nb", "ab", None, "a\n", "", "x\ny"] * 3)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    import zlib
    got = {r["doc_id"]: r["verified"] for r in document_proofs(spark, str(tmp_path)).collect()}
    assert got == {r[0]: not ("\n" in (r[1] or "") and zlib.crc32(str(r[0]).encode()) % 2 == 0) for r in rows}
