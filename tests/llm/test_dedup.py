"""Exact, line, passage and near-duplicate removal against brute force on small made-up texts."""

import hashlib
import random

import xxhash

from commerce_marts.operators.components import connected_components
from commerce_marts.llm.exact_dedup import exact_duplicates
from commerce_marts.llm.line_dedup import drop_site_boilerplate, page_text
from commerce_marts.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from commerce_marts.llm.substring_dedup import drop_repeated_passages
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string"


def words(seed, n, kinds=300):
    dice = random.Random(seed)
    return [f"w{dice.randrange(kinds)}" for _ in range(n)]


def test_exact_duplicates_keep_either_end(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "A", "x"), (4, None, "x"), (5, "", "x"), (6, "a ", "x"),
            (7, "é" * 50_000, None), (8, "é" * 50_000, None)]
    docs = spark.createDataFrame(rows, DOCS)
    for keep, pick in (("smallest", min), ("largest", max)):
        groups = {}
        for i, text, _ in rows:
            groups.setdefault(text or "", []).append(i)
        got = {r["doc_id"]: r for r in exact_duplicates(docs, keep=keep).collect()}
        assert len(got) == len(rows)
        for i, text, _ in rows:
            group = groups[text or ""]
            assert (got[i]["keep_id"], got[i]["group_size"]) == (pick(group), len(group))
            assert got[i]["kept"] == (i == pick(group))
            assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_texts_with_one_digest_are_told_apart(spark, monkeypatch):
    """With a digest of constant value, only the comparison of bytes separates the texts."""
    monkeypatch.setattr(F, "md5", lambda column: F.lit("00"))
    docs = spark.createDataFrame([(1, "a", ""), (2, "b", ""), (3, "a", "")], DOCS)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(docs).collect()}
    assert got == {1: (1, 2), 2: (2, 1), 3: (1, 2)}


def test_line_dedup_is_relative_to_the_site(spark):
    rows = [(i, f"menu\nonly {i}\n\nshared", "big") for i in range(20)]
    rows += [(100 + i, "menu\nhello", "small") for i in range(2)]
    rows += [(200, None, "big"), (201, "", None), (202, "menu", None)]
    rows[5] = (5, "only 5\n\nshared", "big")
    docs = spark.createDataFrame(rows, DOCS).withColumn("site", F.lit("extra"))
    result = drop_site_boilerplate(docs, "source")
    assert result.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in result.collect()}
    assert got[0] == "only 0\n" and got[5] == "only 5\n"
    assert got[100] == "menu\nhello"  # two pages are too few to tell
    assert got[200] is None and got[201] == "" and got[202] == "menu"


def test_small_sites_lose_their_boilerplate(spark):
    rows = [(i, f"menu\nonly {i}", "four") for i in range(4)]
    rows += [(100 + i, f"advert\nonly {i}" if i < 4 else f"only {i}", "twenty") for i in range(20)]
    rows += [(200 + i, f"menu\nonly {i // 2}", "copies") for i in range(4)]
    got = {r["doc_id"]: r["text"] for r in drop_site_boilerplate(spark.createDataFrame(rows, DOCS), "source").collect()}
    assert got == {i: f"only {i % 100 // 2 if i >= 200 else i % 100}" for i, _, _ in rows}


def test_page_text_skips_scripts_and_breaks_at_blocks(spark):
    html = '<script>var t="</p>";</script><nav><ul><li><a href="/a">One</a></li></ul></nav><!-- x --><p>Two <b>bold</b><br>Three'
    row = spark.createDataFrame([(html,), (None,)], "html string").select(page_text(F.col("html")).alias("t")).collect()
    assert row[0]["t"] == "One\nTwo bold\nThree" and row[1]["t"] is None


def passages_by_hand(rows, window):
    seen, result = set(), {}
    for i, text in sorted(rows):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for at in range(len(found) - window + 1):
            key = tuple(found[at:at + window])
            if key in seen:
                gone[at:at + window] = [True] * window
            seen.add(key)
        result[i] = (len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode())
    return result


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("commerce_marts.llm.shards.SHARD_BYTES", 5_000)
    common = words(1, 60)
    rows = [(i, " ".join(words(i + 10, 30) + common[i % 7:40 + i % 11] + words(i + 500, 25))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, "one"), (104, " ".join(common * 3)),
             (105, " ".join(["same"] * 100)), (106, rows[3][1]), (107, " ".join(common[:19])),
             (108, "ünï code " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in drop_repeated_passages(docs).collect()}
    assert got == passages_by_hand(rows, 20)


def fingerprint_by_hand(text, shingle):
    found = (text or "").encode().lower().split()
    parts = [b" ".join(found[i:i + shingle]) for i in range(max(len(found) - shingle + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    for text in (None, "", "one", "Two words", "a b c", " ".join(words(4, 200)), "É Ü a b c d"):
        assert fingerprint(text, 3) % 2 ** 64 == fingerprint_by_hand(text, 3)


def test_links_match_all_pairs(spark):
    dice = random.Random(5)
    prints = {dice.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:30]:
        for bits in (1, 2, 3):
            changed = base
            for bit in dice.sample(range(64), bits):
                changed ^= 1 << bit
            prints.add(changed)
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (0, 1, 2, 3):
        expected = {(a, b) for a in signed for b in signed
                    if a < b and ((a ^ b) % 2 ** 64).bit_count() <= distance}
        assert {tuple(r) for r in fingerprint_links(table, distance).collect()} == expected


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (103, 100), (7, 7), (200, 199)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {100: 100, 105: 100, 103: 100, 200: 199, 199: 199}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_group_copies_and_empty_texts(spark):
    long = words(9, 3000, 10_000)
    edited = long[:1500] + ["changed"] + long[1501:]
    rows = [(5, " ".join(long)), (3, " ".join(long).upper()), (9, " ".join(edited)), (1, "something else here now"),
            (20, None), (21, "")]
    got = {r["id"]: r["component"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5] == got[3] == 3 and got[1] == 1 and got[20] == got[21] == 20
    near = (fingerprint(rows[0][1], 3) ^ fingerprint(rows[2][1], 3)) % 2 ** 64
    assert (got[9] == 3) == (near.bit_count() <= 2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_duplicates(docs).count() == 0
    assert drop_site_boilerplate(docs, "source").count() == 0
    assert drop_repeated_passages(docs).count() == 0
    assert near_duplicates(docs).count() == 0
