"""Mixing, licences, benchmark leaks, archives, toxicity, language model and the pipeline, on small made-up texts."""

import collections
import hashlib
import io
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from commerce_marts.llm import warc
from commerce_marts.llm.decontamination import drop_leaking, find_leaks
from commerce_marts.llm.language_model import score_texts
from commerce_marts.llm.licenses import scan_licenses
from commerce_marts.llm.mixing import mixed_texts, plan_mix
from commerce_marts.llm.toxicity import LETTERS, Restorer, letter_classes, score_toxicity

DOCS = "doc_id long, text string, source string"


def words(seed, n, kinds=300):
    dice = random.Random(seed)
    return " ".join(f"w{dice.randrange(kinds)}" for _ in range(n))


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > limit * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mix_reaches_targets_and_texts_agree(spark):
    dice = random.Random(3)
    rows = [(i, words(i, dice.randrange(1, 900)), dice.choice(["a", "b", "b", "b", "ü", "Z", None])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (1002, "  ", "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = plan_mix(docs)
    got = {r["id"]: r for r in plan.collect()}
    assert len(got) == len(rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for i, text, source in rows:
        size = len((text or "").split())
        assert got[i]["size"] == size and 0 <= got[i]["taken"] <= 2 * size
        sizes[source] += size
        taken[source] += got[i]["taken"]
    for source, target in targets_by_hand(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=20)
        assert all(got[i]["target"] == pytest.approx(target) for i, _, s in rows if s == source)
    per_doc = collections.Counter()
    for r in mixed_texts(docs, plan).collect():
        assert r["taken_words"] == len(r["text"].split())
        per_doc[r["doc_id"]] += r["taken_words"]
    assert per_doc == collections.Counter({i: r["taken"] for i, r in got.items() if r["taken"]})
    assert {r["id"]: r["taken"] for r in plan_mix(docs.repartition(7)).collect()} == {i: r["taken"] for i, r in got.items()}


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any human person obtaining a copy of this software "
           "and associated documentation files")
    rows = [(1, "x CC-BY. Apache   License and apache license"), (2, "the mit licenses"), (3, None), (4, ""),
            (5, "word " * 500 + mit), (6, "GNU General\nPublic License"), (7, "gnu public general license"),
            (8, "Licensed under CC BY-NC 4.0.")]
    found = collections.defaultdict(set)
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["id"]].add((r["label"], r["is_phrase"], r["first_word"]))
    assert found[1] == {("cc-by", True, 1), ("apache", True, 3), ("apache", True, 6)}
    assert found[5] == {("mit", False, 500)}
    assert found[6] == {("gpl", True, 0)}
    assert found[8] == {("cc-by", True, 2), ("cc-by-nc", False, 0)}
    assert set(found) == {1, 5, 6, 8}


def test_licence_notices_with_changed_words(spark):
    rows = [(1, "Licensed under the Creative Commons Attribution 4.0 International License", {"cc-by"}),
            (2, "x Licensed under the Apache License 2.0", {"apache", "apache-2.0"}),
            (3, "licensed under the GNU General Public License, version 2 only", {"gpl", "gpl-2"}),
            (4, "licensed under CC BY-SA", {"cc-by", "cc-by-sa"}), (5, "the GNU General Public License", {"gpl"}),
            (6, "released under CC BY-NC", {"cc-by", "cc-by-nc"})]
    found = collections.defaultdict(set)
    for r in scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect():
        found[r["id"]].add(r["label"])
    assert found == {i: labels for i, _, labels in rows}


def test_values_after_a_partial_leak_do_not_count(spark):
    # Made-up question; the document breaks off after most of it and goes on with other numbers.
    asked = "a farmer sells 12 eggs on each market day and keeps the rest for the family then counts 30 and 40"
    found = "a farmer sells 12 eggs on each market day and keeps the rest for the family but paid 12 or 12"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    docs = spark.createDataFrame([(7, found)], "doc_id long, text string")
    assert [(r["id"], r["item"], r["same_values"]) for r in find_leaks(docs, items).collect()] == [(7, 1, True)]


def test_leaks_with_other_values(spark):
    question = "A train leaves with Anna and 12 boxes, and after 5 km it has lost 12 boxes. How far did it go?"
    reworded = "Today: a train leaves with Boris and 40 boxes, and after 7 km it has lost 40 boxes. How far did it go? Well."
    uneven = reworded.replace("lost 40", "lost 41")
    rows = [(1, question), (2, reworded), (3, uneven), (4, "nothing of the kind here at all"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    got = {r["id"]: (r["item"], r["same_values"]) for r in find_leaks(docs, items).collect()}
    assert got == {1: (7, True), 2: (7, False)}
    kept = drop_leaking(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6] and set(kept.columns) == set(docs.columns)
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_with_longer_values_and_inserted_words(spark):
    # Made-up question and rewordings.
    question = "A train leaves with Anna and 12 boxes, and after 5 km it has lost 12 boxes. How far did it go?"
    rows = [(1, question.replace("12", "1,200")), (2, question.replace("12", "3.5").replace("Anna", "Mary Ann")),
            (3, question.replace("5 km it", "5 km it suddenly")), (4, question.replace("12", "1,200", 1)),
            (5, question.replace("Anna", "Jean-Luc Maria Stone").replace(" 5", " 7.25"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = {r["id"]: (r["share"], r["first_word"], r["same_values"]) for r in find_leaks(docs, items).collect()}
    assert got.keys() == {1, 2, 3, 5}
    assert got[1] == got[2] == got[5] == (1.0, 0, False)
    assert 0.5 < got[3][0] < 1 and got[3][1:] == (0, True)


def test_leaks_with_leading_names_and_equal_values(spark):
    # Made-up questions and rewordings.
    names = "{0} has {2} apples. {0} gives {3} apples to {1} and eats {4}. How many apples are left for {0} now?"
    asked = names.format("Anna", "Tom", 12, 5, 3)
    rows = [(1, names.format("Boris", "Ken", 20, 7, 6)), (2, names.format("Boris", "Ken", 9, 4, 4)),
            (3, names.format("Mary Ann", "Ken", "1,500", 4.5, 2)),
            (4, names.format("Boris", "Ken", 9, 4, 2).replace("for Boris", "for Ken"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, asked)], "item_id long, text string")
    assert {r["id"] for r in find_leaks(docs, items).collect()} == {1, 2, 3}


def test_most_generated_rewordings_are_found(spark):
    """Made-up questions, each reworded with other names, numbers and units inside another text."""
    dice = random.Random(5)
    people, units = ["Anna", "Boris", "Carla", "Dmitri", "Eve", "Farid", "Mary Ann", "Li Wei"], ["km", "kg", "hours", "litres"]
    items, docs = [], []
    for i in range(60):
        body = words(i, 25).split()
        for at, slot in zip(sorted(dice.sample(range(2, 24), 6), reverse=True), ["{a}", "{n}", "{a}", "{m} {u}", "{b}", "{n}"]):
            body.insert(at, slot)
        question = " ".join(body) + "?"

        def filled():
            a, b = dice.sample(people, 2)
            return question.format(a=a, b=b, n=dice.randrange(2, 5000), m=dice.randrange(2, 90) / 2, u=dice.choice(units))
        items.append((i, filled()))
        docs.append((i, f"{words(900 + i, 40)}. {filled()} {words(500 + i, 40)}"))
    found = {(r["id"], r["item"]) for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 0.9 * len(items)


def test_tables_of_numbers_match_by_their_values(spark):
    numbers = " ".join(str(i * 37 % 1000) for i in range(24))
    long = " ".join(str(i * 7919 % 100_003) for i in range(100_000))
    docs = spark.createDataFrame([(1, long), (2, f"so {numbers} end"), (3, f"{long} {numbers}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, numbers)], "item_id long, text string")
    assert {r["id"] for r in find_leaks(docs, items).collect()} == {2, 3}


def many_items_in_one_text(spark, copies):
    """Made-up items, and one document that holds all of them ``copies`` times."""
    asked = [f"{words(i, 30, 5000)} {i} km" for i in range(250)]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    return items, spark.createDataFrame([(1, " ".join(asked * copies), "a"), (2, words(-1, 50), "a")], DOCS)


def test_long_document_with_all_items(spark):
    items, docs = many_items_in_one_text(spark, copies=8)
    found = find_leaks(docs, items).collect()
    assert sorted((r["id"], r["item"], r["share"], r["same_values"]) for r in found) == [(1, i, 1.0, True) for i in range(250)]


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    dice = random.Random(2)
    long = "é" * 700
    rows = [(i, f"http://h/{i}", "".join(chr(dice.randrange(32, 900)) for _ in range(dice.randrange(3000)))) for i in range(150)]
    rows += [(200, "u\r\nX: y", long), (201, None, long), (202, "u", long), (203, "u", None), (204, "u", ""),
             (205, "u", "short"), (206, "u", "short"), (207, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = warc.archive_pages(pages, str(tmp_path))
    for size in (97, 10_000, 1 << 30):
        got = {r["record_id"]: r for r in warc.read_archives(files, str(tmp_path), size).collect()}
        assert len(got) == len(rows)
        for i, _, html in rows:
            r, payload = got[f"urn:page:{i}"], (html or "").encode()
            assert r["payload_digest"] == hashlib.sha1(payload).hexdigest()
            if i in (200, 201):
                assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", "urn:page:202", None)
            else:
                assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)


def test_chance_magic_is_no_record():
    member = warc.record(1, "u", b"payload", hashlib.sha1(b"payload").digest(), None)
    other = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = warc.MAGIC + b"junk" + other.compress(b"not an archive") + other.flush() + member + warc.MAGIC
    found = list(warc.records_between(io.BytesIO(data), 0, len(data)))
    assert [warc.parse(f)["payload"] for f in found] == [b"payload"]


def english_letters():
    """A letter model of a few words, for the restoration tests."""
    counts = np.full((LETTERS,) * 3, 0.01)
    for word in ["loser", "idiot", "moron", "hello", "good", "see", "the", "street"] * 20:
        c = letter_classes(f"  {word} ")
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 1)
    return np.log10(counts / counts.sum(axis=2, keepdims=True))


def test_disguised_words_are_restored():
    restore = Restorer(english_letters()).text
    # Made-up insults in typical disguises.
    assert restore("You L0S3R, you 1d1ot") == "you loser, you idiot"
    assert restore("l o s e r") == "loser"
    assert restore("moooorrron hello good") == "moron hello good"
    assert restore("plain text, 1999!") == "plain text, 1999!"
    assert restore("") == ""


def test_other_disguises_are_restored():
    counts = np.full((LETTERS,) * 3, 0.01)
    for word in ["asshole", "bitch", "stupid", "you", "idiot", "hello", "pass", "good", "größe"] * 20:
        c = letter_classes(f"  {word} ")
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 1)
    restore = Restorer(np.log10(counts / counts.sum(axis=2, keepdims=True))).text
    # Made-up insults in typical disguises.
    assert restore("a$$hole! b17ch") == "asshole! bitch"
    assert restore("stuupid, s.t.u.p.i.d") == "stupid, stupid"
    assert restore("s  t  u  p  i  d") == "stupid"
    assert restore("y o u i d i o t") == "you idiot"
    assert restore("hello, pass good größe! 1 2 3") == "hello, pass good größe! 1 2 3"


def test_toxicity_finds_held_out_and_disguised(spark):
    dice = random.Random(8)
    syllables = ["ka", "lo", "mi", "ter", "an", "sel", "or", "un", "vi", "da"]

    def text(toxic):
        found = ["".join(dice.choices(syllables, k=dice.randrange(1, 4))) for _ in range(60)]
        if toxic:  # made-up insults
            found[dice.randrange(60)] = "fribbler"
            found[dice.randrange(60)] = "snorgle"
        return " ".join(found)

    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, "kalo fr1bbl3r ter snorgl3"), (901, None), (902, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i < 400] + [(5000, 1), (None, 1), (1, None)],
                                   "doc_id long, toxic int")
    got = {r["id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.3) == toxic for i, _, toxic in rows if i >= 400]
    assert sum(right) >= 0.97 * len(right)
    assert got[900] >= 0.3 and got[901] < 0.3 and got[902] < 0.3
    assert all(r["score"] < 0.01 for r in score_toxicity(docs, labels.limit(0)).collect())


def test_language_model_counts_and_beats_single_words(spark, monkeypatch):
    monkeypatch.setattr("commerce_marts.llm.shards.SHARD_BYTES", 20_000)
    dice, rows = random.Random(4), []
    follow = {i: [dice.randrange(200) for _ in range(4)] for i in range(200)}
    for i in range(300):
        at, found = dice.randrange(200), []
        for _ in range(dice.randrange(5, 80)):
            found.append(f"W{at}")
            at = dice.choice(follow[at])
        rows.append((i, " ".join(found)))
    rows += [(900, None), (901, ""), (902, "never seen words")]
    learns = {i: i % 3 != 0 for i, _ in rows}
    got = {r["id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                           F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: (text or "").lower().split() + ["END"] for i, text in rows}
    counts = collections.Counter(t for i, found in tokens.items() if learns[i] for t in found)
    n, kinds = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in found)
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(found), n)
        assert got[i]["n_known"] == sum(counts[t] > 0 for t in found)
        assert got[i]["base_score"] == pytest.approx(base)
    unseen = [i for i in tokens if not learns[i]]
    assert sum(got[i]["score"] for i in unseen) > 0.8 * sum(got[i]["base_score"] for i in unseen)


def test_language_model_knows_all_learning_texts(spark):
    # Each learning text has two words of its own, so some stand only in texts that set the weights.
    rows = [(i, f"the own{i} pair{i} and the end") for i in range(100)]
    rows += [(1000 + i, f"own{i} pair{i}") for i in range(100)] + [(2000, "never seen")]
    got = {r["id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                                    F.col("doc_id") < 1000).collect()}
    assert len({round(got[1000 + i], 9) for i in range(100)}) == 1 and got[1000] > got[2000]


def test_pipeline_stages_keep_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = spark.createDataFrame([(10 ** 9, None, None, None, None), (None, "a row without id", "en", "src1", 16),
                                   (10 ** 9 + 1, "", "en", "src1", 0)], docs.schema)
    docs = docs.unionByName(extra)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0.8 * before < kept.count() <= before, name


def test_pipeline_drops_a_long_document_with_all_items(spark, tmp_path):
    items, docs = many_items_in_one_text(spark, copies=6)
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [2]


def test_pipeline_keeps_one_of_a_widely_copied_text(spark):
    copied = "\n".join(words(1000 + i, 12) for i in range(40))
    rows = [(i, "menu of the site\n" + words(i, 200), "en", "a", 0) for i in range(40)]
    rows += [(100 + i, "menu of the site\n" + copied, "en", "a", 0) for i in range(20)]
    rows += [(200 + i, words(i + 500, 200), "en", "b", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    cleaned = corpus_pipeline.drop_boilerplate(spark, docs, "")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_near_copies(spark, cleaned, "").collect()}
    assert got[100] == copied and got[0] == words(0, 200)
    assert sorted(got) == [*range(40), 100, *range(200, 220)]
