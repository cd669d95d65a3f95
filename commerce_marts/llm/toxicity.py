"""Toxic texts, also when written in disguise: restore the words first, then score them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus

#: Letters that a symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
SYMBOLS = re.escape("".join(LOOKALIKES))
LETTER = "a-z\u00DF-\u00F6\u00F8-\u024F"
#: Single characters set apart ("l o s e r", "l.o.s.e.r").
APART = r"[ \t.,_~/\-]"
SPACED = re.compile(rf"(?<![{LETTER}{SYMBOLS}])[a-z{SYMBOLS}](?:{APART}{{1,3}}[a-z{SYMBOLS}]){{2,}}(?![{LETTER}{SYMBOLS}])")
#: A word with a symbol beside its letters, or with a letter twice in a row.
DISGUISED = re.compile(rf"(?<![{LETTER}{SYMBOLS}])(?:[{LETTER}]++[{SYMBOLS}]|[{SYMBOLS}]++[{LETTER}]"
                       rf"|[{LETTER}]*?([{LETTER}])\1)[{LETTER}{SYMBOLS}]*")
#: Log10 cost of reading a symbol as a letter, as nothing, of a letter typed again and again, and of one typed twice.
AS_LETTER, AS_NOTHING, AGAIN, TWICE = -0.3, -2.0, -0.5, -2.0
#: Symbols that may also be the punctuation they are.
MARKS = "!|+(*"

LETTERS = 28  # boundary, a-z, any other letter
FEATURE_BITS = 20
GRAM = 5
TELLING = 3
BINS = 200


def letter_classes(text: str) -> np.ndarray:
    """Per character: 0 for no letter, 1-26 for a-z, 27 for other letters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(points >= 0xC0, 27, 0)
    latin = (points >= 97) & (points <= 122)
    classes[latin] = points[latin] - 96
    return classes


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log10 probabilities of a letter after two others, counted over all texts.

    The table has ``LETTERS`` cubed entries, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = letter_classes(f"  {text.as_py().lower()} ")
                counts += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["cell", "n"])

    counts = np.full(LETTERS ** 3, 0.5)
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    for cell, n in texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] += n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log10(counts / counts.sum(axis=2, keepdims=True))


def place(letter: str) -> int:
    """The class of one letter, as in ``letter_classes``."""
    return ord(letter) - 96 if letter <= "z" else 27


class Restorer:
    """Reads disguised words back: the likeliest path through each word's letter lattice."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.word = lru_cache(maxsize=100_000)(self._word)

    def _word(self, word: str) -> str:
        """Viterbi search; a state is the last two letters read. A blank joins or ends words."""
        paths = {(0, 0): (0.0, "")}
        for at, char in enumerate(word):
            symbol = char in LOOKALIKES
            readings = LOOKALIKES.get(char, "" if char == " " else char)
            cost = AS_LETTER if symbol else 0.0
            skip = 0.0 if char == " " else AS_NOTHING if symbol else None
            if char != " " and word[at - 1:at] == char:
                skip = AGAIN if symbol or char in (word[at - 2:at - 1], word[at + 1:at + 2]) else TWICE
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                steps = [((b, place(r)), score + cost + self.model[a][b][place(r)], text + r) for r in readings]
                if skip is not None:
                    steps.append(((a, b), score + skip, text))
                if char == " " or char in MARKS:
                    steps.append(((0, 0), score + self.model[a][b][0], text + char))
                for state, total, read in steps:
                    if state not in reached or total > reached[state][0]:
                        reached[state] = (total, read)
            paths = reached
        return max((score + (self.model[a][b][0] if b else 0.0), text) for (a, b), (score, text) in paths.items())[1]

    def spaced(self, found: str) -> str:
        """Single characters set apart, read as words; without letters they are a list of numbers."""
        return self.word(re.sub(f"{APART}+", " ", found)) if re.search("[a-z]", found) else found

    def text(self, text: str) -> str:
        text = SPACED.sub(lambda m: self.spaced(m[0]), text.lower())
        return DISGUISED.sub(lambda m: self.word(m[0]), text)


def features(text: str) -> np.ndarray:
    """Hashed letter sequences of ``GRAM`` characters, with at most one end of a word at either side."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points[(points < 97) | ((points > 122) & (points < 0xC0))] = 0
    n = len(points) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hashed, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(GRAM):
        part = points[i:i + n]
        hashed = (hashed + part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        if 0 < i < GRAM - 1:
            inside &= part > 0
    return (hashed[inside] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   max_labels: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_labels`` labelled rows, those of the lowest hashed ids.

    The limit bounds what is broadcast.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")) \
        .where("id is not null and toxic in (0, 1)") \
        .orderBy(F.xxhash64("id"), "id").limit(max_labels)
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .join(F.broadcast(known), "id").select("text", "toxic")


def learn_weights(rows: DataFrame, model: np.ndarray, prior_rows: float) -> tuple[np.ndarray, float]:
    """Share of toxic texts among those with each feature, drawn towards the overall share.

    ``prior_rows`` is the weight of the overall share in texts, so a feature seen in few
    texts says little. Of so many features some are in toxic texts only by chance: one
    whose likelihood ratio could arise among ``2 ** FEATURE_BITS`` features stays below
    the overall share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        seen = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic, np.unique(features(restorer.text(text.as_py())))] += 1
                seen[toxic, -1] += 1
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])],
                                         ["feature", "clean", "toxic"])

    counts = rows.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0")
    table = counts.toArrow()
    feature, clean, toxic = (table.column(c).to_numpy() for c in ("feature", "clean", "toxic"))
    total = feature == 1 << FEATURE_BITS
    share = float(toxic[total].sum() / max((toxic + clean)[total].sum(), 1))
    toxic, clean, feature = toxic[~total], clean[~total], feature[~total]
    telling = (toxic + prior_rows * share) / (toxic + clean + prior_rows)
    found, rest = toxic / (toxic + clean), np.maximum(clean, 1e-9) / (toxic + clean)
    evidence = toxic * np.log(found / max(share, 1e-9)) + clean * np.log(rest / max(1 - share, 1e-9))
    by_chance = (evidence < np.log(1 << FEATURE_BITS)) | (found < share)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[feature] = np.where(by_chance, np.minimum(telling, 2 * share) / 2, telling)
    return weights, share


def raw_score(text: str, weights: np.ndarray, floor: float) -> float:
    """Mean weight of the text's ``TELLING`` most telling features.

    One insult makes a long text toxic, so the rest of the text does not count; yet a word
    has several features, while chance finds come alone.
    """
    found = features(text)
    best = np.sort(weights[np.unique(found[weights[found] > floor])])[-TELLING:]
    return float((best.sum() + floor * (TELLING - len(best))) / TELLING)


def calibrate(rows: DataFrame, model: np.ndarray, weights: np.ndarray, share: float) -> np.ndarray:
    """Share of toxic texts at each raw score, in ``BINS`` steps, made to rise throughout."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(model), np.zeros((2, BINS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic, int(raw_score(restorer.text(text.as_py()), weights, share) * (BINS - 1))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(BINS)), *map(pa.array, seen)], ["bin", "clean", "toxic"])

    seen = np.zeros((2, BINS))
    for cell, clean, toxic in rows.mapInArrow(count, "bin long, clean long, toxic long").groupBy("bin").agg(
            F.sum("clean"), F.sum("toxic")).collect():
        seen[:, cell] = clean, toxic
    # Each step borrows half a text of its own raw score; neighbours that fall are pooled.
    blocks: list[list[float]] = []
    for at in range(BINS):
        blocks.append([seen[1, at] + 0.5 * at / BINS, seen[:, at].sum() + 0.5, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(width), toxic / texts) for toxic, texts, width in blocks])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labels: int = 500_000,
                   prior_rows: float = 12.0) -> DataFrame:
    """Score every whole text from 0 to 1, the estimated probability that it is toxic.

    Words written with look-alike symbols, spaces or repeated letters are restored by a
    Viterbi search under a letter model of the whole corpus. The restored text is scored
    by its most telling letter sequences, as learned from labelled texts.

    ``labels`` has ids and 0/1 labels; other rows, and labels of unknown ids, are
    ignored. Returns ``id`` and ``score`` for every row, repeated ones too. NULL, empty
    and wordless texts score like any text without telling sequences. Without labels
    that are 1, all scores are near 0.
    """
    model = letter_model(docs, text_col)
    rows = labelled_texts(docs, labels, id_col, text_col, label_col, max_labels)
    weights, share = learn_weights(rows, model, prior_rows)
    steps = calibrate(rows, model, weights, share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            raw = np.array([raw_score(restorer.text(text.as_py()), weights, share) for text in batch.column(1)])
            # Within a step the raw score still decides the order.
            scores = np.clip(steps[(raw * (BINS - 1)).astype(int)] + (raw - 0.5) * 1e-6, 0.0, 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the ids is held out of learning, to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = score_toxicity(read_corpus(spark, source_dir, "documents"),
                            read_corpus(spark, source_dir, "labels").where(~held_out))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
