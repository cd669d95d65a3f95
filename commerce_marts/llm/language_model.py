"""Scoring texts by a word model: deleted interpolation of bigrams, single words and chance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shards import (ANSWERED, ASKED, STEP, bucket_bounds, from_planes, in_shards, mixed, packed, planes,
                     read_words)
from .tables import read_corpus

SCORED = ("id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

#: The token that ends every text; it is also what stands before the first word.
END = np.uint64(0x5851F42D4C957F2D)
#: A document's part in learning: none, its words are counted, or it sets the mixture weights.
UNSEEN, COUNTED, HELD_OUT = 0, 1, 2
WEIGHT_SHARE = 10

#: Cells of held-out counts: context frequency by powers of two, then both likelihoods in quarters of one.
FREQUENCIES, RATIOS, COUNTS = 32, 128, 256
VOCABULARY, TOKENS, COUNTED_TOKENS = -1, -2, -3
#: Bytes of a bigram's hash that are sent; its bucket stands for more.
KEY_BYTES = 5


class Tokens:
    """A shard's texts as tokens with the bigrams they end."""

    def __init__(self, table: pa.Table):
        words = read_words(table, lower=True)
        self.ids = table.sort_by("id").column("id").to_pylist()
        part = table.sort_by("id").column("part").to_numpy()
        ends = np.searchsorted(words.doc, np.arange(len(self.ids)), side="right")
        self.token = np.insert(words.hashes, ends, END)
        self.doc = np.insert(words.doc, ends, np.arange(len(self.ids)))
        self.part = part[self.doc]
        context = np.concatenate([[END], self.token[:-1]]).astype(np.uint64)
        self.words, self.word = np.unique(self.token, return_inverse=True)
        self.context = np.searchsorted(self.words, context)
        self.pairs, self.pair = np.unique(mixed(context * STEP + self.token), return_inverse=True)

    def counts(self, answers: pa.Table, buckets: int, held_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count in learning, its context's and its bigram's, with or without held-out texts."""
        words, pairs = np.zeros((2, len(self.words)), np.int64), np.zeros((2, len(self.pairs)), np.int64)
        word_bounds, pair_bounds = bucket_bounds(self.words, buckets), bucket_bounds(self.pairs, buckets)
        for b, answer in zip(answers.column("bucket").to_pylist(), answers.column("answer").to_pylist()):
            if b < buckets:
                i, j = word_bounds[b:b + 2]
                words[:, i:j] = from_planes(answer, np.uint32).reshape(2, -1)
            else:
                i, j = pair_bounds[b - buckets:b - buckets + 2]
                pairs[:, i:j] = from_planes(answer, np.uint32).reshape(2, -1)
        word, pair = (counts.sum(axis=0) if held_out else counts[0] for counts in (words, pairs))
        return word[self.word], word[self.context], pair[self.pair]


def frequency(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), FREQUENCIES - 1)


def fit_weights(cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Mixture weights per context frequency by expectation-maximisation on held-out counts.

    Every cell stands for the held-out tokens of one context frequency whose likelihoods
    agree to a quarter of a power of two. Also returns the sizes of vocabulary and learning texts.
    """
    totals = {name: int(n[cells == name].sum()) for name in (VOCABULARY, TOKENS, COUNTED_TOKENS)}
    vocabulary, counted = totals[VOCABULARY], max(totals[COUNTED_TOKENS], 1)
    n, cells = n[cells >= 0], cells[cells >= 0]
    ratio, count = cells // COUNTS % RATIOS, cells % COUNTS
    likelihoods = np.stack([np.where(ratio > 0, 2.0 ** (-(ratio - 1) / 4), 0),
                            np.where(count > 0, 2.0 ** ((count - 1) / 4) / counted, 0),
                            np.full(len(n), 1 / (vocabulary + 1))], axis=1)
    weights = np.tile([0.0, 0.9, 0.1], (FREQUENCIES, 1))
    for level in np.unique(cells // (COUNTS * RATIOS)):
        here = cells // (COUNTS * RATIOS) == level
        mixture = np.full(3, 1 / 3)
        for _ in range(200):
            shares = likelihoods[here] * mixture
            shares *= (n[here] / shares.sum(axis=1))[:, None]
            # One token of chance keeps unknown words possible.
            mixture = (shares.sum(axis=0) + [0, 0, 1]) / (n[here].sum() + 1)
        weights[level] = mixture
    return weights, vocabulary, totals[TOKENS]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learn``.

    Tokens are the words, A-Z in lower case, and an end. A token's probability mixes its
    share after the word before it, its share of all tokens, and one in vocabulary size.
    The weights depend on how frequent the word before is. They are fitted by
    expectation-maximisation on a tenth of the learning texts, against counts of the
    others; the scores then mix the counts of all learning texts.

    Counts of words and word pairs are looked up in the whole corpus by shards and
    buckets, see ``shards``. Returns for every row ``id``, ``n_tokens``, ``n_known`` (seen
    in learning), ``train_tokens``, ``base_score`` (add-one probabilities of single words)
    and ``score``. NULL texts count as empty and have the end alone. Without learning
    texts every token has the probability of chance.
    """
    held_out = F.pmod(F.xxhash64(F.lit(3), F.col(id_col)), F.lit(WEIGHT_SHARE)) == 0
    part = F.when(~F.coalesce(learn, F.lit(False)), UNSEEN).when(held_out, HELD_OUT).otherwise(COUNTED)
    texts, buckets = in_shards(docs, id_col, text_col, part=part)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens, rows, shard = Tokens(table), [], key[0].as_py()
        words, pairs = (np.stack([np.bincount(which[tokens.part == part], minlength=len(kinds))
                                  for part in (COUNTED, HELD_OUT)]).astype(np.uint32)
                        for which, kinds in ((tokens.word, tokens.words), (tokens.pair, tokens.pairs)))
        bounds = bucket_bounds(tokens.words, buckets)
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if i < j:
                rows.append((b, shard, tokens.words[i:j].tobytes(), planes(words[:, i:j].ravel())))
        bounds = bucket_bounds(tokens.pairs, buckets)
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if i < j:
                rows.append((buckets + b, shard, planes(tokens.pairs[i:j])[:KEY_BYTES * (j - i)],
                             planes(pairs[:, i:j].ravel())))
        return packed(rows, ASKED)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        bucket, asked = key[0].as_py(), table.column("keys").to_pylist()
        of_words = bucket < buckets
        keys = [np.frombuffer(k, np.uint64) if of_words
                else from_planes(k + bytes(len(k) // KEY_BYTES * (8 - KEY_BYTES)), np.uint64) for k in asked]
        counts = [from_planes(e, np.uint32).reshape(-1, len(k))
                  for e, k in zip(table.column("extra").to_pylist(), keys)]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(which, np.concatenate([c[row] for c in counts])) for row in range(len(counts[0]))]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        answers = zip(*[np.split(total[which].astype(np.uint32), ends) for total in sums])
        rows = [(s, bucket, planes(np.concatenate(a)))
                for s, a in zip(table.column("shard").to_pylist(), answers)]
        if of_words:
            everywhere = sums[0] + sums[1]
            totals = np.array([(everywhere > 0).sum(), everywhere.sum(), sums[0].sum()], np.int64)
            rows.append((-1, bucket, totals.tobytes()))
        return packed(rows, ANSWERED)

    def hold_out(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            totals = sum(np.frombuffer(a, np.int64) for a in answers.column("answer").to_pylist())
            return pa.table({"cell": [VOCABULARY, TOKENS, COUNTED_TOKENS], "n": totals})
        tokens = Tokens(table)
        word, context, pair = (c[tokens.part == HELD_OUT] for c in tokens.counts(answers, buckets, held_out=False))
        ratio = np.log2(np.maximum(context, 1)) - np.log2(np.maximum(pair, 1))
        ratio = np.where(pair > 0, 1 + np.round(4 * ratio), 0).clip(0, RATIOS - 1)
        single = np.where(word > 0, 1 + np.round(4 * np.log2(np.maximum(word, 1))), 0).clip(0, COUNTS - 1)
        cells, n = np.unique(((frequency(context) * RATIOS + ratio) * COUNTS + single).astype(np.int64),
                             return_counts=True)
        return pa.table({"cell": cells, "n": n})

    def fit(table: pa.Table) -> pa.Table:
        weights, *totals = fit_weights(table.column("cell").to_numpy(), table.column("n").to_numpy())
        return pa.table({"one": pa.array([1], pa.int32()), "model": pa.array([np.append(weights.ravel(), totals).tobytes()], pa.binary())})

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return packed([], SCORED)
        model = np.frombuffer(answers.column("model")[0].as_py(), np.float64)
        weights, (vocabulary, total) = model[:-2].reshape(-1, 3), model[-2:]
        tokens = Tokens(table)
        word, context, pair = tokens.counts(answers, buckets, held_out=True)
        after, alone, chance = weights[frequency(context)].T
        chances = after * pair / np.maximum(context, 1) + alone * word / max(total, 1) + chance / (vocabulary + 1)
        base = np.log10((word + 1) / (total + vocabulary + 1))
        per_text = [np.bincount(tokens.doc, values, len(tokens.ids))
                    for values in (None, word > 0, base, np.log10(chances))]
        n, known, base, scores = (values.tolist() for values in per_text)
        return packed([(i, int(a), int(b), int(total), c, d)
                       for i, a, b, c, d in zip(tokens.ids, n, known, base, scores)], SCORED)

    def meet(answers: DataFrame, how, schema: str) -> DataFrame:
        return texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(how, schema)

    asked = texts.groupBy("shard").applyInArrow(ask, ASKED)
    answers = asked.groupBy("bucket").applyInArrow(count, ANSWERED).repartition("shard")
    cells = meet(answers, hold_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # The cells are bounded by their steps, whatever the corpus, and the model is one row.
    model = cells.groupBy().applyInArrow(fit, "one int, model binary")
    return meet(answers.withColumn("one", F.lit(1)).join(F.broadcast(model), "one"), score, SCORED)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out of learning, to judge the model by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_corpus(spark, source_dir, "documents"), ~held_out)
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
