"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Places where both have a cut divide a text into
groups, and the tokens of one group belong together. The first tokenizer is a byte-level
one of the tokenizers library, the second a sentencepiece model that puts a space before a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus, stored

#: Places before a single space at which both tokenizers cut, whatever stands around it.
WORD_START = re.compile(r"(?<=[\w!-~])(?= [\w!-~])")
#: Pieces that can stand beside each other in one string, since both tokenizers cut between them.
PLAIN_PIECE = re.compile(r" [\w!-~](?:[\w\s!-~]*[\w!-~])?")
#: Pieces of text whose alignment is kept; beyond it a task forgets those that did not come again.
KEPT_PIECES = 500_000
#: New pieces that are aligned in one string; the tokenizers need far more memory for it than its result.
JOINED_PIECES = 5_000
#: Texts that are aligned at a time.
TEXTS = 500

#: A pair of token ids in one number: the first tokenizer's above, the second's below.
ID_BITS = 32

ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair: long, times: long>>")


def byte_level_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_ends(offsets: list[tuple[int, int]], tokens: list[bytes], byte_at: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    ``offsets`` are character spans, and ``byte_at`` is each character's place. Tokens that hold only
    part of a character have overlapping or empty spans; their own bytes tell where they end.
    """
    spans = np.array(offsets, np.int64).reshape(-1, 2)
    ends = byte_at[spans[:, 1]]
    part = spans[:, 0] >= spans[:, 1]
    part[:-1] |= spans[1:, 0] < spans[:-1, 1]
    for i in np.flatnonzero(part):
        ends[i] = (ends[i - 1] if i else 0) + len(tokens[i])
    return ends


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every pair, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceAligner:
    """Aligns pieces of text and remembers them: in running text most words come again."""

    def __init__(self, byte_level: bytes, sentencepiece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=sentencepiece_model)
        alphabet = byte_level_alphabet()
        self.first_bytes = {i: bytes(map(alphabet.__getitem__, token)) if alphabet.keys() >= set(token) else token.encode()
                            for token, i in self.first.get_vocab(with_added_tokens=True).items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        # If a piece can reach over a space between words, texts are aligned whole.
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.numbers: dict[str, int] = {}  # in ascending order
        self.groups: list[str | None] = []  # None: a tokenizer does not give the piece back
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups, links
        self.pairs = np.zeros(0, np.int64)  # links of all pieces, one piece after another
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the pieces that came again, or none if those are too many as well."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > KEPT_PIECES // 2:
            kept = kept[:0]
        links, names = self.sizes[:, 3], list(self.numbers)
        self.pairs = self.pairs[spread((np.cumsum(links) - links)[kept], links[kept])]
        self.numbers = {names[n]: i for i, n in enumerate(kept.tolist())}
        self.groups = [self.groups[n] for n in kept.tolist()]
        self.sizes, self.uses = self.sizes[kept], np.ones(len(kept), np.int64)

    def pieces(self, text: str) -> list[str]:
        """A text with the space before it, cut where both tokenizers do."""
        return WORD_START.split(" " + text) if self.by_word else [" " + text]

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that were not seen before: plain ones in one string, all others each for itself."""
        plain = [p for p in pieces if self.by_word and PLAIN_PIECE.fullmatch(p)]
        known = set(plain)
        joined = (plain[i:i + JOINED_PIECES] for i in range(0, len(plain), JOINED_PIECES))
        for part in [*joined, *([p] for p in pieces if p not in known)]:
            if not self._learn_joined(part):
                for piece in part:
                    if len(part) == 1 or not self._learn_joined([piece]):
                        self._keep([piece], [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64))

    def _keep(self, pieces: list[str], groups: list[str | None], sizes: np.ndarray, pairs: np.ndarray) -> None:
        self.numbers.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        self.groups += groups
        self.new_sizes.append(sizes)
        self.new_pairs.append(pairs)

    def _learn_joined(self, pieces: list[str]) -> bool:
        """Align ``pieces`` as one string; false if its bytes do not come back."""
        text = "".join(pieces)
        whole = text.encode()
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        widths = 1 + (characters[:, None] > (0x7F, 0x7FF, 0xFFFF)).sum(axis=1)  # in UTF-8
        byte_at = np.concatenate([[0], np.cumsum(widths)])
        first = self.first.encode(text, add_special_tokens=False)
        second = self.second.encode(text[1:], return_type="offset_mapping")
        a_bytes, b_bytes = [self.first_bytes[i] for i in first.ids], [self.second_bytes[i] for i in second["ids"]]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return False
        a, b = np.array(first.ids, np.int64), np.array(second["ids"], np.int64)
        a_ends = token_ends(first.offsets, a_bytes, byte_at)
        # The second tokenizer's spans do not count the space before the text.
        b_ends = token_ends(np.array(second["offsets"]) + 1, b_bytes, byte_at)
        cuts = a_ends[b_ends[np.searchsorted(b_ends[:-1], a_ends)] == a_ends]
        a_to, b_to = (np.searchsorted(ends, cuts, "right") for ends in (a_ends, b_ends))
        n_a, n_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        # Every token of a group's first kind meets all of its second kind.
        partners = np.repeat(n_b, n_a)
        pairs = (np.repeat(a, partners) << ID_BITS) + b[spread(np.repeat(b_to - n_b, n_a), partners)]

        ends = byte_at[np.cumsum([len(p) for p in pieces])]
        group_to = np.searchsorted(cuts, ends, "right")
        totals = np.cumsum(np.stack([n_a, n_b, np.ones_like(n_a), n_a * n_b], axis=1), axis=0)[group_to - 1]
        a_text, b_text = list(map(str, first.ids)), list(map(str, second["ids"]))
        groups = [f"{','.join(a_text[i - n:i])}|{','.join(b_text[j - m:j])}"
                  for i, n, j, m in zip(a_to.tolist(), n_a.tolist(), b_to.tolist(), n_b.tolist())]
        borders = [0, *group_to.tolist()]
        self._keep(pieces, [";".join(groups[i:j]) for i, j in zip(borders, borders[1:])],
                   np.diff(totals, axis=0, prepend=0), pairs)
        return True

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its sizes and the digest of its groups; and the links of all texts.

        A link is a text's number, a pair and how often the text holds it.
        """
        if len(self.numbers) > KEPT_PIECES:
            self.forget()
        self.new_sizes, self.new_pairs = [self.sizes], [self.pairs]
        cut = [self.pieces(t) if t else [] for t in texts]
        self.learn(list({p for pieces in cut for p in pieces}.difference(self.numbers)))
        self.sizes, self.pairs = np.concatenate(self.new_sizes), np.concatenate(self.new_pairs)

        digests, numbers, owners = [], [], []
        for pieces in cut:
            found = [self.numbers[p] for p in pieces]
            groups = [self.groups[n] for n in found]
            usable = bool(groups) and None not in groups
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if usable else "")
            numbers += found if usable else []
            owners.append(len(found) if usable else 0)
        text = np.repeat(np.arange(len(texts)), owners)
        used = np.array(numbers, np.int64)
        uses = np.bincount(used, minlength=len(self.groups))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        sizes = np.zeros((len(texts), 4), np.int64)
        np.add.at(sizes, text, self.sizes[used])
        links = self.sizes[:, 3]
        pairs = self.pairs[spread((np.cumsum(links) - links)[used], links[used])]
        order = np.lexsort((pairs, text := np.repeat(text, links[used])))
        text, pairs = text[order], pairs[order]
        first = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pairs, prepend=-1))
        return sizes, digests, text[first], pairs[first], np.diff(first, append=len(pairs))


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, sentencepiece_model: bytes) -> PieceAligner:
    return PieceAligner(byte_level, sentencepiece_model)


def _align_texts(byte_level: bytes, sentencepiece_model: bytes) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentencepiece_model)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                sizes, digests, text, pairs, times = aligner.align(part["text"].to_pylist())
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"], "id": part["id"], "n_a": sizes[:, 0], "n_b": sizes[:, 1],
                    "n_groups": sizes[:, 2], "n_links": sizes[:, 3], "groups_sha256": pa.array(digests, pa.string()),
                    "links": pa.ListArray.from_arrays(
                        np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32), links)})
    return align


def align_tokenizers(docs: DataFrame, byte_level: bytes, sentencepiece_model: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on all texts; the arguments are the contents of their files.

    Returns two tables. The first has one row per row of ``docs``: ``id``, numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links`` (pairs of tokens within a group), ``groups_sha256`` and the counted ``links``. The
    second has one row per linked pair of token ids: ``a``, ``b``, ``pair``, ``documents`` that hold the link, and
    ``best``, whether no other partner of ``a`` is in more documents.

    NULL and empty texts have no tokens, and neither have texts that a tokenizer does not
    give back byte for byte. Rows with repeated or missing ids are counted each for itself.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(_align_texts(byte_level, sentencepiece_model), ALIGNED), "aligned_texts")
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.count("*").alias("documents"))
    # At most as many partners as the second vocabulary has tokens.
    partners = Window.partitionBy("a")
    pairs = stored(counts.select(
        F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b"),
        "pair", "documents").withColumn("best", F.col("documents") == F.max("documents").over(partners)), "token_pairs")
    return aligned, pairs


def document_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers align on every document, and how usual its links are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned, pairs = align_tokenizers(read_corpus(spark, source_dir, "documents"), *contents)
    usual = aligned.select("row", F.inline("links")).join(pairs.select("pair", "documents", "best"), "pair") \
        .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.drop("links").join(usual, "row", "left").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
