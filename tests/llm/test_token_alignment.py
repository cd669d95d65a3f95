"""Token groups and links against a plain walk over both tokenizers' bytes, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from commerce_marts.llm import token_alignment
from commerce_marts.llm.token_alignment import PieceAligner, byte_level_alphabet, document_alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the folder of public tokenizers in TOKENIZER_DIR")

ODD = ["", None, " ", "\n", "a", " a", "a ", "a  b", "two\n\nlines \n", "é à ü ß", "emoji 🎉🎉 ﷽ ฺ", "日本語 テキスト",
       "<|endoftext|> </s> <s> <unk> <0x41>", "lower ▁ one", "tab\tand\r\nreturn", "12,345.67 %", "don't we'll I'm",
       "a b  c", "é combining", "nul\x00byte", "x" * 3000, "word " * 2000]


def expected(texts):
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    alphabet = byte_level_alphabet()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
    rows, documents = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, piece_bytes(i)) for i in second.encode(text)]
            whole = (" " + text).encode()
            if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
                while a:
                    xs, ys, n, m = [a[0][0]], [b[0][0]], len(a.pop(0)[1]), len(b.pop(0)[1])
                    while n != m:
                        if n < m:
                            n += len(a[0][1])
                            xs.append(a.pop(0)[0])
                        else:
                            m += len(b[0][1])
                            ys.append(b.pop(0)[0])
                    groups.append((xs, ys))
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        documents.update(links.keys())
        rows.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for groups, links in rows:
        line = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        yield (sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), sum(links.values()),
               sum(n for pair, n in links.items() if documents[pair] == best[pair[0]]),
               sum(n * documents[pair] for pair, n in links.items()), hashlib.sha256(line.encode()).hexdigest() if line else "")


def test_alignment_equals_a_plain_walk(spark, tmp_path):
    dice = random.Random(1)
    parts = [" ", "  ", "\n", "the", "Straße", "año", "é", "🎉", "x1", "'s", "don't", ".", "—", "▁", "un", "believ", "able", "7"]
    texts = ODD + ["".join(dice.choice(parts) for _ in range(dice.randrange(1, 60))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0


def test_recurring_pieces_outlast_rare_ones(monkeypatch):
    files = [open(f"{FOLDER}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    usual = "these words come again and again"
    batches = [[usual, None, " ".join(f"rare{i}x{j}" for j in range(40)), usual + " é\n"] for i in range(12)]
    whole = [PieceAligner(*files).align(texts) for texts in batches]
    monkeypatch.setattr(token_alignment, "KEPT_PIECES", 100)
    monkeypatch.setattr(token_alignment, "JOINED_PIECES", 7)
    aligner = PieceAligner(*files)
    for texts, expected_parts in zip(batches, whole):
        for got, wanted in zip(aligner.align(texts), expected_parts):
            assert list(map(str, got)) == list(map(str, wanted))
        assert len(aligner.numbers) == len(aligner.groups) <= 160
    aligner.forget()
    assert " again" in aligner.numbers and " rare0x0" not in aligner.numbers
