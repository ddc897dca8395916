import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import bpe

TEXTS = [None, "", " ", "It's 12 o'clock,\n\n  isn't it?  ", "日本語 naïve café", "<|endoftext|>", "\U0001f600  x", "a" * 3000]


def test_encoding_matches_the_library_and_decodes_back(make_docs, ranks):
    texts = [*TEXTS, "word and number 12  \n" * 20_000]
    encoded = bpe.encode_texts(make_docs(texts), ranks, ["doc_id"])
    rows = encoded.select("*", bpe.decode_ids(F.col("ids"), ranks).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == bpe.encoding(ranks).encode_ordinary(text)
        assert r.n_tokens * 4 == len(r.ids) and bytes(r.back) == text.encode()


def test_cuts_leave_the_tokens_unchanged(ranks, monkeypatch):
    import random

    monkeypatch.setattr(bpe, "_PIECE_CHARS", 20)
    rng, coder = random.Random(1), bpe.encoding(ranks)
    parts = ["a", "Bc", " ", "  ", "\n", "'s", "9", "é", "　", "\x1c", "!", "日本", "\xa0", "\t "]
    for _ in range(200):
        text = "".join(rng.choices(parts, k=200))
        assert bpe.encode(coder, text) == coder.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 12_000, " " * 12_000 + "a", "b" + "\n" * 12_000 + "c", "x" + " \n" * 8_000 + "  y"])
def test_long_white_space_is_one_match(ranks, monkeypatch, text):
    coder = bpe.encoding(ranks)
    expected = coder.encode_ordinary(text)
    monkeypatch.setattr(bpe, "_PIECE_CHARS", 1000)
    assert bpe.encode(coder, text) == expected


def test_white_space_beyond_the_matcher(ranks):
    text = "a" + " " * 2_000_000 + "b"
    coder = bpe.encoding(ranks)
    assert coder.decode(bpe.encode(coder, text)) == text
