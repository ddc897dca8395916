import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortscope.llm import alignment

TEXTS = [
    None, "", " ", "a", "Plain words, and more words.", "naïve café 日本語 \U0001f600", "<|endoftext|> stays text </s> <unk>",
    "two  spaces\n\nand\ttabs ", "▁ is a sign", "ﬁ ligature", "x" * 300, "Plain words, and more words.", "12345 1e10 \x00 \x7f",
    "the the the " * 50,
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(paths, texts):
    """Groups, links and corpus counts, token by token."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    chars = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in chars} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in chars)}
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], [], 0))
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in (a_bytes, b_bytes)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        spans = [list(zip([0, *e], e)) for e in ends]
        overlaps = sum(s < f and r < e for s, e in spans[0] for r, f in spans[1])
        groups = [
            tuple([i for i, end in zip(ids, e) if low < end <= high] for ids, e in zip((a, b), ends))
            for low, high in zip([0, *cuts], cuts)
        ]
        found.append((a, b, groups, [(x[-1], y[-1]) for x, y in groups], overlaps))
    counts = Counter(link for f in found for link in f[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (
            len(a), len(b), len(groups), overlaps, sum(len(x) * len(y) for x, y in groups),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
            len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
        )
        for a, b, groups, links, overlaps in found
    ]


def aligned(spark, make_docs, paths, texts):
    docs = make_docs(texts)
    files = alignment.read_tokenizers(spark, *paths)
    result = alignment.with_link_counts(alignment.align_tokens(docs, files, ["doc_id"]))
    rows = {r[0]: tuple(r[1:]) for r in result.collect()}
    assert len(rows) == len(texts)
    return [rows[i] for i in range(len(texts))]


def test_alignment_matches_plain_python(spark, make_docs, paths):
    rng = random.Random(3)
    pieces = ["the", " of", "Ünï", "code", " ", "\n", "日本", "1", "23", ",", "'s", "é", "zz", "\U0001f680", "ing", " re"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(60)]
    assert aligned(spark, make_docs, paths, texts) == plain(paths, texts)


def test_large_vocabularies_give_the_same_counts(spark, make_docs, paths, monkeypatch):
    """Ids of more than 16 bits make longer links."""
    pair = alignment._pair(alignment.read_tokenizers(spark, *paths))
    texts = [t for t in TEXTS if t][:6]
    short, pair.bits = alignment._align(pair, texts)[-1], 32
    wide = alignment._align(pair, texts)[-1]
    for few, many in zip(short, wide):
        few, many = np.frombuffer(few, "<u4"), np.frombuffer(many, "<u8")
        assert (few >> 16 == many >> 32).all() and (few & 0xFFFF == many & 0xFFFFFFFF).all()


def test_small_blocks_give_the_same_counts(spark, make_docs, paths, monkeypatch):
    whole = aligned(spark, make_docs, paths, TEXTS)
    docs, files = make_docs(TEXTS), alignment.read_tokenizers(spark, *paths)
    tokens = alignment.align_tokens(docs, files, ["doc_id"])
    monkeypatch.setattr(alignment, "_BLOCK_LINKS", 5)
    assert {tuple(r[1:]) for r in alignment.with_link_counts(tokens.repartition(7)).collect()} == set(whole)


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_tables_without_tokens(spark, make_docs, paths, texts):
    assert aligned(spark, make_docs, paths, texts) == [(0, 0, 0, 0, 0, "", 0, 0, 0)] * len(texts)


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    dense = [(rng.random(shape) < 0.3).astype(int) for shape in ((20, 30), (30, 15))]
    sparse = [
        alignment.Incidence(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1]) for m in dense
    ]
    for limit in (1, 40, 10_000):
        rows, columns, values = alignment.row_products(*sparse, limit=limit)
        product = np.zeros((20, 15), int)
        product[rows, columns] = values
        assert (product == dense[0] @ dense[1]).all()
    back = sparse[0].transposed().transposed()
    assert (back.columns == sparse[0].columns).all() and (back.starts == sparse[0].starts).all()
