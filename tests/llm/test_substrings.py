from collections import Counter

from cohortscope.llm.substrings import drop_repeated_substrings


def plain_cut(texts, window):
    found = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in found for i in range(len(w) - window + 1))
    out = []
    for w in found:
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_cut_equals_counting_every_window(make_docs, prose):
    passage, base = prose(60).split(), prose(200)
    edited = base.split()
    edited[90] = "edited"
    texts = [
        None, "", "short", base, base, " ".join(edited), " ".join(edited[:60]), prose(500),
        f"{prose(40)} {' '.join(passage)} {prose(40)}", f"{prose(9)} {' '.join(passage[:36])}\n{prose(30)}",
        f"{' '.join(passage[20:55])} {prose(3)}", f"{' '.join(passage[21:55])} {prose(3)}", "de " * 34, "la " * 36,
        "a b c d e " * 30, "x " * 20 + "a b c d e " * 8 + prose(5), prose(50) * 2, f"{base} end",
    ]
    for window in (35, 8, 3):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_substrings(make_docs(texts), window=window).collect()}
        assert [found[i] for i in range(len(texts))] == plain_cut(texts, window)


def test_random_small_alphabet(make_docs):
    import random

    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    found = {r.doc_id: r.n_removed for r in drop_repeated_substrings(make_docs(texts), window=9).collect()}
    assert [found[i] for i in range(40)] == [c[1] for c in plain_cut(texts, 9)]


def test_repeated_rows_null_ids_and_empty_table(make_docs, prose):
    text = prose(50)
    rows = drop_repeated_substrings(make_docs([text, text, prose(50)], [5, 5, None])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 50, 50]
    assert drop_repeated_substrings(make_docs([])).count() == 0
