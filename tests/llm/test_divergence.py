import random
import re
from collections import Counter, defaultdict

import pytest

from cohortscope.llm import divergence


def plain(rows, min_docs, top):
    """The same report by counting in plain Python."""
    rows = [tuple(v or "" for v in r) for r in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(lower)) for _, _, t in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        docs, counts = Counter(), defaultdict(Counter)
        for (doc_lang, source, _), found in zip(rows, words):
            if doc_lang == lang:
                docs.update(set(found))
                counts[source].update(found)
        kept = [t for t, n in docs.items() if n >= min_docs]
        everywhere = sum(counts.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = {s: shares(c) for s, c in counts.items()}, shares(everywhere)
        for source in counts:
            others = [(-sum((p[source][t] - q[t]) ** 2 // q[t] for t in kept), s) for s, q in p.items() if s != source]
            apart = [
                (-((p[source][t] - whole[t]) ** 2 // whole[t]), t)
                for t in kept if counts[source][t] and p[source][t] > whole[t]
            ]
            by_bytes = lambda found: sorted(found, key=lambda f: (f[0], f[1].encode()))
            out |= {(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(by_bytes(others), 1)}
            out |= {(lang, source, "term", t, -v, i) for i, (v, t) in enumerate(by_bytes(apart)[:top], 1)}
    return out


def report(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    found = [tuple(r) for r in divergence.source_divergences(docs, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_odd_rows_match_a_plain_count(spark):
    rng = random.Random(5)
    terms = ["a", "B", "b", "é", "É", "日本", "ab1c", "\U0001f600", "￮", "--", "z\x00y", "O'Neil", "ß"]
    rows = [
        (rng.choice(["en", "de", None, ""]), rng.choice(["x", "y", "Z", None]), " ".join(rng.choices(terms, k=rng.randint(0, 9))))
        for _ in range(120)
    ]
    rows += [("en", "x", None), ("en", "silent", ""), ("fr", "one", "rare words only"), ("fr", "two", None), ("it", "lone", "a a a")]
    rows += [("en", "copies", "Same text again")] * 5
    assert report(spark, rows, min_docs=3, top_terms=4) == plain(rows, 3, 4)


def test_stripes_handed_on_early_give_the_same_sums(spark):
    rows = [("en", f"s{i % 3}", f"common {'often ' * (i % 4)} w{chr(97 + i % 7)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(2)
    whole, early = (
        {(r.lang, r.term, frozenset(r.sources.items())) for r in divergence.term_stripes(docs, max_bytes=n).collect()}
        for n in (1 << 20, 40)
    )
    assert whole == early and len(whole) == 10


@pytest.mark.parametrize("rows", [[], [("en", "x", None)]])
def test_tables_without_terms(spark, rows):
    assert report(spark, rows) == set()


def test_clashing_columns_are_ignored(spark):
    rows = [("en", s, "one two two", 1, 2) for s in "abc"]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term int, shares int")
    assert {r.value for r in divergence.source_divergences(docs).where("part = 'pair'").collect()} == {0}
