from cohortscope.llm.licenses import TemplateJoin, scan_licenses, templates
from cohortscope.llm.words import terms


def plain_matches(text, threshold=0.9):
    words, out = terms(text), []
    for t in templates():
        size, distinct = len(t.words), set(t.words)
        for start in range(max(0, len(words) - size) + 1):
            block = words[start : start + size]
            share = len(distinct & set(block)) / len(distinct)
            if tuple(block) == t.words if t.phrase else share >= threshold - 1e-12:
                out.append((t.label, t.phrase, start, share))
    return len(words), sorted(out)


def test_join_equals_comparing_every_block(make_docs, prose):
    # made-up documents around customary license wording
    texts = [
        None, "", "MIT", "The MIT License. mit license", "license mit", "Licensed under the Apache License, Version 2.0.",
        "GNU General Public License; general public  license", "All rights reserved", "reserved rights: all, all",
        f"{prose(30)} permission is hereby granted, free of charge, to any person obtaining a copy of the software {prose(9)}",
        "licensed under CC BY-NC 4.0", "under the " * 500, "mit\nlicense mit license",
    ]
    found = scan_licenses(make_docs(texts), ["doc_id"]).collect()
    assert len(found) == len(texts)
    for r in found:
        got = sorted((m.label, m.phrase, m.first_word, m.containment) for m in r.matches)
        assert (r.n_words, got) == plain_matches(texts[r.doc_id])


def test_word_order_does_not_change_the_result():
    text = "all rights reserved by all who hold rights; this source code form is subject to the terms of mozilla public license"
    for frequencies in ({}, {w: i for i, w in enumerate(sorted(terms(text)))}):
        join = TemplateJoin(templates(), frequencies, 0.9)
        hits = sorted((join.templates[n].label, join.templates[n].phrase, s, c) for n, s, c in join.matches(text)[1])
        assert hits == plain_matches(text)[1]


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([]), ["doc_id"]).count() == 0
