"""License notices in texts, found by an exact set-similarity join."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import per_text, terms

# Short names of licenses; their words must stand together and in order.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary notices, any wording close enough counts.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool

    @cached_property
    def distinct(self) -> frozenset[bytes]:
        return frozenset(self.words)


def templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> list[Template]:
    return [Template(v, tuple(terms(k)), p) for p, group in ((True, phrases), (False, notices)) for k, v in group.items()]


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often the templates' words occur in the whole corpus.

    Each task adds up its own rows, so one small row per word and task is
    shuffled, and one per word of the templates reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(vocabulary.__contains__, terms(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"]
        )

    counts = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


class TemplateJoin:
    """Finds every text block that contains enough of a template's words.

    A block is as many consecutive words as the template has (the whole text if
    it is shorter).  Containment is the share of the template's distinct words
    in the block; a phrase needs all of them, together and in order.
    """

    def __init__(self, found: list[Template], frequencies: dict[bytes, int], threshold: float):
        self.templates, self.needed, self.prefixes = found, [], {}
        self.vocabulary = {w for t in found for w in t.words}
        for number, template in enumerate(found):
            ordered = sorted(set(template.words), key=lambda word: (frequencies.get(word, 0), word))
            needed = len(ordered) if template.phrase else math.ceil(threshold * len(ordered) - 1e-9)
            self.needed.append(needed)
            # a block with enough of the words has one of these, the rarest
            for word in ordered[: len(ordered) - needed + 1]:
                self.prefixes.setdefault(word, []).append(number)

    def matches(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and template, first word and containment of each match."""
        words = terms(text)
        known = [i for i, w in enumerate(words) if w in self.vocabulary]
        found: dict[tuple[int, int], float] = {}
        for place, at in enumerate(known):
            for number in self.prefixes.get(words[at], ()):
                template, needed = self.templates[number], self.needed[number]
                size = len(template.words)
                if len(words) < needed:  # length
                    continue
                # position: blocks over this word reach only so many words of templates
                before = place - bisect.bisect_left(known, at - size + 1)
                after = bisect.bisect_left(known, at + size) - place
                if before + after < needed:
                    continue
                for start in range(max(0, at - size + 1), min(at, max(0, len(words) - size)) + 1):
                    if (number, start) in found:
                        continue
                    block = words[start : start + size]
                    shared = len(template.distinct.intersection(block))
                    if shared >= needed and (not template.phrase or tuple(block) == template.words):
                        found[number, start] = shared / len(template.distinct)
        return len(words), [(*key, share) for key, share in sorted(found.items())]


def scan_licenses(
    docs: DataFrame, keep: list[str], text_col: str = "text", threshold: float = 0.9,
    found: list[Template] | None = None,
) -> DataFrame:
    """The ``keep`` columns of every document with ``n_words`` and ``matches``:
    label, whether it is a phrase, first word and containment.

    The templates are few and sent to every task, so documents aren't shuffled.
    Null and empty texts match nothing; rows are independent of each other.
    """
    found = found or templates()
    join = TemplateJoin(found, word_frequencies(docs, {w for t in found for w in t.words}, text_col), threshold)

    def rows(text: str | None) -> tuple[int, list[dict]]:
        n_words, hits = join.matches(text)
        names = [(join.templates[n], start, share) for n, start, share in hits]
        return n_words, [
            {"label": t.label, "phrase": t.phrase, "first_word": start, "containment": share} for t, start, share in names
        ]

    match = "struct<label:string,phrase:boolean,first_word:long,containment:double>"
    return per_text(docs, keep, text_col, f"n_words long, matches array<{match}>", rows)
