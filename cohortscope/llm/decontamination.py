"""Benchmark decontamination by Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.llm.stored import stored
from cohortscope.llm.words import terms

_BLOCK = 3  # words in a block of the shift table
_HITS = "n_words long, spans array<struct<first:int,past:int>>, items array<string>"


@dataclass
class PatternSet:
    """Patterns of one length: for each block of words the distance that the
    search may move on, and under each final block the patterns to compare."""

    length: int
    shifts: dict[tuple, int] = field(default_factory=dict)
    buckets: dict[tuple, dict[tuple, set[str | None]]] = field(default_factory=dict)

    @property
    def block(self) -> int:
        return min(_BLOCK, self.length)

    def add(self, pattern: tuple, item: str | None) -> None:
        size = self.block
        for end in range(size, self.length + 1):
            block = pattern[end - size : end]
            self.shifts[block] = min(self.shifts.get(block, self.length), self.length - end)
        self.buckets.setdefault(pattern[-size:], {}).setdefault(pattern, set()).add(item)

    def search(self, found: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Start and items of every occurrence, from left to right."""
        size, length = self.block, self.length
        skip, shifts, end = length - size + 1, self.shifts, length
        while end <= len(found):
            block = tuple(found[end - size : end])
            shift = shifts.get(block, skip)
            if not shift:
                items = self.buckets[block].get(tuple(found[end - length : end]))
                if items is not None:
                    yield end - length, items
                shift = 1
            end += shift


def pattern_sets(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSet]:
    """Every ``window`` consecutive words of each item; a shorter item whole."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        found = terms(text)
        length = min(window, len(found))
        for at in range(len(found) - length + 1 if length else 0):
            sets.setdefault(length, PatternSet(length)).add(tuple(found[at : at + length]), item)
    return list(sets.values())


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", item_col: str = "item_id",
    window: int = 13, block_bytes: int = 16 << 20,
) -> DataFrame:
    """The ``keep`` columns of every document with ``n_words``, ``spans`` (the
    word ranges inside occurrences of benchmark windows, merged and in order)
    and ``items``, the ids of the items with an occurring window, sorted as text.

    The benchmark is searched in blocks of at most about ``block_bytes`` of
    text, so no task holds more of it; with several blocks, each pass over the
    documents ends in a table in the checkpoint folder.  Null and empty texts
    match nothing, a null item id marks words but isn't listed, and repeated
    items count once.  An empty benchmark leaves every document clean.
    """
    shape = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(_HITS).fields])
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    block_of = F.pmod(F.xxhash64(F.col(item_col), F.col("text")), F.lit(blocks))
    done = docs.select(*keep, F.col(text_col).alias("__text"), F.expr("null").cast(StructType.fromDDL(_HITS)).alias("__hits"))
    for number in range(blocks):
        rows = benchmark.where(block_of == number).select(F.col(item_col).cast("string"), "text").collect()
        done = done.withColumn("__hits", _search(pattern_sets([tuple(r) for r in rows], window))("__text", "__hits"))
        if number < blocks - 1:
            done = stored(done, "benchmark-hits")
    return done.select(*keep, "__hits.*").to(shape)


def _search(sets: list[PatternSet]):
    @F.arrow_udf(StructType.fromDDL(_HITS))
    def hits(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(texts, before):
            found, old = terms(text.as_py()), old.as_py() or {"spans": [], "items": []}
            spans, names = [(s["first"], s["past"]) for s in old["spans"]], set(old["items"])
            for patterns in sets:
                for start, items in patterns.search(found):
                    spans.append((start, start + patterns.length))
                    names |= items
            out.append({"n_words": len(found), "spans": merge_spans(spans), "items": sorted(names - {None})})
        span = pa.struct([("first", pa.int32()), ("past", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return hits


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Half-open ranges in order, overlapping and touching ones joined."""
    merged: list[dict[str, int]] = []
    for first, past in sorted(spans):
        if merged and first <= merged[-1]["past"]:
            merged[-1]["past"] = max(past, merged[-1]["past"])
        else:
            merged.append({"first": first, "past": past})
    return merged


def contamination(hits: DataFrame, one_in: int = 20) -> DataFrame:
    """Adds ``n_hit``, the words inside occurrences, and ``contaminated``: at
    least one word in ``one_in`` is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    )
