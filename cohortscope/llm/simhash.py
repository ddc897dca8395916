"""Near-duplicate documents by SimHash fingerprints and deletion variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.stored import stored
from cohortscope.llm.words import per_text

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; a text shorter than a shingle counts as one shingle,
    and a null or wordless text has fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(found)) - 1 :]
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        part = [digest(joined[s:e], _SEED) for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(ends), bitorder="little")
    return int(majority.view("<i8")[0])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Of all links within a small group, just enough to connect what belongs
    together: fewer than the group has members."""
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= max_bits
    free, links = np.ones(len(prints), bool), []
    for first in range(len(prints)):
        todo = [first] if free[first] else []
        free[first] = False
        while todo:
            at = todo.pop()
            found = np.flatnonzero(near[at] & free).tolist()
            free[found] = False
            links += [(int(prints[at]), int(prints[i])) for i in found]
            todo += found
    return links


def fingerprint_links(prints: DataFrame, max_bits: int, bucket_rows: int = 256) -> DataFrame:
    """Links ``(a, b)`` that join every pair of the distinct fingerprints
    ``(print)`` within ``max_bits`` differing bits, directly or through others.

    The 64 bits are cut into so few segments that, of two fingerprints within
    the distance, one segment differs by at most one bit.  Each fingerprint is
    indexed under every segment with every single bit of it left out; equal
    entries meet and are verified.

    Where more than ``bucket_rows`` fingerprints share an entry, comparing all
    of them would grow with the square of the group.  Those fingerprints leave
    out bits of the whole word instead: two of them are within the distance
    exactly if one of them can reach the other's side by flipping half of the
    allowed bits each, so all that reach the same word are linked to the
    smallest of them.  That is exact too and grows with the group's size.
    """
    segments = max_bits // 2 + 1
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    masks = [(1 << high) - (1 << low) & ~(1 << bit) for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)]
    variants = prints.select("print", F.explode(_longs(masks)).alias("mask")).select(
        "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("entry")
    )
    sized = variants.withColumn("size", F.count("*").over(Window.partitionBy("entry"))).where("size > 1")

    groups = sized.where(F.col("size") <= bucket_rows).groupBy("entry").agg(F.collect_list("print").alias("prints"))
    near = lambda a, b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    linked = groups.where(F.exists("prints", lambda a: F.exists("prints", lambda b: near(a, b))))

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for group in batch.column(0) for link in spanning_links(group.values.to_numpy(), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    pairs = linked.select("prints").mapInArrow(span, "a long, b long")

    crowded = sized.where(F.col("size") > bucket_rows).select("print").distinct()
    reached = crowded.select("print", F.explode(_longs(_flips((max_bits + 1) // 2))).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("word"), F.bit_count("flip").alias("flips")
    )
    hub = F.min(F.when(F.col("flips") <= max_bits // 2, F.col("print"))).over(Window.partitionBy("word"))
    stars = reached.select(F.col("print").alias("a"), hub.alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def _flips(most: int) -> list[int]:
    """Every 64-bit mask with up to ``most`` bits set."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]


def _longs(masks: list[int]) -> Column:
    """A constant array of 64-bit masks, written as one text to keep plans small."""
    signed = (str(m - ((m >> 63) << 64)) for m in masks)
    return F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    Null, empty and wordless texts share fingerprint 0 and so one group.  Rows
    with a null id get the smallest id of their group, null if it has none; a
    repeated id counts once in each group it falls into.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    made = per_text(docs, [id_col], text_col, "print long", lambda t: (fingerprint(t, shingle_words),))
    prints = stored(made.withColumnRenamed(id_col, "id"), "fingerprints")

    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    linked = connected_components(fingerprint_links(firsts.select("print"), max_bits))
    classes = firsts.join(linked, firsts["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("class")
    )
    classes = stored(classes, "near-duplicate-classes")
    lowest = stored(classes.groupBy("class").agg(F.min("first").alias("component_id")), "lowest-documents")
    named = classes.join(lowest, "class").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
