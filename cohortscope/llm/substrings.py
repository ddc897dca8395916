"""Removal of word sequences that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.stored import stored
from cohortscope.llm.words import row_key, window_hashes, word_hashes, words


def seeds(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The half-length windows that stand for the full windows of one text.

    Of all half-length windows inside a full window, the one with the smallest
    hash represents it, wherever the same words occur.  Returned are, for each
    representative: its hash, the first and last start of the full windows it
    stands for, and a hash of all their words.
    """
    half = (window + 1) // 2
    short, full = window_hashes(hashes, half), window_hashes(hashes, window)
    if not len(full):
        none = np.empty(0, np.int64)
        return none, none, none, none
    views = np.lib.stride_tricks.sliding_window_view(short, window - half + 1)
    at = np.arange(len(full)) + views.argmin(axis=1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(full)) - 1
    own = at[first]
    parts = [full[first], full[last], (own - first).astype(np.uint64), (last - first).astype(np.uint64)]
    context = window_hashes(np.stack(parts, axis=1).reshape(-1), len(parts))[:: len(parts)]
    return short[own].view(np.int64), first, last, context.view(np.int64)


def _covered(n_words: int, spans: list[tuple[int, int]]) -> np.ndarray:
    edges = np.zeros(n_words + 1, np.int64)
    for first, past in spans:
        edges[first] += 1
        edges[past] -= 1
    return np.cumsum(edges[:-1]) > 0


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """The word ranges ``spans`` of each document, by ``row`` (see ``row_key``),
    that windows occurring more than once cover.

    The length is doubled once.  First only half-length windows are counted, and
    of them only the representatives, about a tenth.  Those found once end there:
    the same full window has the same representative everywhere, so none that
    repeats is lost, and shorter levels before would not change the result.  Where one repeats, it is extended on both sides to all full
    windows it stands for: if the extensions agree everywhere, all those windows
    repeat; if not, each full window is counted by itself.
    """
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [seeds(word_hashes(words(t.as_py())), window) for t in part.column(1)]
                row = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
                seed, first, last, context = (np.concatenate(c) for c in zip(*found))
                columns = [pa.array(row), pa.array(seed), pa.array(context)]
                columns += [pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "seed", "context", "first", "last"])

    found = rows.mapInArrow(represent, "row long, seed long, context long, first int, last int")
    repeated = (
        found.groupBy("seed")
        .agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1")
        .select("seed", F.expr("low = high").alias("alike"))
    )
    survivors = (
        found.select("row", "seed", "first", "last")
        .join(stored(repeated, "repeated-seeds"), "seed")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "last", "alike")).alias("found"))
    )
    survivors = stored(survivors, "repeated-half-windows")
    sure = survivors.select("row", F.explode(F.filter("found", lambda f: f["alike"])).alias("f")).select(
        "row", F.col("f.first").alias("first"), (F.col("f.last") + window).alias("past")
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, open_ in zip(*(batch.column(i) for i in range(3))):
                full = window_hashes(word_hashes(words(text.as_py())), window).view(np.int64)
                at = np.concatenate([np.arange(o["first"], o["last"] + 1) for o in open_.as_py()])
                columns = [pa.array(np.full(len(at), row.as_py())), pa.array(at.astype(np.int32)), pa.array(full[at])]
                yield pa.RecordBatch.from_arrays(columns, ["row", "first", "full"])

    unsure = survivors.select("row", F.filter("found", lambda f: ~f["alike"]).alias("open")).where("size(open) > 0")
    windows = rows.join(unsure, "row").select("row", "text", "open").mapInArrow(extend, "row long, first int, full long")
    windows = stored(windows, "full-windows")
    again = stored(windows.groupBy("full").count().where("count > 1").select("full"), "repeated-windows")
    more = windows.join(again, "full").select("row", "first", (F.col("first") + window).alias("past"))
    return sure.unionByName(more).groupBy("row").agg(F.collect_set(F.struct("first", "past")).alias("spans"))


def drop_repeated_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """Every document's id with ``n_words``, ``n_removed`` and ``kept``, its words
    outside all repeated windows, joined by single spaces.

    A window is ``window`` consecutive words; it is repeated if the same words
    start at any other place, in the same document too.  All windows are judged
    on the input.  Null, empty and short texts have no window and lose nothing
    (``kept`` is empty without words); repeated rows are copies of each other.
    """
    spans = repeated_spans(docs, id_col, text_col, window)
    chosen = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    joined = chosen.join(spans, "row", "left").select("id", "text", "spans")
    id_type = joined.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                own = words(text.as_py())
                gone = _covered(len(own), [(s["first"], s["past"]) for s in found.as_py() or ()])
                totals.append(len(own))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(own, gone.tolist()) if not g).decode("utf-8", "surrogatepass"))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    made = joined.mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept string")
    return made.withColumnRenamed("id", id_col)
