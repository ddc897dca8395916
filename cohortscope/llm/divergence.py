"""How far the wording of each source lies from other sources and from its language.

Tasks fold whole documents into stripes: for every term of a language, in how
many documents of each source it stands and how often.  Stripes are merged by
term; each merged stripe then gives its term's share in every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.stored import stored
from cohortscope.llm.words import runs

# Letters and every byte of a non-ASCII character stay, capitals become small
# letters, and all else separates terms.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

_STRIPE = "lang string, term string, sources array<struct<source: string, docs: long, n: long>>"

# Shares are in billionths, with one added to every count so that none is zero.
_SHARE = "1 + (1000000000BD * ({n} + 1)) div ({total} + kept)"


def _stripes(langs: pa.DictionaryArray, sources: pa.DictionaryArray, texts: pa.Array) -> pa.RecordBatch:
    """Folds some documents, whose terms are separated by spaces, into stripes.

    The empty term, which no text holds, counts the documents themselves, so
    that sources without any term are known too.
    """
    found = pc.ascii_split_whitespace(texts)
    terms = pa.concat_arrays([found.flatten(), pa.array([""])]).dictionary_encode()
    codes, names = terms.indices.to_numpy(), terms.dictionary
    docs, blank = pc.list_parent_indices(found).to_numpy(), codes[-1]
    real = codes[:-1] != blank
    n_docs, n_terms, n_sources = len(texts), len(names), len(sources.dictionary)
    in_doc = np.concatenate((docs[real] * n_terms + codes[:-1][real], np.arange(n_docs) * n_terms + blank))

    entries, counts = np.unique(in_doc, return_counts=True)
    docs, codes = np.divmod(entries, n_terms)
    places = (langs.indices.to_numpy()[docs] * np.int64(n_terms) + codes) * n_sources + sources.indices.to_numpy()[docs]
    entries, places, n_docs = np.unique(places, return_inverse=True, return_counts=True)
    stripes, source = np.divmod(entries, n_sources)
    keys, starts = np.unique(stripes, return_index=True)
    lang, term = np.divmod(keys, n_terms)
    columns = [sources.dictionary.take(pa.array(source)), pa.array(n_docs), pa.array(np.bincount(places, counts).astype(np.int64))]
    rows = pa.StructArray.from_arrays(columns, ["source", "docs", "n"])
    starts = pa.array(np.append(starts, len(rows)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), names.take(pa.array(term)), pa.ListArray.from_arrays(starts, rows)],
        ["lang", "term", "sources"],
    )


def _fold(max_bytes: int):
    """Folds whole documents into stripes, which are handed on for about every ``max_bytes`` of text."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (column.dictionary_encode() for column in batch.columns[:2])
            text = batch.column(2)
            _, offsets, data = text.buffers()
            letters = pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTER_BYTES))
            terms = pa.StringArray.from_buffers(len(text), offsets, letters, offset=text.offset)
            for at, to in runs(pc.binary_length(text).to_numpy(), max_bytes):
                yield _stripes(*(column.slice(at, to - at) for column in (langs, sources, terms)))

    return fold


def term_stripes(
    docs: DataFrame, min_docs: int = 3, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    max_bytes: int = 1 << 24,
) -> DataFrame:
    """``(lang, term, sources)``: for each term in at least ``min_docs`` documents
    of a language, its documents and occurrences by source.

    The row of the empty term lists every source of the language with its
    number of documents.
    """
    read = docs.select(
        F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    counts = read.mapInArrow(_fold(max_bytes), _STRIPE).repartition("lang", "term").select("lang", "term", F.inline("sources"))
    merged = counts.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    stripes = merged.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("sources")
    )
    return stripes.where((F.col("docs") >= min_docs) | (F.col("term") == "")).select("lang", "term", "sources")


def _languages(stripes: DataFrame) -> DataFrame:
    """One row per language: its number of ``kept`` terms, their ``total``
    occurrences, and the same total for each of its sources."""
    counted = stripes.select("lang", "term", F.explode("sources").alias("source", "n"))
    real = F.when(F.col("term") != "", F.col("n")).otherwise(0)
    sources = counted.groupBy("lang", "source").agg(F.sum(real).alias("total"))
    totals = sources.groupBy("lang").agg(
        F.sum("total").alias("total"), F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")
    )
    return totals.join(stripes.groupBy("lang").agg((F.count("*") - 1).alias("kept")), "lang")


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergences of every source from every other, summed over a task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.column(1).take(pa.array(np.flatnonzero(codes == code)))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            found = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for at, own in enumerate(shares.T):
                away = own[:, None] - shares
                found[at] += (away * away // shares).sum(axis=0)
    for lang, found in sums.items():
        own, other = np.indices(found.shape, np.int32).reshape(2, -1)
        columns = [pa.array([lang] * found.size, pa.string()), pa.array(own), pa.array(other), pa.array(found.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "own", "other", "value"])


def source_divergences(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, **columns: str) -> DataFrame:
    """Ranks, for each source of each language, the other sources by divergence
    and the terms that set it apart from its language.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the
    item is another source and the value the chi-square-like sum of
    ``(p - q)² / q`` over all kept terms, p and q being a term's shares in the
    two sources.  In part ``term`` the item is a term with a larger share in
    the source than in the language, up to ``top_terms`` of them.  Shares are
    whole billionths, so results are exact and the same in every run.  Equal
    values rank by item.

    Null languages, sources and texts count as empty ones.  Every row is a
    document, repeats included.  Sources without terms take part; in a language
    that keeps no term all values are 0.  An empty table gives no rows.  Other
    columns are not read.  ``columns`` may name ``lang_col``, ``source_col`` and
    ``text_col``.  The result holds every pair of sources of a language, so
    sources should number thousands at most.
    """
    stripes = stored(term_stripes(docs, min_docs, **columns), "term-stripes")
    languages = stored(_languages(stripes), "languages")
    share = _SHARE.format(n="coalesce(sources[g.source], 0)", total="g.total")
    shares = stripes.where("term <> ''").join(languages, "lang").withColumn("shares", F.expr(f"transform(groups, g -> {share})"))

    pairs = shares.select("lang", "shares").mapInArrow(_sum_pairs, "lang string, own int, other int, value long")
    places = F.sequence(F.lit(0), F.size("groups") - 1)
    none = languages.select("lang", F.explode(places).alias("own"), places.alias("all"))
    none = none.select("lang", "own", F.explode("all").alias("other"), F.lit(0).cast("long").alias("value"))
    summed = pairs.unionByName(none).where("own <> other").groupBy("lang", "own", "other").agg(F.sum("value").alias("value"))
    between = summed.join(languages.select("lang", "groups"), "lang").select(
        "lang", F.expr("groups[own].source").alias("source"), F.lit("pair").alias("part"),
        F.expr("groups[other].source").alias("item"), "value",
    )

    everywhere = _SHARE.format(n="aggregate(map_values(sources), 0L, (a, n) -> a + n)", total="total")
    terms = shares.select("lang", "term", "sources", F.expr(everywhere).alias("q"), F.expr("inline(arrays_zip(groups, shares))"))
    apart = terms.where("shares > q and map_contains_key(sources, groups.source)").select(
        "lang", F.col("groups.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(shares - q) * (shares - q) div q").alias("value"),
    )

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return between.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms))
