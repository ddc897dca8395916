"""Aligns the tokens of two tokenizers over the same bytes.

Which token covers which byte is a sparse matrix for each tokenizer.  Their
product has an entry for every pair of tokens that overlap.  Where tokens of
both end together the text falls into groups; the product of the matrices of
tokens by groups tells which tokens share one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from cohortscope.llm import bpe
from cohortscope.llm.stored import stored
from cohortscope.llm.words import runs

# Text encoded at a time, and links looked up at a time.
_TEXT_BYTES = 1 << 18
_BLOCK_LINKS = 1 << 19


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix of ones: row ``i`` has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def row_work(left: Incidence, right: Incidence) -> np.ndarray:
    """For each row of the product, how many pairs of ones go into it."""
    sizes = np.diff(right.starts)[left.columns]
    return np.diff(np.concatenate(([0], np.cumsum(sizes)))[left.starts])


def row_products(left: Incidence, right: Incidence, limit: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the entries of ``left · right``, in order.

    Each row of the product is the sum of those rows of ``right`` that the row
    of ``left`` names.  About ``limit`` pairs of ones are held at a time.
    """
    done, at, found = np.concatenate(([0], np.cumsum(row_work(left, right)))), 0, []
    while at < len(left.starts) - 1:
        to = max(at + 1, int(np.searchsorted(done, done[at] + limit, "right")) - 1)
        named = left.columns[left.starts[at] : left.starts[to]]
        sizes = right.starts[named + 1] - right.starts[named]
        rows = np.repeat(np.repeat(np.arange(at, to), np.diff(left.starts[at : to + 1])), sizes)
        places = np.arange(len(rows)) + np.repeat(right.starts[named] - np.cumsum(sizes) + sizes, sizes)
        keys, values = np.unique(rows * right.width + right.columns[places], return_counts=True)
        found.append((keys // right.width, keys % right.width, values))
        at = to
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE vocabulary (JSON) and of a piece model."""

    byte_bpe: bytes
    pieces: bytes


def read_tokenizers(spark: SparkSession, byte_bpe_path: str, piece_path: str) -> Tokenizers:
    """Both files, read where the job is started and sent to the tasks."""
    with open(byte_bpe_path, "rb") as first, open(piece_path, "rb") as second:
        return Tokenizers(first.read(), second.read())


class _Pair:
    """Both tokenizers with the bytes that each token stands for."""

    def __init__(self, files: Tokenizers):
        # A byte is written as its own character if that is visible in Latin-1, else as one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {b: b for b in visible} | {256 + i: b for i, b in enumerate(hidden)}
        content = json.loads(files.byte_bpe)
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
        ranks = {bytes(byte_of[ord(c)] for c in token): i for token, i in vocabulary.items()}
        self.first = tiktoken.Encoding("first", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.pieces = [
            bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.vocab_size())
        ]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.pieces)))
        most = max(len(self.first_sizes), len(self.pieces))
        self.bits = 16 if most <= 1 << 16 else 32  # of an id in a link
        self.names = [b"%d%c" % (i, mark) for i in range(most) for mark in b",|;"]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text by both; none where a tokenizer changes the text."""
        first = [bpe.encode(self.first, " " + t) if t else [] for t in texts]
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        for at, text in enumerate(texts):
            same = text and (" " + text).encode() == b"".join(map(self.pieces.__getitem__, second[at]))
            if not same or self.first_sizes[first[at]].sum() != self.second_sizes[second[at]].sum():
                first[at] = second[at] = []
        return first, second


@lru_cache(maxsize=1)
def _pair(files: Tokenizers) -> _Pair:
    return _Pair(files)


_ALIGNED = (
    "n_a long, n_b long, n_groups long, n_overlaps long, n_group_links long, groups string, n_links long, links binary"
)


def _align(pair: _Pair, texts: list[str | None]) -> list[list]:
    """The columns of ``_ALIGNED`` for some texts, aligned as if they were one."""
    encoded = pair.encode(texts)
    sizes = [np.array(list(map(len, ids)), np.int64) for ids in encoded]
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64) for side in encoded)
    a_ends, b_ends = np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b])
    n_bytes = int(a_ends[-1]) if len(a_ends) else 0
    by_byte = [Incidence(np.concatenate(([0], ends)), np.arange(n_bytes), n_bytes) for ends in (a_ends, b_ends)]
    left, right, _ = row_products(by_byte[0], by_byte[1].transposed())
    together = a_ends[left] == b_ends[right]
    last_a, last_b = left[together], right[together]

    a_group, b_group = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((last_a, a), (last_b, b)))
    by_group = [Incidence(np.arange(len(g) + 1), g, len(last_a)) for g in (a_group, b_group)]
    shared = row_work(by_group[0], by_group[1].transposed())

    # ids in the order of their groups, each with the sign that follows it
    names = np.empty(len(a) + len(b), np.int64)
    marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks[0][last_a], marks[1][last_b] = 1, 2
    names[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a * 3 + marks[0]
    names[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b * 3 + marks[1]
    written = list(map(pair.names.__getitem__, names.tolist()))
    links = a[last_a] << pair.bits | b[last_b]
    links = links.astype("<u4" if pair.bits == 16 else "<u8")

    cuts = [np.concatenate(([0], np.cumsum(n))) for n in sizes]
    group_cuts = np.searchsorted(last_a, cuts[0])
    within = lambda totals, at: np.diff(np.concatenate(([0], np.cumsum(totals)))[at])
    overlaps = np.diff(np.searchsorted(left, cuts[0]))
    both = (cuts[0] + cuts[1]).tolist()
    texts_of = [b"".join(written[s:e])[:-1] for s, e in zip(both, both[1:])]
    packed = [links[s:e].tobytes() for s, e in zip(group_cuts, group_cuts[1:])]
    return [*sizes, np.diff(group_cuts), overlaps, within(shared, cuts[0]), texts_of, np.diff(group_cuts), packed]


def align_tokens(docs: DataFrame, files: Tokenizers, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with how its tokens align.

    The first tokenizer (a) reads the text after a space, as the second (b)
    adds one by itself.  Returns

    * ``n_a``, ``n_b``: tokens;
    * ``groups``, ``n_groups``: the ids between two places where tokens of both
      end, as in ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``, ``links``: the pairs of tokens that end together, as
      consecutive little-endian integers with the first id in the upper half and
      the second in the lower.  They have 32 bits if all ids fit 16, else 64;
    * ``n_overlaps``, ``n_group_links``: pairs of tokens that overlap, and pairs
      that share a group.

    Null and empty texts, and texts that a tokenizer normalises to other bytes,
    have no tokens, zeros and empty groups.  Strings of special tokens are plain
    text.  Repeated rows and null ids are rows like any other.
    """
    chosen = docs.select(*keep, F.col(text_col).alias("__text"))
    shape = StructType([*chosen.schema.fields[:-1], *StructType.fromDDL(_ALIGNED)])
    kinds = [f.type for f in to_arrow_schema(StructType.fromDDL(_ALIGNED))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(files)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(len(keep))), 0).to_numpy()
            for at, to in runs(sizes, _TEXT_BYTES):
                part = batch.slice(at, to - at)
                found = _align(pair, part.column(len(keep)).to_pylist())
                found[5] = pa.array(found[5], pa.binary())
                columns = [pa.array(values).cast(kind) for values, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], shape.names)

    return chosen.mapInArrow(run, shape)


def _blocks(shape: StructType):
    """Packs documents into blocks that name each of their distinct links once."""
    row_type = pa.struct(list(to_arrow_schema(shape)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            packed = batch.column(batch.num_columns - 1)
            sizes = batch.column(shape.names.index("n_links")).to_numpy()
            for at, to in runs(sizes, _BLOCK_LINKS):
                data = b"".join(v.as_buffer() for v in packed.slice(at, to - at))
                short = len(data) == 4 * sizes[at:to].sum()
                links = np.frombuffer(data, "<u4" if short else "<i8")
                pairs, places, counts = np.unique(links, return_inverse=True, return_counts=True)
                if short:
                    pairs = (pairs >> 16).astype(np.int64) << 32 | pairs & 0xFFFF
                columns = batch.slice(at, to - at).columns[:-1]
                docs = pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, row_type)], fields=list(row_type))
                entries = pa.StructArray.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (docs, entries)]
                places = places.astype("<u2" if len(pairs) <= 1 << 16 else "<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), lists[0], lists[1], pa.array([places], pa.binary())], ["block", "docs", "pairs", "places"]
                )
                block += 1

    return pack


def _sum_counts(shape: StructType):
    names = shape.names

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                docs, places, counts = (batch.column(i).slice(at, 1) for i in range(3))
                docs, counts = docs.flatten(), counts.flatten()
                places = np.frombuffer(places[0].as_py(), "<u2" if len(counts) <= 1 << 16 else "<u4")
                ends = np.concatenate(([0], np.cumsum(docs.field("n_links").to_numpy())))
                sums = []
                for field in ("best", "total"):
                    values = counts.field(field).to_numpy()[places] if len(counts) else np.empty(0, np.int64)
                    sums.append(pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends]).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), *sums], names)

    return add


def link_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, total, best)``: how often each pair of ids is linked in the whole
    corpus and whether no other first id is linked to its second id more often."""
    totals = blocks.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return totals.select("pair", "total", (F.col("total") == most).cast("long").alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces ``links`` by ``n_best`` (links whose pair is the most
    frequent of its second id, ties included) and ``count_sum`` (over all links,
    how often their pair is linked in the whole corpus).

    Documents are stored in blocks of about half a million links.  Only the
    distinct pairs of a block take part in the count, so a pair that every
    document holds stays a few rows.
    """
    shape = StructType([f for f in aligned.schema.fields if f.name != "links"])
    layout = StructType.fromDDL("block long, pairs array<struct<pair: long, n: long>>, places binary")
    layout = StructType([layout[0], StructField("docs", ArrayType(shape)), *layout[1:]])
    blocks = stored(aligned.select(*shape.names, "links").mapInArrow(_blocks(shape), layout), "token-links")

    counts = stored(link_counts(blocks), "link-counts")
    named = blocks.select("block", F.inline("pairs")).drop("n").join(counts, "pair")
    looked_up = named.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "best", "total"))).alias("counts"))
    whole = blocks.drop("pairs").join(looked_up, "block", "left")
    none = F.expr("cast(array() as array<struct<pair: long, best: long, total: long>>)")
    summed = StructType([*shape, *StructType.fromDDL("n_best long, count_sum long")])
    return whole.select("docs", "places", F.coalesce("counts", none)).mapInArrow(_sum_counts(summed), summed)
