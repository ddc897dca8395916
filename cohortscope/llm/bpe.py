"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

# How a text is split before merging: contractions, words, numbers, other
# signs, each with one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode White_Space, which the split pattern's \s stands for.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE_CHARS = 50_000
_SAFE_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes, read where the job is started and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode(coder: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a whole text; none for null.

    Long texts are encoded piece by piece.  No match of the split pattern goes
    from a character into white space after it, so a text may be cut there
    without changing its tokens.  Very long white space, which the library's
    pattern matcher can't take, is one match but for its last character.
    """
    if not text:
        return []
    if len(text) <= _PIECE_CHARS:
        return coder.encode_ordinary(text)
    ids: list[int] = []
    at = 0
    for run in _LONG_SPACE.finditer(text):
        ids += _encode_pieces(coder, text, at, run.start())
        at = run.end() - (run.end() < len(text))
        ids += coder._encode_single_piece(text[run.start() : at])
    return ids + _encode_pieces(coder, text, at, len(text))


def _encode_pieces(coder: tiktoken.Encoding, text: str, at: int, end: int) -> list[int]:
    ids: list[int] = []
    while at < end:
        cut = _SAFE_CUT.search(text, at + _PIECE_CHARS, end) if end - at > _PIECE_CHARS else None
        stop = cut.start() if cut else end
        ids += coder.encode_ordinary(text[at:stop])
        at = stop
    return ids


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str], text_col: str = "text", id_bytes: int = 4) -> DataFrame:
    """The ``keep`` columns of every document with ``n_tokens`` and ``ids``, the
    token ids as consecutive little-endian unsigned integers of ``id_bytes`` each.

    Null and empty texts have no tokens.  Rows are independent: repeats and
    null ids are encoded like any other, and an empty table stays empty.
    """
    chosen = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    shape = StructType([*chosen.schema.fields[:-1], StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.array(encode(coder, t.as_py()), f"<u{id_bytes}") for t in part.column(len(keep))]
                columns = [pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], shape.names)

    return chosen.mapInArrow(run, shape)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for.  They are returned raw, since
    a cut through a token sequence may fall inside a character."""

    @pandas_udf("binary")
    def decoded(packed):
        coder = encoding(ranks)
        return packed.map(lambda b: None if b is None else coder.decode_bytes(np.frombuffer(b, "<u4").tolist()))

    return decoded(ids)
