"""Word splitting and word-window hashing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Digits, small letters and every byte of a non-ASCII character stay; capitals
# become small letters; all other ASCII characters separate words.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive word hashes.

    Two windows of one length are joined into a window of up to twice that
    length, so the cost grows with the logarithm of the width.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        left, right = out[: len(out) - step], out[step:]
        out = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(29)
        size += step
    return out


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of about ``limit`` in total size, one row at least."""
    totals, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = totals[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(totals, before + limit, "right")))
        yield at, to
        at = to


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by its id and text, so that null and repeated ids stay
    apart and exact repeats of a row share their result."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def per_text(
    docs: DataFrame, keys: list[str], text_col: str, schema: str, rows: Callable[[str | None], tuple]
) -> DataFrame:
    """One output row per input row: its ``keys`` and what ``rows`` makes of the text.

    Only the text goes to Python and only the results come back.
    """
    shape = StructType.fromDDL(schema)
    kinds = to_arrow_schema(shape)

    @F.arrow_udf(shape)
    def made(texts: pa.Array) -> pa.Array:
        found = [rows(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], k.type) for i, k in enumerate(kinds)], fields=list(kinds))

    # not repeated where a later filter or column uses one of the results
    call = made.asNondeterministic()(F.col(text_col))
    return docs.select(*keys, call.alias("__made")).select(*keys, "__made.*")
