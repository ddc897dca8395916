"""Removal of passages that documents share and of lines that follow a common template."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.stored import stored
from cohortscope.llm.words import row_key

_DIGIT = re.compile(r"\d")
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def _signed_hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - ((value >> 63) << 64)


def line_templates(line: str, depth: int = 2, min_tokens: int = 4, fields: int = 3) -> list[int]:
    """The templates that a line follows, as signed 64-bit hashes.

    A template is a path of fixed depth through a tree: the number of tokens,
    then the leading ``depth`` tokens, then the others with one of ``fields``
    equal stretches left open for varying values.  Tokens with a digit count as
    one variable anywhere.  Lines of fewer than ``min_tokens`` tokens follow none.
    """
    tokens = line.split()
    if len(tokens) < min_tokens:
        return []
    tokens = ["<*>" if _DIGIT.search(t) else t for t in tokens]
    rest, found = len(tokens) - depth, []
    for i in range(fields):
        low, high = depth + rest * i // fields, depth + rest * (i + 1) // fields
        path = f"{len(tokens)}\n{i}\n" + " ".join(tokens[:low]) + "\n" + " ".join(tokens[high:])
        found.append(_signed_hash(path.encode("utf-8", "surrogatepass")))
    return found


def short_line(line: str, min_tokens: int = 4) -> list[int]:
    """The one template of a line with too few tokens for others: all its tokens
    as they are, since an open field would leave too little to compare."""
    tokens = line.split()
    return [_signed_hash("\n".join(tokens).encode("utf-8", "surrogatepass"))] if 0 < len(tokens) < min_tokens else []


def passages(lines: list[str], min_bytes: int = 80) -> list[tuple[int, int, int]]:
    """The shortest runs of whole lines that are too long to recur by chance.

    One run starts at each line and ends where its letters and digits take up
    ``min_bytes`` bytes of UTF-8, so most long lines are a run of their own.  The
    last run reaches back from the end instead, so that short last lines belong
    to one.  Each is given by its first and last line and a signed 64-bit hash
    of its words.  Blank lines count as part of the run after them.
    """
    own, starts, past = [], [], 0
    for number, line in enumerate(lines):
        if tokens := line.split():
            data = " ".join(tokens).encode("utf-8", "surrogatepass")
            own.append((number, max(1, len(data.translate(None, _SIGNS))), xxhash.xxh64_digest(data)))
            starts.append(past)
            past = number + 1
    found, low, size = [], 0, 0
    for high, (number, letters, _) in enumerate(own):
        size += letters
        while size >= min_bytes:
            found.append((low, high))
            size -= own[low][1]
            low += 1
    if found and size:
        low = len(own)
        size = 0
        while size < min_bytes:
            low -= 1
            size += own[low][1]
        if found[-1] != (low, len(own) - 1):
            found.append((low, len(own) - 1))
    return [(starts[a], own[b][0], _signed_hash(b"".join(o[2] for o in own[a : b + 1]))) for a, b in found]


def drop_template_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, depth: int = 2,
    min_tokens: int = 4, passage_bytes: int = 80,
) -> DataFrame:
    """The documents with ``text`` less its recurring lines, and ``n_lines`` and
    ``n_dropped``.

    A template recurs if lines of at least ``min_docs`` documents follow it, since
    a few may do so by chance; a short line follows only its own words.  The same ``passages`` of at least ``passage_bytes``
    recur from two documents on.  The lines of both go from every document but
    that with the smallest id, so that a passage, or a document with copies,
    stays once.  Null texts stay null (no lines), and a text may end up empty.
    Repeated rows count as documents of their own and all share one result; rows
    with a null id keep nothing that another document has.  All columns are kept.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for at, text in enumerate(batch.column(2)):
                own = (text.as_py() or "").split("\n")
                found = [(*p, 2) for p in passages(own, passage_bytes)]
                for number, line in enumerate(own):
                    templates = line_templates(line, depth, min_tokens) or short_line(line, min_tokens)
                    found += [(number, number, t, min_docs) for t in templates]
                seen: set[int] = set()
                for first, last, template, needed in found:
                    for column, value in zip(out, (at, first, last, template, needed, template not in seen)):
                        column.append(value)
                    seen.add(template)
            rows = pa.array(out[0], pa.int64())
            columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.bool_())
            columns += [pa.array(c, t) for c, t in zip(out[1:], kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "line", "last", "template", "needed", "new"])

    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    found = keyed.mapInArrow(lines, f"row long, id {id_type}, line int, last int, template long, needed int, new boolean")
    found = stored(found, "line-templates")  # read twice, and hashing the lines is most of the work
    recurring = (
        found.groupBy("template")
        .agg(F.sum(F.col("new").cast("long")).alias("n_docs"), F.min("id").alias("first"), F.max("needed").alias("needed"))
        .where(F.col("n_docs") >= F.col("needed"))
        .select("template", "first")
    )
    dropped = (
        found.join(stored(recurring, "recurring-templates"), "template")
        .where(~F.col("id").eqNullSafe(F.col("first")))
        .select(F.col("row").alias("__key"), F.explode(F.sequence("line", "last")).alias("line"))
        .groupBy("__key")
        .agg(F.collect_set("line").alias("__dropped"))
    )
    kept = lambda line, at: ~F.array_contains(F.col("__dropped"), at)
    marked = docs.withColumn("__row", row_key(id_col, text_col)).join(dropped, F.col("__row") == F.col("__key"), "left")
    split = F.split(text_col, "\n", -1)
    return marked.select(
        *[F.col(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")],
        F.when(F.col("__dropped").isNull(), F.col(text_col))
        .otherwise(F.array_join(F.filter(split, kept), "\n"))
        .alias(text_col),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).alias("n_dropped"),
    )
