"""Exact top-k search by inner product, with a uniform threshold in three phases.

An inner product is the sum of one partial score for each slice of the
dimensions.  First, every block of vectors lists its best partial scores for
each query; the exact scores of the listed vectors give a cutoff that the k
best certainly reach.  A vector can reach the cutoff only if at least one slice
reaches the cutoff divided by the number of slices.  So second, blocks collect
the entries with such a slice, and third, they resolve the scores of these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.stored import stored

# Vectors longer than this could have scores that don't fit a long.
_MAX_SQUARE = 2.0**62


def _scaled(vectors: DataFrame, scale: float) -> DataFrame:
    """``(row, id, query, dims, units)``: components in whole units, packed as doubles."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for value in batch.column(3):
                units = np.empty(0)
                if value.is_valid:
                    units = np.floor(value.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                packed.append(units.tobytes() if len(units) and units @ units < _MAX_SQUARE else None)
            dims = pa.array([len(p or b"") // 8 for p in packed], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], dims, pa.array(packed, pa.binary())], ["row", "id", "query", "dims", "units"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(scaled, f"row long, id {kind}, query boolean, dims int, units binary").where("units is not null")


def _partial_scores(queries: pa.StructScalar, others: pa.StructScalar, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of both sides and a score matrix for each slice of the dimensions.

    All sums are whole numbers, so floating point is exact as long as they fit
    its mantissa.
    """
    rows, sides = [], []
    for side in (queries, others):
        rows.append(side.values.field("row").to_numpy())
        sides.append(np.frombuffer(b"".join(side.values.field("units").to_pylist())).reshape(len(rows[-1]), -1))
    most = np.prod([np.sqrt(np.einsum("ij,ij->i", s, s).max()) for s in sides])
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    left, right = (np.array_split(s.astype(kind), slices, axis=1) for s in sides)
    return *rows, np.stack([a @ b.T for a, b in zip(left, right)])


def _list_scores(k: int, slices: int):
    """First phase: exact scores of the vectors with the best partial scores, ``k`` per query at most."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, others in zip(*batch.columns):
                own, rows, partial = _partial_scores(queries, others, slices)
                # one more than needed, since the query itself may be among them
                most = min(k + 1, len(rows))
                best = np.argpartition(partial, len(rows) - most, axis=2)[:, :, -most:]
                best = np.sort(np.concatenate(best, axis=1), axis=1)
                again = np.diff(best, axis=1, prepend=-1) == 0
                scores = np.take_along_axis(partial.sum(axis=0), best, axis=1).astype(np.int64)
                keep = ~again & (rows[best] != own[:, None])
                order = np.lexsort((-scores, ~keep), axis=1)[:, :k]
                keep = np.take_along_axis(keep, order, axis=1)
                scores = np.take_along_axis(scores, order, axis=1)[keep]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, keep.sum(axis=1))), pa.array(scores)], ["row", "score"])

    return listed


def _collect_scores(slices: int):
    """Second and third phase: entries with a slice that reaches its part of the
    cutoff, and of these the exact scores that reach the whole."""

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, others in zip(*batch.columns):
                own, rows, partial = _partial_scores(queries, others, slices)
                cutoff = queries.values.field("cutoff").to_numpy()
                i, j = np.nonzero(partial.max(axis=0) >= -(-cutoff // slices)[:, None])
                scores = partial[:, i, j].sum(axis=0).astype(np.int64)
                enough = (scores >= cutoff[i]) & (own[i] != rows[j])
                i, j = i[enough], j[enough]
                ids = others.values.field("id").take(pa.array(j))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[i]), pa.array(rows[j]), ids, pa.array(scores[enough])], ["query_row", "row", "id", "score"]
                )

    return collected


def _blocks(rows: DataFrame, sizes: DataFrame, count: str, name: str) -> DataFrame:
    """Rows of one length in blocks, as many as ``sizes`` says."""
    columns = [c for c in rows.columns if c not in ("dims", "query")]
    block = F.pmod(F.xxhash64("row"), F.col(count)).alias("block")
    return rows.join(sizes, "dims").groupBy("dims", block).agg(F.collect_list(F.struct(*columns)).alias(name))


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id",
    vector_col: str = "embedding", slices: int = 4, block_rows: int = 4096, block_queries: int = 1024,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Returns ``query_id``, ``rank`` (from 1), the vector's id and ``score``.
    Components count as whole units, ``floor(scale * x)``, so scores are exact.
    Queries are the rows that ``is_query`` selects; every row but the query's own is
    compared, so another row with the same id or vector is found like any
    other.  Equal scores rank by id, null ids last.  A query has fewer results
    if there are fewer vectors.

    Vectors take no part if they are null or empty, hold null or non-finite
    components, or are so long that scores might not fit 64 bits.  Only vectors
    of one length are compared.  Neither queries nor vectors are ever held
    whole: they meet block by block, and of each block only k scores per query
    and what reaches the cutoff leave the task.
    """
    chosen = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("query"), F.col(vector_col).alias("vector"),
    )
    rows = stored(_scaled(chosen, scale), "scaled-vectors")
    sizes = rows.groupBy("dims").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"),
        F.greatest(F.ceil(F.count_if("query") / block_queries), F.lit(1)).alias("query_blocks"),
    )
    sizes = stored(sizes, "vector-counts")
    others = stored(_blocks(rows, sizes, "blocks", "others"), "vector-blocks")

    def met(queries: DataFrame) -> DataFrame:
        """Every block of queries with every block of vectors."""
        packed = _blocks(queries, sizes, "query_blocks", "queries").drop("block").join(sizes, "dims")
        everywhere = packed.select("dims", "queries", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        return everywhere.join(others, ["dims", "block"]).select("queries", "others")

    queries = rows.where("query").drop("id")
    listed = met(queries).mapInArrow(_list_scores(k, slices), "row long, score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score")))
    cutoffs = listed.withColumn("place", place).where(F.col("place") <= k).groupBy("row").agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff")
    )
    lowest = F.lit(-(2**62))  # with fewer than k vectors every score counts
    queries = queries.join(cutoffs, "row").withColumn("cutoff", F.coalesce("cutoff", lowest))

    kind = rows.schema["id"].dataType.simpleString()
    found = met(queries).mapInArrow(_collect_scores(slices), f"query_row long, row long, id {kind}, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = rows.where("query").select(F.col("row").alias("query_row"), F.col("id").alias("query_id"))
    return best.join(names, "query_row").select("query_id", "rank", F.col("id").alias(id_col), "score")
