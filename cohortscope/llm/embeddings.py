"""Near-duplicate embeddings by an exact range join in metric space."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.stored import stored

# Allowance for rounding, always towards more comparisons.
_SLACK = 1e-5


def _units(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, unit)``: vectors scaled to length one as packed doubles, null if
    the vector is null, zero or not finite throughout."""
    id_type = vectors.schema[id_col].dataType.simpleString()

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column(1):
                v = np.array(value.as_py() or [], np.float64)
                top = np.abs(v).max(initial=0.0)
                if top > 0 and np.isfinite(top):
                    v = v / top
                    units.append((v / math.sqrt(v @ v)).tobytes())
                else:
                    units.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])

    return vectors.select(id_col, vector_col).mapInArrow(scale, f"id {id_type}, unit binary")


def _matrix(packed: pa.Array) -> np.ndarray:
    rows = packed.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _by_length(pivots: list[bytes]) -> dict[int, np.ndarray]:
    """The pivots of each vector length in bytes, as matrices."""
    return {n: _matrix(pa.array([p for p in pivots if len(p) == n])) for n in {len(p) for p in pivots}}


def _assign_cells(classes: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot (``home``) and in every other
    cell that may hold a partner.

    If a partner within the radius is nearer to another pivot, the triangle
    inequality puts the vector at most the radius away from the plane between
    the two pivots; only there is it replicated.  Each vector length has cells
    of its own, a single one if none of its vectors became a pivot.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sizes = pc.binary_length(part.column(1)).to_numpy()
                for size in np.unique(sizes).tolist():
                    same = part.filter(pa.array(sizes == size))
                    centres = pivots.get(size, np.eye(1, size // 8))
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
                    near = _matrix(same.column(1)) @ centres.T
                    home = near.argmax(axis=1)
                    lead = near[np.arange(len(near)), home][:, None] - near
                    rows, cells = np.nonzero(lead <= radius * apart[home] + _SLACK)
                    columns = same.take(pa.array(rows)).columns
                    columns += [pa.array((size << 32) + cells), pa.array(home[rows] == cells)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "unit", "n", "cell", "home"])

    return classes.select("key", "unit", "n").mapInArrow(assign, "key long, unit binary, n long, cell long, home boolean")


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same keys as the links ``a - b``, one per key at most."""
    keys, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, root = ends[: len(a)], ends[len(a) :], np.arange(len(keys))
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        for side in (left, right):
            np.minimum.at(after, side, low)
            np.minimum.at(after, root[side], low)
        after = after[after]
        if (after == root).all():
            moved = np.flatnonzero(root != np.arange(len(keys)))
            return keys[moved], keys[root[moved]]
        root = after


def _compare_blocks(min_cosine: float):
    """For pairs of blocks: how many vectors each home key links to, and links
    that connect what belongs together.  Pairs found in single precision near
    the limit or above are verified in double precision."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, others in zip(batch.column(0), batch.column(1)):
                keys, other_keys = (x.values.field("key").to_numpy() for x in (home, others))
                weights = others.values.field("n").to_numpy()
                x, y = (_matrix(side.values.field("unit")) for side in (home, others))
                i, j = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= min_cosine - _SLACK)
                exact = [np.einsum("ij,ij->i", x[i[k : k + 50000]], y[j[k : k + 50000]]) for k in range(0, len(i), 50000)]
                real = (np.concatenate(exact or [np.empty(0)]) >= min_cosine) & (keys[i] != other_keys[j])
                i, j = i[real], j[real]
                counts = np.bincount(i, weights[j], len(keys)).astype(np.int64)
                linked = np.flatnonzero(counts)
                a, b = _stars(keys[i], other_keys[j])
                columns = [np.concatenate([keys[linked], a]), np.concatenate([counts[linked], np.zeros(len(a), np.int64)])]
                to = pa.array(np.concatenate([keys[linked], b]))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), to, pa.array(columns[1])], ["a", "b", "n"])

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
    max_pivots: int = 1000, block_rows: int = 1000,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of at
    least ``min_cosine``), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is its own).

    Equal directions are compared once and counted as often as they occur.
    Pivots, taken from the vectors by hash, cut the space into cells, each
    joined independently in blocks of about ``block_rows`` vectors, so that no
    task ever holds a whole cell.  Their number grows with the square root of
    the table up to ``max_pivots``, small enough to send to every task.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths.  Rows with a null id
    take part.
    """
    units = stored(_units(vectors, id_col, vector_col).withColumn("key", F.xxhash64("unit")), "unit-vectors")
    classes = units.where("unit is not null").groupBy("key").agg(
        F.first("unit").alias("unit"), F.count("*").alias("n"), F.min("id").alias("first")
    )
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    total = units.count()
    wanted = min(max_pivots, math.ceil(math.sqrt(total) / 32)) or 1
    pivots = [bytes(r.unit) for r in classes.orderBy(F.xxhash64("key")).limit(wanted).select("unit").collect()]
    if pivots:
        placed = _assign_cells(classes, _by_length(pivots), radius)
        links = stored(_links(stored(placed, "cells"), min_cosine, block_rows), "vector-links")
    else:
        links = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    counts = links.where("a = b").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    linked = connected_components(links.where("a <> b").select("a", "b"))
    named = classes.select("key", "n", "first").join(counts, "key", "left").join(linked, F.col("key") == F.col("node"), "left")
    named = named.withColumn("class", F.coalesce("component", "key"))
    named = stored(named, "vector-classes")
    lowest = stored(named.groupBy("class").agg(F.min("first").alias("lowest")), "lowest-vectors")
    found = named.join(lowest, "class").select("key", "lowest", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("links"))
    return (
        units.select("id", F.when(F.col("unit").isNotNull(), F.col("key")).alias("key"))
        .join(found, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("links").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _links(placed: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Joins every cell's home vectors with all of its vectors, block by block."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        block = F.pmod(F.xxhash64("key", F.lit(name)), F.col("blocks"))
        # at most one size per pivot and vector length, so small enough to broadcast
        return (
            rows.join(F.broadcast(sizes), "cell")
            .groupBy("cell", block.alias("block"))
            .agg(F.collect_list(F.struct("key", "unit", "n")).alias(name))
            .drop("block")
        )

    pairs = blocks(placed.where("home"), "own").join(blocks(placed, "members"), "cell").select("own", "members")
    return pairs.mapInArrow(_compare_blocks(min_cosine), "a long, b long, n long")
