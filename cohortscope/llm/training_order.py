"""Token sequences written as binary shards in a reproducible random order."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``0 .. size - 1`` that needs no table.

    A four-round Feistel network permutes the next larger range with an even
    number of bits; values beyond ``size`` are sent through again until they
    fall inside, which takes fewer than four turns on average.
    """

    size: int
    key: int
    rounds: int = 4

    @property
    def _half(self) -> np.uint64:
        return np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))

    def _mix(self, value: np.ndarray, turn: int) -> np.ndarray:
        salt = ((self.key * 2 + 1) * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64
        x = (value + np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) & ((np.uint64(1) << self._half) - np.uint64(1))

    def _walk(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        half, out = self._half, np.asarray(values).astype(np.uint64)
        todo = np.arange(len(out))
        while len(todo):
            left, right = out[todo] >> half, out[todo] & ((np.uint64(1) << half) - np.uint64(1))
            for turn in reversed(range(self.rounds)) if backwards else range(self.rounds):
                if backwards:
                    left, right = right ^ self._mix(left, turn), left
                else:
                    left, right = right, left ^ self._mix(right, turn)
            out[todo] = (left << half) | right
            todo = todo[out[todo] >= self.size]
        return out.astype(np.int64)

    def slots(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, backwards=False)

    def indices(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, backwards=True)


@dataclass(frozen=True)
class Layout:
    """Records of ``sequence_ids`` ids with ``id_bytes`` each, and a line end.

    Every shard but the last has ``shard_records`` records, so slot ``s`` is
    record ``s % shard_records`` of shard ``s // shard_records``, at a multiple
    of ``stride`` bytes: a reader resumes anywhere by seeking.
    """

    sequence_ids: int = 2048
    id_bytes: int = 1
    shard_records: int = 16384

    @property
    def sequence_bytes(self) -> int:
        return self.sequence_ids * self.id_bytes

    @property
    def stride(self) -> int:
        return self.sequence_bytes + 1


def order_sequences(
    tokens: DataFrame, layout: Layout, key: int, end_id: bytes, pad_id: bytes, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Cuts the token stream into sequences and gives each its global slot.

    The ids of the documents in a partition, each followed by ``end_id``, form
    one stream, which is cut every ``sequence_ids`` ids; only the last sequence
    of a partition is padded.  Sequences are numbered across partitions and the
    number is permuted to ``slot``.  ``first_doc`` and ``last_doc`` are the ids of
    the documents at both ends.

    Null ids count as an empty document; repeated rows are written as often as
    they occur; an empty table has no sequences.  The input must be a stored
    table, since it is read twice and must be split the same way; the run stops
    if a partition has changed in between.
    """
    chosen = tokens.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    length = F.coalesce(F.octet_length("ids"), F.lit(0)) + len(end_id)
    sizes = {r.part: r.size for r in chosen.groupBy("part").agg(F.sum(length).alias("size")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += -(-sizes[part] // layout.sequence_bytes)
    order, width = Permutation(total, key), layout.sequence_bytes
    id_type = chosen.schema["id"].dataType.simpleString()
    names = ["slot", "first_doc", "last_doc", "sequence"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, owners, written, part, size = bytearray(), [], 0, None, 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal written
            if last and len(stream) % width:
                stream.extend(pad_id * ((width - len(stream) % width) // len(pad_id)))
            n = len(stream) // width
            slots = order.slots(np.arange(n) + starts[part] + written)
            ends, ids = np.array([e for e, _ in owners]), [i for _, i in owners]
            at = lambda places: pa.array([ids[min(i, len(ids) - 1)] for i in np.searchsorted(ends, places, "right")], id_kind)
            first, last_doc = at(np.arange(n) * width), at(np.arange(1, n + 1) * width - 1)
            pieces = pa.array([bytes(stream[i * width : (i + 1) * width]) for i in range(n)], pa.binary())
            del stream[: n * width]
            owners[:] = [(e - n * width, i) for e, i in owners if e > n * width]
            written += n
            return pa.RecordBatch.from_arrays([pa.array(slots), first, last_doc, pieces], names)

        for batch in batches:
            id_kind = batch.schema.field(1).type
            for number, doc, ids in zip(*(batch.column(i) for i in range(3))):
                part = number.as_py()
                stream += (ids.as_py() or b"") + end_id
                size += len(ids.as_py() or b"") + len(end_id)
                owners.append((len(stream), doc.as_py()))
                if len(stream) >= 8 << 20:
                    yield flush(False)
        if part is not None:
            if stream:
                yield flush(True)
            if size != sizes.get(part):
                raise RuntimeError("the token table was split differently when read again; store it first")

    return chosen.mapInArrow(cut, f"slot long, first_doc {id_type}, last_doc {id_type}, sequence binary")


def write_shards(ordered: DataFrame, layout: Layout, path: str) -> None:
    """Writes the sequences in slot order, one folder ``shard=N`` with one file each.

    Spark's text writer puts the bytes out unchanged with a line end after
    each, on any file system and safe against lost executors.  Sequences are
    compressed on their way through the shuffle.
    """

    @F.arrow_udf("binary")
    def packed(sequences: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor()
        return pa.array([press.compress(s.as_buffer()) for s in sequences], pa.binary())

    @F.arrow_udf("binary")
    def unpacked(sequences: pa.Array) -> pa.Array:
        press = zstandard.ZstdDecompressor()
        return pa.array([press.decompress(s.as_buffer()) for s in sequences], pa.binary())

    placed = ordered.select(
        F.floor(F.col("slot") / layout.shard_records).cast("int").alias("shard"), "slot", packed("sequence").alias("sequence")
    )
    partitions = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        placed.repartitionById(partitions, F.pmod("shard", F.lit(partitions)).cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", unpacked("sequence").cast("string").alias("sequence"))
        .write.partitionBy("shard")
        .text(path)
    )


def read_shard(spark: SparkSession, path: str, shard: int, layout: Layout) -> RDD:
    """The sequences of one shard, in order, as bytes."""
    return spark.sparkContext.binaryRecords(f"{path}/shard={shard}", layout.stride).map(lambda r: bytes(r[:-1]))
