"""Token ids of a corpus in compressed shards that answer look-ups without unpacking.

Documents stand in id order.  Each task writes one Parquet file; each of its
rows is a shard: the token sequence as a wavelet matrix, one bit-plane per
bit of an id from the highest down, where every plane lists first the tokens
whose previous bit was 0, then the others.  Counts of set bits before every
block of 512 make rank and select cheap, so token ``i``, the number of
occurrences of an id and their places all come from the stored planes.

Columns of the files: ``part`` and ``before`` (order of the shards: file
number and tokens of the file before the shard), ``doc_ids`` and
``doc_tokens`` (documents and their token counts), ``n_tokens``, ``planes``
and ``directory`` (bit-planes, eight bits a byte from the highest bit, and
their block counts as little-endian unsigned 32-bit numbers).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import map_columns, portions
from reelframe.llm.pieces import library_pieces

BLOCK = 512
SHARD = (
    "part int, before bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
    "planes array<binary>, directory array<binary>"
)


@dataclass
class WaveletMatrix:
    """Bit-planes of a token sequence with rank support."""

    size: int
    planes: list[np.ndarray]
    directory: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """Build the planes of ids below ``2 ** width``."""
        ids, planes, directory = ids.astype(np.uint16 if width <= 16 else np.uint32), [], []
        for shift in reversed(range(width)):
            one = (ids & (1 << shift)) != 0
            ids = np.concatenate([ids[np.flatnonzero(~one)], ids[np.flatnonzero(one)]])
            plane = np.packbits(one)
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % 64))).reshape(-1, 64).sum(1)
            planes.append(plane)
            directory.append(np.r_[0, np.cumsum(counts)].astype("<u4"))
        return cls(len(ids), planes, directory)

    def ones(self, level: int, at: int) -> int:
        """Set bits of a plane before place ``at``."""
        whole, rest = divmod(at, BLOCK)
        bits = np.unpackbits(self.planes[level][whole * 64 : whole * 64 + 64])[:rest]
        return int(self.directory[level][whole]) + int(bits.sum())

    def zeros(self, level: int) -> int:
        return self.size - int(self.directory[level][-1])

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3] >> (7 - (at & 7))) & 1
            ones = self.ones(level, at)
            at = self.zeros(level) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def span(self, token: int, at: int) -> tuple[int, int]:
        """Where the occurrences of an id before place ``at`` stand after the last plane."""
        start, stop = 0, at
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self.ones(level, start), self.ones(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros(level) + a, self.zeros(level) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def rank(self, token: int, at: int) -> int:
        """Occurrences of an id before place ``at``."""
        start, stop = self.span(token, at)
        return stop - start

    def select(self, token: int) -> np.ndarray:
        """The places of all occurrences of an id, in order."""
        start, stop = self.span(token, self.size)
        at = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level], count=self.size).view(bool)
            at = np.flatnonzero(one)[at - self.zeros(level)] if token >> (len(self.planes) - 1 - level) & 1 else np.flatnonzero(~one)[at]
        return at

    def restore(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros, above = self.zeros(level), np.empty_like(ids)
            above[np.flatnonzero(~one)] = ids[:zeros]
            above[np.flatnonzero(one)] = ids[zeros:] | (1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each and write the shards in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON of a byte-level BPE for the tokenizers library.  A null or empty text is its end id
    alone.  Rows without an id come first; rows with the same id follow one another.  An empty table writes none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    def make():
        book, part, before = library_pieces(shared.value), TaskContext.get().partitionId(), 0

        def work(batch: pa.RecordBatch) -> Iterator:
            nonlocal before
            done = 0
            for texts in portions(batch.column("text")):
                ids, offsets = book.encode_texts(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                matrix = WaveletMatrix.of(ids, width)
                named = batch.column("doc_id").slice(done, len(texts))
                row = [part, before, named.to_pylist(), (np.diff(offsets) + 1).tolist(), len(ids)]
                blobs = [[x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.directory]]
                yield batch.slice(0, 1), [pa.array([v], t) for v, t in zip(row + blobs, types)]
                before += len(ids)
                done += len(texts)

        return work

    longs, blobs = pa.list_(pa.int64()), pa.list_(pa.binary())
    types = [pa.int32(), pa.int64(), longs, longs, pa.int64(), blobs, blobs]
    width = max(end_id, vocabulary_size(tokenizer) - 1).bit_length()
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_columns(ordered, make, SHARD, []).write.parquet(path)


def vocabulary_size(tokenizer: bytes) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(tokenizer).get_vocab_size()


def matrix_of(shards: pa.RecordBatch, row: int) -> WaveletMatrix:
    """The wavelet matrix that a row of the files holds."""
    planes = [np.frombuffer(x.as_buffer(), np.uint8) for x in shards.column("planes")[row]]
    directory = [np.frombuffer(x.as_buffer(), "<u4") for x in shards.column("directory")[row]]
    return WaveletMatrix(shards.column("n_tokens")[row].as_py(), planes, directory)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``first``, the number of tokens of all shards before."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per file, so the ordered window and the broadcast stay small whatever the corpus holds.
    files = shards.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return shards.join(F.broadcast(files), "part").withColumn("first", F.col("_before") + F.col("before")).drop("_before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: its id, ``start`` (tokens before it), ``n_tokens`` and its ids.

    ``ids`` is binary, little-endian unsigned 32-bit numbers.
    """

    def work(batch: pa.RecordBatch) -> Iterator:
        for row in range(batch.num_rows):
            ids = matrix_of(batch, row).restore().astype("<u4")
            counts = batch.column("doc_tokens")[row].values.to_numpy()
            ends = np.cumsum(counts)
            out = [batch.column("doc_ids")[row].values, pa.array(batch.column("first")[row].as_py() + ends - counts), pa.array(counts)]
            offsets = pa.py_buffer(np.r_[0, ends * 4].astype(np.int32))
            yield batch.slice(0, 0), [*out, pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)])]

    return map_columns(read_shards(spark, path), lambda: work, "doc_id bigint, start bigint, n_tokens bigint, ids binary", [])


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """All places of a token id in the corpus (``position``, from 0), read from the bit-planes."""

    def work(batch: pa.RecordBatch) -> Iterator:
        for row in range(batch.num_rows):
            yield batch.slice(0, 0), [pa.array(matrix_of(batch, row).select(token) + batch.column("first")[row].as_py(), pa.int64())]

    return map_columns(read_shards(spark, path), lambda: work, "position bigint", [])


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often a token id occurs in each file (``part``, ``occurrences``)."""

    def work(batch: pa.RecordBatch) -> Iterator:
        counts = [(m := matrix_of(batch, row)).rank(token, m.size) for row in range(batch.num_rows)]
        yield batch, [pa.array(counts, pa.int64())]

    found = map_columns(read_shards(spark, path), lambda: work, "occurrences bigint", ["part"])
    return found.groupBy("part").agg(F.sum("occurrences").alias("occurrences"))
