"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A code of 64 bits is four segments of 16.  Codes closer than ``4 * (r + 1)``
bits agree in some segment up to ``r`` bits, so a query looks up segment
values at radius 0, 1, 2, ... and stops as soon as its k-th verified
distance is below that bound: nothing nearer can be left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import runs, ship_package
from reelframe.operators.ranking import top_n_per_group

SEGMENTS, BITS = 4, 16
#: Queries that are sent to the codes at once; more go in further passes over the codes.
QUERIES = 1_000_000
#: Queries looked up together inside a task.
TOGETHER = 32


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector of up to 64 numbers: bit ``i`` is set where number ``i`` is above 0."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


class SegmentIndex:
    """The codes of a task, sorted by each of their segments."""

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.codes, self.first = codes, first
        self.order, self.starts = [], []
        for segment in range(SEGMENTS):
            values = self.segment(codes, segment)
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.r_[0, np.cumsum(np.bincount(values, minlength=1 << BITS))])
        every = np.arange(1 << BITS)
        self.masks = [every[np.bitwise_count(every) == radius] for radius in range(BITS + 1)]

    @staticmethod
    def segment(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(BITS * segment) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, place and distance of the ``k`` nearest codes of every query; ties go to the smaller first id."""
        found = [np.empty(0, np.int64)] * 3
        done, open_ = [found], np.arange(len(queries))
        for radius in range(BITS + 1):
            parts = [found]
            for segment in range(SEGMENTS):
                probes = self.segment(queries[open_], segment)[:, None] ^ self.masks[radius]
                start, stop = self.starts[segment][probes], self.starts[segment][probes + 1]
                at = self.order[segment][runs(start.ravel(), (stop - start).ravel())]
                asked = np.repeat(open_, (stop - start).sum(1))
                parts.append([asked, at, np.bitwise_count(self.codes[at] ^ queries[asked]).astype(np.int64)])
            asked, at, distance = (np.concatenate(x) for x in zip(*parts))
            # A code may be found through several segments; it counts once.
            _, once = np.unique(asked * len(self.codes) + at, return_index=True)
            once = once[np.lexsort((self.first[at[once]], distance[once], asked[once]))]
            asked, at, distance = asked[once], at[once], distance[once]
            rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
            best = rank < k
            found = [asked[best], at[best], distance[best]]
            covered = asked[(rank == min(k, len(self.codes)) - 1) & (distance < SEGMENTS * (radius + 1))]
            ended = np.isin(found[0], covered)
            done.append([x[ended] for x in found])
            found, open_ = [x[~ended] for x in found], np.setdiff1d(open_, covered)
            if not len(open_):
                break
        return tuple(np.concatenate(x) for x in zip(*done))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, row_id: str = "id", code: str = "code") -> DataFrame:
    """The ``k`` nearest other rows of every query: ``query_id``, ``neighbor_id``, ``distance``, ``rank`` from 1.

    Both tables have a bigint id and a 64-bit ``code``.  Equal distances rank by id.  A row never is its own
    neighbour; copies of it with another id are.  Rows with a null id or code neither ask nor answer, a repeated id
    asks and answers once for each of its codes, and with fewer than ``k`` other rows all of them are returned.
    """
    names = [F.col(row_id).cast("bigint").alias("id"), F.col(code).alias("code")]
    rows, asking = codes.select(*names).dropna().distinct(), queries.select(*names).dropna().distinct()
    # Copies of a code answer through their k + 1 smallest ids, so a code of a third of all rows costs no more.
    holders = top_n_per_group(rows, ["code"], [F.col("id")], k + 1, "copy")
    single = rows.groupBy("code").agg(F.min("id").alias("first"))
    passes = asking.count() // QUERIES + 1
    spark, found = codes.sparkSession, None
    ship_package(spark.sparkContext)
    for part in range(passes):
        block = asking.select("code").distinct().where(F.pmod(F.xxhash64("code"), F.lit(passes)) == part).toPandas()
        shared = spark.sparkContext.broadcast(np.sort(block["code"].to_numpy(np.int64)).view(np.uint64))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches, pa.schema([("code", pa.int64()), ("first", pa.int64())]))
            if not len(table):
                return
            index = SegmentIndex(table["code"].to_numpy().view(np.uint64), table["first"].to_numpy())
            for start in range(0, len(shared.value), TOGETHER):
                asked = shared.value[start : start + TOGETHER]
                query, at, distance = index.nearest(asked, k + 1)
                out = [asked[query].view(np.int64), index.codes[at].view(np.int64), index.first[at], distance]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["asked", "code", "first", "distance"])

        near = single.mapInArrow(search, "asked bigint, code bigint, first bigint, distance bigint")
        found = near if found is None else found.union(near)
    best = top_n_per_group(found, ["asked"], [F.col("distance"), F.col("first")], k + 1, "place").drop("first", "place")
    pairs = (
        asking.select(F.col("id").alias("query_id"), F.col("code").alias("asked"))
        .join(best, "asked")
        .join(holders.select("code", F.col("id").alias("neighbor_id")), "code")
        .where("query_id != neighbor_id")
    )
    ranked = top_n_per_group(pairs, ["query_id", "asked"], [F.col("distance"), F.col("neighbor_id")], k)
    return ranked.select("query_id", "neighbor_id", F.col("distance").cast("int").alias("distance"), "rank")
