"""Near-duplicate documents: SimHash fingerprints linked through a vantage-point tree.

A tree splits fingerprints by their Hamming distance to a vantage point.  By
the triangle inequality two fingerprints within ``slack`` bits of each other
differ by at most that much in their distance to it, so only those close to
the boundary go to both sides, and every close pair meets in some shard.

There is one tree for either half of the bits: fingerprints that differ in
``max_bits`` bits differ in at most half as many in one of the halves.  The
smaller slack leaves far fewer at the boundaries than one tree over all bits
would, and copies of fingerprints grow slowly with their number.  The upper
trees come from a bounded sample; they deal the fingerprints out to shards,
which go on splitting in memory and then compare all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import SPACED_WORDS, map_columns, portions, unused, words_of
from reelframe.llm.components import connected_components, stored

#: Fingerprints that the upper tree is built from, on average, and those that a shard should hold.
SAMPLE, SHARD = 20_000, 20_000
#: Fingerprints compared pair by pair once splitting ends.
LEAF = 512
#: The bits that each tree measures distances on.
HALVES = (0xFFFFFFFF, 0xFFFFFFFF << 32)


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every row: a bit is set where more than half of the shingles' hashes have it; 0 without words."""
    words, offsets = words_of(texts, SPACED_WORDS)
    ends = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
    data = words.buffers()[2].to_pybytes() if len(words) else b""
    out = np.zeros(len(texts), np.uint64)
    for row, (start, stop) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        if start == stop:
            continue
        own = ends[start : stop + 1]
        line = b" ".join([data[a:b] for a, b in zip(own[:-1].tolist(), own[1:].tolist())])
        first = own - own[0] + np.arange(len(own))  # where each word starts in the line
        n = min(shingle, stop - start)
        spans = zip(first[: len(first) - n].tolist(), (first[n:] - 1).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out[row] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


@dataclass
class Node:
    """A vantage point with the radius around it, or a leaf: a shard that is dealt out to ``blocks`` x ``blocks`` cells."""

    point: int = 0
    radius: int = 0
    near: Node | None = None
    far: Node | None = None
    shard: int = 0
    blocks: int = 1


def distances(points: np.ndarray, point: int, half: int) -> np.ndarray:
    """Bits in which the fingerprints differ from a vantage point, within one half."""
    return np.bitwise_count((points ^ np.uint64(point)) & np.uint64(HALVES[half])).astype(np.int64)


def vantage(points: np.ndarray, half: int, slack: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """The best of some vantage points with its radius and the points of either side; None where none helps."""
    best, least = None, 0.85 * len(points)
    for point in points[:: max(1, len(points) // 12)][:12]:
        distance = distances(points, point, half)
        radius = int(np.median(distance))
        near, far = distance <= radius, distance > radius - slack
        if (most := max(near.sum(), far.sum())) < least:
            best, least = (int(point), radius, near, far), most
    return best


def upper_tree(sample: np.ndarray, scale: float, half: int, slack: int) -> Node:
    """The tree over a sample that stands for ``scale`` times as many fingerprints."""
    shards = 0

    def grow(points: np.ndarray) -> Node:
        nonlocal shards
        split = vantage(points, half, slack) if len(points) * scale > SHARD and len(points) > 16 else None
        if split is None:
            shards += 1
            return Node(shard=shards - 1, blocks=max(1, int(len(points) * scale // (2 * SHARD))))
        point, radius, near, far = split
        return Node(point, radius, grow(points[near]), grow(points[far]))

    return grow(sample)


def deal(node: Node, points: np.ndarray, rows: np.ndarray, half: int, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """The cells that the fingerprints belong to, each with its rows.

    A shard that no vantage point can split is cut into blocks instead; every two blocks meet in one cell.
    """
    if node.near is None:
        if node.blocks == 1:
            yield node.shard << 32, rows
        else:
            block = (points[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % node.blocks
            for a in range(node.blocks):
                for b in range(a + 1):
                    yield (node.shard << 32) + (a << 16) + b, rows[(block == a) | (block == b)]
        return
    distance = distances(points[rows], node.point, half)
    yield from deal(node.near, points, rows[distance <= node.radius], half, slack)
    yield from deal(node.far, points, rows[distance > node.radius - slack], half, slack)


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while np.any((up := parent[nodes]) != nodes):
        nodes = up
    return nodes


def link(points: np.ndarray, half: int, max_bits: int) -> np.ndarray:
    """For every fingerprint the smallest place that links lead to.

    All links whose two fingerprints differ in at most half of ``max_bits`` within this half are followed.
    """
    parent = np.arange(len(points))
    waiting = [parent.copy()]
    while waiting:
        rows = waiting.pop()
        split = vantage(points[rows], half, max_bits // 2) if len(rows) > LEAF else None
        if split:
            waiting += [rows[split[2]], rows[split[3]]]
            continue
        for start in range(0, len(rows), 256):
            own, others = rows[start : start + 256], rows[start:]
            a, b = np.nonzero(np.bitwise_count(points[own][:, None] ^ points[others]) <= max_bits)
            a, b = own[a], others[b]
            while True:
                a, b = roots(parent, a), roots(parent, b)
                a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                if not len(a):
                    break
                np.minimum.at(parent, b, a)
    return roots(parent, np.arange(len(points)))


def near_duplicates(
    docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document id that links lead to.

    Texts are lower-cased within A-Z and cut into words at white space; ``shingle`` words make a shingle (a shorter
    text is one).  Documents whose fingerprints differ in at most ``max_bits`` bits are linked.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Rows without an id have a fingerprint but no component,
    and link nothing; equal rows share their component, and rows with the same id and other texts have their own.
    """
    added = ["fingerprint", "component_id"]
    keep = [c for c in ([doc_id] if keep is None else keep) if c not in added]

    def work(batch: pa.RecordBatch) -> Iterator:
        done = 0
        for texts in portions(batch.column("text")):
            yield batch.slice(done, len(texts)), [pa.array(fingerprints(texts, shingle).view(np.int64))]
            done += len(texts)

    rows = docs.select(F.struct(F.lit(0), *keep).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marked = stored(map_columns(rows, lambda: work, "_print bigint", ["row", "id"]), "fingerprints")
    # Copies are one fingerprint from here on, named by its smallest document id.
    prints = marked.where(F.col("id").isNotNull()).groupBy("_print").agg(F.min("id").alias("_first"))
    components = connected_components(close_pairs(prints, max_bits))
    classes = prints.join(components, F.col("_first") == F.col("node"), "left")
    classes = classes.select("_print", F.coalesce("root", "_first").alias("component"))
    named = marked.join(classes, "_print", "left")
    return named.select(
        *[F.col("row")[c].alias(c) for c in keep],
        F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
    )


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` between ``_first`` ids that connect all fingerprints within ``max_bits`` bits.

    Of a group of close ones a shard returns a star, not all pairs.
    """
    prints = stored(prints, "distinct")
    total = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("_print"), F.lit(1_000_000)) < min(1.0, SAMPLE / max(total, 1)) * 1_000_000)
    points = np.sort(sample.select("_print").toPandas()["_print"].to_numpy(np.int64)).view(np.uint64)
    points = np.random.default_rng(0).permutation(points)
    slack, scale = max_bits // 2, total / max(len(points), 1)
    shared = prints.sparkSession.sparkContext.broadcast([upper_tree(points, scale, half, slack) for half in (0, 1)])

    def to_cells(batch: pa.RecordBatch) -> Iterator:
        values = batch.column("_print").to_numpy().view(np.uint64)
        for half, tree in enumerate(shared.value):
            for cell, rows in deal(tree, values, np.arange(len(values)), half, slack):
                if len(rows):
                    yield batch.take(pa.array(rows)), [pa.array(np.full(len(rows), x)) for x in (half, cell)]

    def star(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("_first", ignore_index=True)
        to = link(cell["_print"].to_numpy(np.int64).view(np.uint64), int(cell["half"].iloc[0]), max_bits)
        ids = cell["_first"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[to]})[to != np.arange(len(to))]

    cells = map_columns(prints, lambda: to_cells, "half bigint, cell bigint", ["_print", "_first"])
    return cells.groupBy("half", "cell").applyInPandas(star, "a bigint, b bigint")


def keep_first_documents(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Of several rows of a group with that id one stays.  Rows without an id belong to no group and all stay.
    """
    digest = unused(docs, "digest")
    keyed = docs.withColumn(digest, F.coalesce(F.md5(text), F.lit("")))
    classes = near_duplicates(keyed, shingle, max_bits, doc_id, text, keep=[doc_id, digest]).where(F.col(doc_id).isNotNull())
    classes = stored(classes.select(F.struct(F.col(doc_id).alias("id"), F.col(digest).alias("text")).alias("row"), "component_id"), "groups")
    first = classes.groupBy("component_id").agg(F.min("row").alias("first"))
    others = classes.join(first, "component_id").where("row != first").select("row.*").distinct()
    repeated = classes.groupBy("row").count().where("count > 1").select("row.*").join(others, ["id", "text"], "left_anti")

    def same(rows: DataFrame) -> Column:
        return (keyed[doc_id] == rows["id"]) & (keyed[digest] == rows["text"])

    kept = keyed.join(others, same(others), "left_anti")
    repeated = stored(repeated, "repeated")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = keyed.join(repeated, same(repeated), "left_semi").dropDuplicates([doc_id, digest])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once).select(docs.columns)
