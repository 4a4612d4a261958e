"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.sources.storage import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and go on from its files, so a lost executor costs no recomputation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_step(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones with the node itself) to its smallest one."""
    both = edges.select("a", "b")
    if larger:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    tied = both.join(least, "a")
    tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if larger else (
        tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
    )
    return tied.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that is not a root itself.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops don't matter.  Neighbour lists are never
    gathered: each round takes minima and joins, so one node may have any number of neighbours.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "edges")
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = digest
        edges = stored(star_step(star_step(edges, larger=True), larger=False), "edges")
