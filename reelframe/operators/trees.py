"""Trees held as a table of parent links, of any depth.

Every round doubles the distance that links span, so a chain of a million
links takes twenty rounds.  No task follows a chain or holds a tree, and
sizes are summed before they are shuffled, so one node may have any number
of children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rooted(links: DataFrame, node: str, parent: str) -> DataFrame:
    """``node``, ``top``, ``depth`` and ``below`` for every row of ``links``, whose nodes are distinct and not null.

    ``top`` is the node without a parent that the chain of parents leads to, ``depth`` the number of links to it and
    ``below`` the number of nodes whose chains pass through this one.  All three are null where the chain runs into a
    cycle or to a parent that the table doesn't have.
    """
    own = links.select(F.col(node).alias("node"), F.col(parent).alias("up"))
    # ``up`` is the ancestor 2^k links away; ``top``, ``depth`` and ``size`` cover the nodes nearer than that.
    state = own.select("node", "up", F.col("node").alias("top"), F.lit(0).alias("depth"), F.lit(1).cast("bigint").alias("size"))
    state = state.checkpoint()
    span, open_before = 1, -1
    while (still_open := state.where("up is not null").count()) not in (0, open_before):
        # Each round ends the chains of some length; once none ends, only cycles are left.
        open_before = still_open
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("depth").alias("more"), F.lit(True).alias("known"))
        climbing = state.where("up is not null").join(above, "up", "left")
        sizes = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("size").alias("added"))
        climbed = climbing.select(
            "node",
            F.col("next").alias("up"),
            F.when(F.col("known"), F.col("next_top")).alias("top"),
            (F.col("more") + span).cast("int").alias("depth"),
            "size",
        )
        state = climbed.unionByName(state.where("up is null")).join(sizes, "node", "left")
        state = state.withColumn("size", F.col("size") + F.coalesce("added", F.lit(0))).drop("added").checkpoint()
        span *= 2
    ends = F.col("up").isNull() & F.col("top").isNotNull()
    return state.select(
        F.col("node").alias(node), F.when(ends, F.col("top")).alias("top"), F.when(ends, F.col("depth")).alias("depth"), F.when(ends, F.col("size") - 1).alias("below")
    )
