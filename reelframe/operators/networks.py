"""Networks of creators: influence scores over links, and the sets of people that overlap most."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.ranking import top_n_per_group

# Executors need no installed copy of the package to compare sets.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers that a task works on at a time while it compares sets.
ROOM = 2_000_000


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-11, steps: int = 4) -> DataFrame:
    """``node`` and ``influence``: the share of time a reader spends at each node who follows random links.

    With probability ``1 - damping``, or where a node links nowhere, the reader goes on at any node.  ``nodes`` has
    distinct ``node``; ``links`` has distinct ``source`` and ``target``, both among them.  ``steps`` are worked out per
    job; jobs follow until no score changes by more than ``tolerance`` of itself.  Scores are merged with the links where
    both lie: broadcast in every step, they would all pass through the driver again and again.
    """
    out = links.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("weight"))
    weighted = links.join(out.hint("merge"), "source").checkpoint()
    # Scores are in proportion to the solution of score = 1 + damping * (what the linking nodes pass on), in which
    # nodes without links need no care; they are divided by their sum at the end.
    every = nodes.join(out.select(F.col("source").alias("node"), F.lit(True).alias("links_on")).hint("merge"), "node", "left")
    every = every.select("node", F.coalesce("links_on", F.lit(False)).alias("links_on")).checkpoint()
    score = every.select("node", "links_on", F.lit(1.0).alias("score"), F.lit(0.0).alias("last"))
    scale, rounds = 1.0, 0
    while True:
        for _ in range(steps):
            passing = score.select(F.col("node").alias("source"), (F.col("score") * scale).alias("score"))
            passed = weighted.join(passing.hint("merge"), "source")
            passed = passed.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("score") * F.col("weight")).alias("passed"))
            score = score.join(passed.hint("merge"), "node", "left").select(
                "node", "links_on", (F.coalesce("passed", F.lit(0.0)) + 1).alias("score"), (F.col("score") * scale).alias("last")
            )
            scale = 1.0
        score = score.checkpoint()
        state = score.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("score").alias("total"),
            F.sum(F.when(F.col("links_on"), F.col("score")).otherwise(0.0)).alias("linking"),
            F.max(F.abs(F.col("score") - F.col("last")) / F.col("score")).alias("change"),
        ).first()
        rounds += 1
        if not state["n"] or state["change"] <= tolerance:
            break
        # The sum of all scores converges slowest, but is known from the sum of the equations.  Later rounds do without
        # this, as plain steps converge on any network.
        scale = state["n"] / (state["total"] - damping * state["linking"]) if rounds <= 10 else 1.0
    return score.select("node", (F.col("score") / F.lit(state["total"])).alias("influence"))


def _similarity(shared: Column, one: Column, other: Column) -> Column:
    return shared / (one + other - shared)


def _best(rows: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(rows, ["owner"], [F.desc("similarity"), F.desc("shared"), F.asc("other")], n)


def _members(sets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The owners in order of name, their sizes, and for each member in a set the place of its owner and its number."""
    place, names = pd.factorize(sets["owner"].to_pandas().to_numpy(dtype=object), sort=True)
    sizes = np.zeros(len(names), np.int64)
    sizes[place] = sets["size"].to_numpy()
    return names, sizes, np.repeat(place, pc.list_value_length(sets["members"]).to_numpy()), pc.list_flatten(sets["members"]).to_numpy()


def _closest_of_slices(n: int):
    """Compares the sets of one slice with those of another and keeps the ``n`` most similar of the other for each."""

    def closest(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        names, sizes, owner, member = _members(one)
        others, other_sizes, holder, held = _members(other)
        order, by_member = np.argsort(owner, kind="stable"), np.argsort(held, kind="stable")
        owner, member, holder, held = owner[order], member[order], holder[by_member], held[by_member]
        first = np.searchsorted(held, member)
        met = np.searchsorted(held, member, "right") - first
        upto = np.concatenate([[0], np.cumsum(np.bincount(owner, met, len(names)))])
        found, at = [], 0
        while at < len(names) and len(others):
            # As many owners as there is room for; those met by one owner are at most the members of the other slice.
            end = min(at + max(ROOM // len(others), 1), max(int(np.searchsorted(upto, upto[at] + ROOM, "right")) - 1, at + 1), len(names))
            rows = slice(*np.searchsorted(owner, [at, end]))
            times = met[rows]
            places = np.arange(times.sum()) + np.repeat(first[rows] - np.cumsum(times) + times, times)
            cells = np.repeat(owner[rows] - at, times) * len(others) + holder[places]
            shared = np.bincount(cells, minlength=(end - at) * len(others)).reshape(end - at, len(others))
            similarity = shared / (sizes[at:end, None] + other_sizes - shared)
            if key[0] == key[1]:
                similarity[np.arange(end - at), np.arange(at, end)] = 0
            bound = np.partition(similarity, -n, axis=1)[:, -n, None] if len(others) > n else 0
            row, column = np.nonzero((similarity > 0) & (similarity >= bound))
            best = np.lexsort((column, -shared[row, column], -similarity[row, column], row))
            best = best[np.arange(len(best)) - np.searchsorted(row, row[best]) < n]
            row, column = row[best], column[best]
            found.append((names[row + at], others[column], shared[row, column], similarity[row, column]))
            at = end
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.float64()))], ["owner", "other", "shared", "similarity"])

    return closest


def _closest_pairs(sets: DataFrame, n: int, slices: int) -> DataFrame:
    """The ``n`` most similar others of each owner: every slice of the sets meets every slice in a task of its own.

    ``sets`` has ``owner``, ``size`` and ``number``, which stands for a member.  What two sets share is counted inside
    the task, so no pairs of owners are shuffled but the closest.
    """
    # A very large set travels in several parts.
    part = F.pmod(F.xxhash64("number"), F.ceil(F.col("size") / 10_000))
    packed = sets.groupBy("owner", "size", part.alias("part")).agg(F.collect_list("number").alias("members")).drop("part").checkpoint()
    own = F.pmod(F.xxhash64("owner"), F.lit(slices)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    one = packed.select(own.alias("one"), every.alias("other"), F.struct("owner", "size", "members").alias("set")).select("one", "other", "set.*")
    other = packed.select(every.alias("one"), own.alias("other"), F.struct("owner", "size", "members").alias("set")).select("one", "other", "set.*")
    met = one.groupBy("one", "other").cogroup(other.groupBy("one", "other"))
    return _best(met.applyInArrow(_closest_of_slices(n), "owner string, other string, shared bigint, similarity double"), n)


def closest_sets(members: DataFrame, n: int = 10, slice_rows: int = 10_000) -> DataFrame:
    """For each owner the ``n`` others whose sets of members are most similar: ``owner``, ``rank``, ``other``, ``shared``, ``similarity``.

    ``members`` has ``owner`` and ``member``, neither null; repeated rows don't count.  Similarity is the number of shared
    members divided by the number in either set; ties go to more shared members, then to the smaller name.  Owners that
    share nobody with others have no rows.  Results are exact.  Owners with the same shared members and as many others
    are compared as one, so a crowd of alike sets isn't paired up.  All others are compared, ``slice_rows`` sets with as
    many at a time, so a task's memory doesn't grow with the table.
    """
    pairs = members.select("owner", "member").distinct().checkpoint()
    shared = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    shared = shared.select("member", F.monotonically_increasing_id().alias("number")).checkpoint()
    marked = pairs.join(shared, "member", "left")
    met = F.col("number").isNotNull()
    # Two 64-bit digests of a set that don't depend on order, each combined before the shuffle.
    digests = [F.bit_xor(F.when(met, F.xxhash64("member", F.lit(seed)))).alias(f"digest{seed}") for seed in (1, 2)]
    owners = marked.groupBy("owner").agg(F.count(F.lit(1)).alias("size"), F.count("number").alias("common"), *digests).where("common > 0")
    alike = ["size", "common", "digest1", "digest2"]
    firsts = owners.groupBy(*alike).agg(F.min("owner").alias("first"))
    owners = owners.join(firsts, alike).select("owner", "size", "common", "first").checkpoint()

    kept = owners.where(F.col("owner") == F.col("first"))
    total = kept.agg(F.count(F.lit(1)).alias("sets"), F.coalesce(F.sum("common"), F.lit(0)).alias("members")).first()
    slices = max(8, math.ceil(total["sets"] / slice_rows), math.ceil(total["members"] / ROOM))
    sets = marked.where(met).join(kept.select("owner", "size"), "owner").select("owner", "size", "number")
    near = _closest_pairs(sets, n, slices).drop("rank")
    # Only the first names of a crowd can be among anyone's n closest; one more, as nobody is close to themselves.
    names = top_n_per_group(owners, ["first"], [F.asc("owner")], n + 1, "nth")
    others = near.join(names.select(F.col("first").alias("other"), F.col("owner").alias("name")), "other")
    others = _best(others.select("owner", F.col("name").alias("other"), "shared", "similarity"), n).drop("rank")
    own = names.select(
        F.col("first").alias("owner"), F.col("owner").alias("other"), F.col("common").alias("shared"),
        _similarity(F.col("common"), F.col("size"), F.col("size")).alias("similarity"),
    )
    found = others.unionByName(own).withColumnRenamed("owner", "first")
    every = owners.select("owner", "first").join(found, "first").where(F.col("owner") != F.col("other"))
    return _best(every, n).select("owner", "rank", "other", "shared", "similarity")


def mention_network(videos: DataFrame) -> DataFrame:
    """Per creator of research videos, how many others it mentions, how many mention it, and its influence."""
    said = videos.select(F.col("username").alias("source"), F.explode_outer("video_mention_list").alias("target")).distinct()
    # An empty name is no creator; what it mentions still names creators.
    names = said.select(F.explode(F.array("source", "target")).alias("node")).where("node <> ''").distinct().checkpoint()
    links = said.where("source <> '' and target <> '' and source <> target").checkpoint()
    counts = [links.groupBy(F.col(end).alias("node")).agg(F.count(F.lit(1)).alias(name)) for end, name in (("source", "mentions"), ("target", "mentioned_by"))]
    rows = influence(names, links).join(counts[0].hint("merge"), "node", "left").join(counts[1].hint("merge"), "node", "left")
    return rows.select(F.col("node").alias("creator"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("mentions", "mentioned_by")], "influence")
