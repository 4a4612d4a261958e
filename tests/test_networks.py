import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.operators import networks as nw
from reelframe.sources.tables import read_table


def plain_closest(sets, n):
    found = {}
    for a in sets:
        near = [(-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), -len(sets[a] & sets[b]), b) for b in sets if b != a and sets[a] & sets[b]]
        for rank, (similarity, shared, b) in enumerate(sorted(near)[:n], 1):
            found[a, rank] = (b, -shared, -similarity)
    return found


def by_rank(rows):
    return {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()}


def made_sets(shape):
    pick = random.Random(5)
    if shape == "skewed":  # a few people comment nearly everywhere, one creator has nearly everyone
        people = [int(300 * pick.random() ** 3) for _ in range(3000)]
        sets = {f"c{n}": {f"p{pick.choice(people)}" for _ in range(pick.choice([1, 2, 5, 30]))} for n in range(250)}
        return sets | {"big": {f"p{p}" for p in range(280)}}
    if shape == "alike":  # crowds of equal sets, and of sets that differ only in people whom nobody else has
        sets = {f"a{n}": {"star"} for n in range(60)} | {f"b{n}": {"star", f"own{n}"} for n in range(60)}
        return sets | {f"d{n}": {"star", "second"} for n in range(5)} | {"alone": {"nobody"}}
    return {}


@pytest.mark.parametrize("shape", ["skewed", "alike", "empty"])
@pytest.mark.parametrize("slice_rows", [10_000, 7])
def test_closest_sets_equal_a_comparison_of_all_pairs(spark, shape, slice_rows):
    sets = made_sets(shape)
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    members = spark.createDataFrame(rows + rows[:50], "owner string, member string")
    assert by_rank(nw.closest_sets(members, 4, slice_rows)) == plain_closest(sets, 4)


def plain_influence(names, links):
    at = {name: n for n, name in enumerate(sorted(names))}
    share = np.full((len(at), len(at)), 1 / len(at))
    for a in {a for a, _ in links}:
        share[:, at[a]] = 0
        mentioned = [b for source, b in links if source == a]
        share[[at[b] for b in mentioned], at[a]] = 1 / len(mentioned)
    scores = np.linalg.solve(np.eye(len(at)) - 0.85 * share, np.full(len(at), 0.15 / len(at)))
    return {name: scores[n] for name, n in at.items()}


def made_videos(shape):
    return {
        "cycle": [("a", ["b"]), ("b", ["a"]), ("c", ["a", "a", None, ""]), ("c", ["a"]), ("d", None), ("", ["e"]), (None, ["f"]), ("g", ["g"])],
        "chain": [(f"n{n}", [f"n{n + 1}"]) for n in range(40)],
        "silent": [("a", []), ("b", None)],
    }[shape]


@pytest.mark.parametrize("shape", ["cycle", "chain", "silent", "table"])
def test_influence_solves_its_equations(spark, odd_dir, shape):
    if shape == "table":
        videos = read_table(spark, odd_dir, "research_videos")
    else:
        videos = spark.createDataFrame(made_videos(shape), "username string, video_mention_list array<string>")
    said = [(r[0], r[1] or []) for r in videos.select("username", "video_mention_list").collect()]
    names = {name for a, listed in said for name in [a, *listed] if name}
    links = {(a, b) for a, listed in said for b in listed if a and b and a != b}
    got = {r.creator: r for r in nw.mention_network(videos.withColumn("extra", F.lit(1))).collect()}
    want = plain_influence(names, links)
    assert got.keys() == want.keys() and abs(sum(r.influence for r in got.values()) - 1) < 1e-12
    for name, r in got.items():
        assert r.influence == pytest.approx(want[name], rel=1e-9)
        assert (r.mentions, r.mentioned_by) == (sum(a == name for a, _ in links), sum(b == name for _, b in links))


def test_no_videos_make_no_network(spark):
    assert nw.mention_network(spark.createDataFrame([], "username string, video_mention_list array<string>")).count() == 0
