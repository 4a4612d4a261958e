import random

import pytest

from reelframe.operators.trees import rooted


def plain_roots(parents):
    found = {}
    for node in parents:
        chain, seen = [node], {node}
        while (up := parents[chain[-1]]) in parents and up not in seen:
            chain.append(up)
            seen.add(up)
        found[node] = chain if up is None else None
    below = {node: 0 for node in parents}
    for chain in found.values():
        for up in (chain or [None])[1:]:
            below[up] += 1
    return {node: (chain[-1], len(chain) - 1, below[node]) if chain else (None, None, None) for node, chain in found.items()}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "empty"])
def test_roots_equal_a_plain_walk(spark, shape):
    pick = random.Random(3)
    parents = {
        "random": {n: pick.choice([None, *range(max(0, n - 6), n + 2), 5000]) for n in range(400)},
        "chain": {n: n - 1 for n in range(10_000)} | {10_001: 10_002, 10_002: 10_003, 10_003: 10_002, 10_004: 10_004},
        "star": {n: 0 if n else None for n in range(3000)},
        "empty": {},
    }[shape]
    links = spark.createDataFrame([(n, p) for n, p in parents.items()], "id bigint, parent bigint")
    got = {r.id: (r.top, r.depth, r.below) for r in rooted(links, "id", "parent").collect()}
    assert got == plain_roots(parents)
