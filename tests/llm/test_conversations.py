import hashlib
import random
from itertools import product

import pytest

from reelframe.llm import conversation_repair as cr

SPACES = "\t\n\x0b\x0c\r "


def plain_repair(turns):
    """Faults and cheapest audit of one conversation by trying the edits of every turn, without inserts."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, faults = set(), []
    for _, role, text in turns:
        shown = (text or "").strip(SPACES)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for edits in product("KRD", repeat=len(turns)):
        cost, roles = 0, ""
        for edit, fault, (_, role, _) in zip(edits, faults, turns):
            if fault in ("blank", "duplicate") and edit != "D":
                break
            cost += {"K": 0, "R": 1, "D": 2}[edit] + (5 if edit != "D" and fault == "truncated" else 0)
            roles += {"K": (role or "?")[:1], "R": "*", "D": ""}[edit]
        else:
            start = "" if len(roles) % 2 == 0 else "s"
            wanted = start + "ua" * (len(roles) // 2)
            fits = all(a in ("*", b) and (a != "*" or b != "s") for a, b in zip(roles, wanted)) and wanted != "s"
            if fits and (best is None or (cost, "".join(edits)) < best):
                best = cost, "".join(edits)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired, place = [], 0
    for edit, (_, role, text) in zip(best[1], turns):
        if edit != "D":
            repaired.append((role if edit == "K" else None, text))
    shift = len(repaired) % 2
    repaired = [(role or ("user", "assistant")[(i - shift) % 2], text) for i, (role, text) in enumerate(repaired)]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best), repaired


@pytest.fixture(scope="module")
def chats():
    """Conversations made up for the test: few texts and roles, so that all faults and many ties occur."""
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Cut off", " \n", None, "", "Sure? \n", "a. b"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    return {
        conv: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts[:3] if conv % 2 else texts)) for _ in range(pick.randint(1, 8))]
        for conv in range(150)
    }


@pytest.mark.parametrize("block", [3, 50_000])
def test_repairs_equal_a_trial_of_all_edits(spark, chats, monkeypatch, block):
    """Short blocks cut conversations, so that their parts have to be joined."""
    monkeypatch.setattr(cr, "BLOCK", block)
    rows = [(conv, *turn, "x") for conv, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(5)
    plans = cr.plan_repairs(turns)
    expected = {conv: plain_repair(turns) for conv, turns in chats.items()}
    got = {r[0]: tuple(r[1:]) for r in plans.collect()}
    assert got == {conv: faults for conv, (faults, _) in expected.items()}
    repaired = {}
    for r in cr.repaired_turns(turns, plans).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {conv: kept for conv, (_, kept) in expected.items() if kept}
    digests = {r.conv_id: r.sha256 for r in cr.repaired_digests(turns, plans).collect()}
    lines = {conv: "\n".join(f"{role}:{text}" for role, text in kept) for conv, (_, kept) in expected.items()}
    assert digests == {conv: hashlib.sha256(text.encode()).hexdigest() for conv, text in lines.items()}


def test_conversations_without_id_or_turns(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert cr.plan_repairs(empty).count() == 0
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), ("b", None, None, None)]
    turns = spark.createDataFrame(rows, empty.schema)
    assert {r.conv_id: r.audit for r in cr.plan_repairs(turns).collect()} == {None: "KK", "b": "D"}


def test_long_audits_are_compared_by_their_first_difference():
    pick = random.Random(1)
    audits = cr.Audits()
    nodes = {0: ""}
    for _ in range(3000):
        node = pick.choice(list(nodes)[-6:])
        letter = pick.choice("DK")
        nodes[audits.extend(node, letter)] = nodes[node] + letter
    listed = list(nodes)
    for _ in range(3000):
        a, b = pick.choice(listed), pick.choice(listed)
        assert nodes[audits.lesser(a, b)] == min(nodes[a], nodes[b])
        assert audits.text(a) == nodes[a]


def test_equal_hashes_of_different_audits_do_not_decide(monkeypatch):
    monkeypatch.setattr(cr, "MODULUS", 2)
    pick = random.Random(2)
    audits = cr.Audits()
    nodes = {0: ""}
    for _ in range(300):
        node, letter = pick.choice(list(nodes)), pick.choice("DIKR")
        nodes[audits.extend(node, letter)] = nodes[node] + letter
    for a, b in product(list(nodes)[::7], list(nodes)[::5]):
        assert nodes[audits.lesser(a, b)] == min(nodes[a], nodes[b])


def test_missing_turns_are_inserted_where_deleting_costs_more(monkeypatch):
    for cost in ("REROLE_COST", "DELETE_COST"):
        monkeypatch.setattr(cr, cost, 99)
    search = cr.Search(range(1))
    for initial in "uu":
        search.add(initial, False, False)
    assert search.paths(True)[0] == {"entry": 0, "exit": 0, "cost": 10, "audit": "KIKI"}
