"""Cheapest repair of damaged conversations, with an audit of one letter per edit.

A repaired conversation is empty or alternates user and assistant turns, ending
with the assistant; a system turn may open it.  Turns are kept (K), given the
other role (R) or deleted (D), and empty turns may be inserted (I).  Of several
cheapest repairs the one whose audit sorts first is taken.

The search goes through the turns once and keeps the best edits for every state
of the alternation.  Edits are linked nodes that share their prefixes.  Equally
cheap ones are compared by a search for their longest common prefix, which jumps
over ancestors and compares rolling hashes; equal hashes are verified.

Turns are dealt out in order by range, not by conversation, and a long
conversation is cut into blocks.  A block is solved for every state that it may
start in, so blocks don't wait for each other and no task holds a whole
conversation; joining their solutions takes one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelframe.llm.arrow_text import ship_package
from reelframe.llm.components import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What edits cost; a turn that breaks off costs more unless it is deleted.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: The state after a turn: nothing yet, system, user, assistant.  For each, the role that may follow next to it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: A conversation may end in these.
ENDS = (START, ASSISTANT)
#: Turns solved at once.
BLOCK = 50_000
MODULUS = (1 << 61) - 1

SPACE = r"\x20\x09-\x0D"
ORDER = ["conv", "turn", "role", "head", "digest"]
COUNTS = ["blank", "duplicate", "truncated", "illegal"]
SOLVED = (
    "block bigint, whole boolean, first string, last string, first_turn bigint, last_turn bigint, turns bigint, "
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "paths array<struct<entry:int,exit:int,cost:bigint,audit:string>>"
)
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class Audits:
    """Strings of edits as linked nodes; node 0 is the empty string."""

    def __init__(self) -> None:
        self.parent, self.jump, self.depth, self.hash, self.letter = [0], [0], [0], [0], [""]
        self.equal: dict[int, int] = {}

    def extend(self, node: int, letter: str) -> int:
        """The string of ``node`` and one more letter.  Jumps double in length, so any ancestor is a few steps away."""
        jump = self.jump[node]
        doubled = self.depth[node] - self.depth[jump] == self.depth[jump] - self.depth[self.jump[jump]]
        self.parent.append(node)
        self.jump.append(self.jump[jump] if doubled else node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % MODULUS)
        self.letter.append(letter)
        return len(self.parent) - 1

    def lesser(self, a: int, b: int) -> int:
        """The node whose string sorts first."""
        x, y = self.ancestor(a, self.depth[b]), self.ancestor(b, self.depth[a])
        if self.hash[x] != self.hash[y]:
            while self.hash[self.parent[x]] != self.hash[self.parent[y]]:
                far = self.hash[self.jump[x]] != self.hash[self.jump[y]]
                x, y = (self.jump[x], self.jump[y]) if far else (self.parent[x], self.parent[y])
            differ = self.first_difference(self.parent[x], self.parent[y]) or (x, y)
        else:
            differ = self.first_difference(x, y)
        if differ is None:  # one string starts with the other
            return a if self.depth[a] <= self.depth[b] else b
        return a if self.letter[differ[0]] < self.letter[differ[1]] else b

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.jump[node] if self.depth[self.jump[node]] >= depth else self.parent[node]
        return node

    def first_difference(self, x: int, y: int) -> tuple[int, int] | None:
        """Check strings with equal hashes letter by letter, up to where they were found equal before."""
        found, a, b = None, x, y
        while a != b and self.equal.get(a) != b:
            if self.letter[a] != self.letter[b]:
                found = a, b
            a, b = self.parent[a], self.parent[b]
        if found is None and x != y:
            self.equal[x] = y
        return found

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Search:
    """Cheapest edits from each possible entry state to each state reached, as ``(cost, node)``."""

    def __init__(self, entries: range) -> None:
        self.audits = Audits()
        self.best = {entry: self.with_inserts({entry: (0, 0)}) for entry in entries}

    def offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        node = self.audits.extend(node, letter)
        if held and held[0] == cost and self.audits.lesser(held[1], node) == held[1]:
            return False
        best[state] = cost, node
        return True

    def with_inserts(self, best: dict) -> dict:
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            cost, node = best[state]
            if self.offer(best, NEXT[state], cost + INSERT_COST, node, INSERT):
                waiting.append(NEXT[state])
        return best

    def add(self, initial: str, broken: bool, truncated: bool) -> None:
        """Go on by one turn; a ``broken`` one has to be deleted."""
        own, extra = STATE.get(initial), TRUNCATED_COST if truncated else 0
        for entry, before in self.best.items():
            best: dict[int, tuple[int, int]] = {}
            for state, (cost, node) in before.items():
                self.offer(best, state, cost + DELETE_COST, node, DELETE)
                if broken:
                    continue
                if own == NEXT[state] or (own == SYSTEM and state == START):
                    self.offer(best, own, cost + extra, node, KEEP)
                self.offer(best, NEXT[state], cost + REROLE_COST + extra, node, REROLE)
            self.best[entry] = self.with_inserts(best)

    def paths(self, whole: bool) -> list[dict]:
        """All paths, or only the best one of a conversation that lies here from start to end."""
        if whole:
            ends = [self.best[START][end] for end in ENDS if end in self.best[START]]
            best = min(ends, key=lambda x: x[0])
            for end in ends:
                if end[0] == best[0] and self.audits.lesser(best[1], end[1]) != best[1]:
                    best = end
            return [{"entry": START, "exit": START, "cost": best[0], "audit": self.audits.text(best[1])}]
        return [
            {"entry": entry, "exit": state, "cost": cost, "audit": self.audits.text(node)}
            for entry, best in self.best.items()
            for state, (cost, node) in best.items()
        ]


def legal(before: str | None, after: str | None) -> bool:
    return f"{before}{after}" in ("su", "ua", "au")


def turns_in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with what their order needs: turn, role, start of the text, digest of the text."""
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.select("*", F.left("text", F.lit(32)).alias("head"), F.unhex(F.md5("text")).alias("digest"))


def marked_turns(rows: DataFrame) -> DataFrame:
    """Distinct turns without their texts: number of ``copies``, and whether ``blank``, ``again`` or ``truncated``.

    Only digests are shuffled.  Equal turns are counted before the shuffle, so any number of copies may be one.
    """
    blank = ~F.coalesce(F.col("text").rlike(f"[^{SPACE}]"), F.lit(False))
    ended = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    marked = rows.select(*ORDER, blank.alias("blank"), (~blank & ~ended).alias("truncated"))
    marked = marked.groupBy(*ORDER).agg(F.count("*").alias("copies"), F.first("blank").alias("blank"), F.first("truncated").alias("truncated"))
    marked = marked.withColumn("same", F.struct("conv", "role", "digest"))  # equal also where a part is null
    repeated = marked.groupBy("same").agg(F.min(F.struct("turn")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    marked = marked.join(repeated.select("same", "earliest"), "same", "left")
    again = F.col("earliest").isNotNull() & (F.col("earliest") != F.struct("turn"))
    return marked.select(*ORDER, "copies", "blank", "truncated", again.alias("again"))


def solve_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Solve the sorted turns of one task, conversation by conversation and block by block."""
    number = TaskContext.get().partitionId() << 32
    done: list[dict] = []
    now: dict | None = None
    search, size = None, 0

    def opened(conv: object, whole: bool) -> dict:
        nonlocal search, size, number
        search, size, number = Search(range(1) if whole else range(4)), 0, number + 1
        block = dict.fromkeys(schema.names) | dict.fromkeys(COUNTS, 0)
        return block | {"conv": conv, "block": number, "whole": whole, "turns": 0}

    def closed(block: dict, whole: bool) -> None:
        block["whole"] &= whole
        done.append(block | {"paths": search.paths(block["whole"])})

    def drained() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pylist(done, schema)
        done.clear()
        return rows

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv", "turn", "role", "copies", "blank", "truncated", "again")]
        for conv, turn, role, copies, blank, truncated, again in zip(*columns):
            # The first and the last conversation of a task may go on in others.
            if now is None or now["conv"] != conv:
                if now:
                    closed(now, True)
                now = opened(conv, now is not None)
            elif size >= BLOCK:
                closed(now, False)
                now = opened(conv, False)
            initial = (role or "")[:1]
            if now["first"] is None:
                now["first"] = initial
            else:
                now["illegal"] += not legal(now["last"], initial)
            now["last"] = initial
            now["illegal"] += (copies - 1) * (not legal(initial, initial))
            if turn is not None:
                now["turns"] += turn != now["last_turn"]
                now["first_turn"] = turn if now["first_turn"] is None else now["first_turn"]
                now["last_turn"] = turn
            broken = blank or again
            now["blank"] += copies if blank else 0
            now["duplicate"] += 0 if blank else copies - 1 + again
            now["truncated"] += truncated and not broken
            search.add(initial, broken, truncated)
            for _ in range(copies - 1):
                search.add(initial, True, truncated)
            size += copies
        if len(done) >= 1000:
            yield drained()
    if now:
        closed(now, False)
    yield drained()


def join_blocks(blocks: list[dict]) -> dict:
    """The row of one conversation from those of its blocks."""
    blocks = sorted(blocks, key=lambda x: x["block"])
    best: dict[int, tuple[int, str]] = {START: (0, "")}
    for block in blocks:
        after: dict[int, tuple[int, str]] = {}
        for path in block["paths"]:
            if path["entry"] in best:
                cost, audit = best[path["entry"]]
                way = cost + path["cost"], audit + path["audit"]
                after[path["exit"]] = min(way, after.get(path["exit"], way))
        best = after
    cost, audit = min(best[end] for end in ENDS if end in best)
    total = {name: sum(block[name] for block in blocks) for name in COUNTS}
    total["illegal"] += sum(not legal(a["last"], b["first"]) for a, b in zip(blocks, blocks[1:]))
    gaps, known = 0, [b for b in blocks if b["turns"]]
    if known:
        turns = sum(b["turns"] for b in known) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
        gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - turns
    return {"conv": blocks[0]["conv"], "gaps": gaps, **total, "cost": cost, "audit": audit}


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cost and the audit of its cheapest repair.

    Turns come in order of ``turn`` (null first), then role and text.  A turn without visible text is ``blank``, one
    whose role and text stood before is a ``duplicate``, one that doesn't end with ``.``, ``!`` or ``?`` is
    ``truncated``; the first of these counts.  Blank turns and duplicates have to go.  ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.  Roles count by their first letter; a null
    or other role can only be replaced or deleted.  Turns without a conversation id are one conversation.
    """
    marked = marked_turns(turns_in_order(turns, conv_id, turn, role, text))
    ordered = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    solved_type = StructType([marked.schema["conv"], *StructType.fromDDL(SOLVED)])
    plan_type = StructType([marked.schema["conv"], *StructType.fromDDL(PLAN)])
    schema, plan_schema = to_arrow_schema(solved_type), to_arrow_schema(plan_type)
    ship_package(turns.sparkSession.sparkContext)
    solved = stored(ordered.mapInArrow(lambda batches: solve_blocks(batches, schema), solved_type), "repairs")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0))
    path = F.col("paths")[0]
    whole = solved.where("whole").select("conv", gaps.alias("gaps"), *COUNTS, path["cost"].alias("cost"), path["audit"].alias("audit"))
    # Two conversations of each task at most, and the long ones.
    cut = solved.where("not whole").groupBy("conv").applyInArrow(
        lambda blocks: pa.Table.from_pylist([join_blocks(blocks.to_pylist())], plan_schema), plan_type
    )
    return whole.unionByName(cut).withColumnRenamed("conv", conv_id)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str | None]]:
    """Conversation, role and text of every turn after repair; ``(conversation, None, None)`` opens each conversation."""
    conv, audit, at, state = None, "", 0, START

    def inserted() -> Iterator[tuple[object, str, str]]:
        nonlocal at, state
        while audit[at : at + 1] == INSERT:
            at, state = at + 1, NEXT[state]
            yield conv, ROLE[state], ""

    for batch in batches:
        for own, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            yield from inserted()
            if plan is not None:
                conv, audit, at, state = own, plan, 0, START
                yield conv, None, None
                continue
            edit, at = audit[at], at + 1
            if edit == REROLE:
                state = NEXT[state]
                yield conv, ROLE[state], text
            elif edit == KEEP:
                state = STATE[role[0]]
                yield conv, role, text
    yield from inserted()


def numbered(edits: Iterator) -> Iterator[tuple]:
    place = 0
    for conv, role, text in edits:
        if role is None:
            place = 0
        else:
            yield conv, place, role, text
            place += 1


def digested(edits: Iterator) -> Iterator[tuple]:
    conv, digest, start = None, None, b""
    for own, role, text in edits:
        if role is not None:
            digest.update(start + f"{role}:{text}".encode())
            start = b"\n"
            continue
        if digest:
            yield conv, digest.hexdigest()
        conv, digest, start = own, hashlib.sha256(), b""
    if digest:
        yield conv, digest.hexdigest()


def stream_edits(turns: DataFrame, plans: DataFrame, names: Sequence[str], make: Callable[[Iterator], Iterator[tuple]], adds: str) -> DataFrame:
    """Conversation id and what ``make`` yields from the edited turns.

    Every conversation's audit comes first and its turns follow in order, so they are edited as they stream by.
    """
    rows = turns_in_order(turns, *names).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select(F.col(names[0]).alias("conv"), "audit")
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conv")
    ordered = both.sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER[1:]).select("conv", "audit", "role", "text")
    result = StructType([rows.schema["conv"], *StructType.fromDDL(adds)])
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make(edited(batches))
        while part := list(islice(made, 2000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema)

    ship_package(turns.sparkSession.sparkContext)
    return ordered.mapInArrow(run, result).withColumnRenamed("conv", names[0])


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of every conversation after its repair in ``plans``, numbered from 0."""
    result = stream_edits(turns, plans, [conv_id, turn, role, text], numbered, "turn bigint, role string, text string")
    return result.toDF(conv_id, turn, role, text)


def repaired_digests(
    turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """SHA-256 (``sha256``, hex digits) of every repaired conversation as lines of ``role:text``.

    A digest needs the turns one after another; it is taken while they stream by, and only the audit is held.
    """
    return stream_edits(turns, plans, [conv_id, turn, role, text], digested, "sha256 string")
