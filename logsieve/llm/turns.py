"""Repair the structure of conversations with the fewest edits.

A conversation should have an optional system turn, and then turns of user and
assistant in pairs.  Turns are kept, given another role or deleted, and empty turns
are put in.  What an edit leads to depends on four states alone: nothing yet, or
the last turn was the system's, the user's or the assistant's.

The cheapest edits are found by divide and conquer.  From the start to the middle
runs a vector with the cost of reaching each state, from the end to the middle one
with the cost of ending from each.  The state where both sum up to the least is on
the best way, and each half is solved in the same manner, so no table of all turns
and states is kept.  Of equally cheap edits, those whose letters come first are
chosen: the forward vector also ranks the letters that led to each state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.llm.tables import written

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The role that may follow each state by way of edits, and the state it leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# A turn as one character: the first letter of its role, or 'x' for a role that must change; capitals
# are truncated turns, and '.' is one that must go.  The end has a character of its own.
MUST_GO, END = ".", "$"
SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
NOWHERE = (10**15, 0)


@lru_cache(None)
def steps(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one turn from state to state, with turns put in before it: cost and letters."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, inserted = start, ""
        # With more than two turns put in, a state comes again.
        for _ in range(3):
            ways = [(state, DELETE_COST, DELETE)]
            if turn == END:
                ways = [(START, 0, "")] if state in (START, ASSISTANT) else []
            elif turn != MUST_GO:
                more = TRUNCATED_COST * turn.isupper()
                ways.append((NEXT[state], REROLE_COST + more, REROLE))
                role = turn.lower()
                if role == "s" and state == START:
                    ways.append((SYSTEM, more, KEEP))
                elif role == {USER: "u", ASSISTANT: "a"}[NEXT[state]]:
                    ways.append((NEXT[state], more, KEEP))
            for to, cost, letter in ways:
                way = (cost + INSERT_COST * len(inserted), inserted + letter)
                found[start, to] = min(way, found.get((start, to), way))
            state, inserted = NEXT[state], inserted + INSERT
    return found


def _forward(turns: str, enter: int) -> list[tuple[int, int]]:
    """Cost of the cheapest edits to each state, and the rank of their letters among the states."""
    reached = [(0, 0) if s == enter else NOWHERE for s in STATES]
    for turn in turns:
        ways: list = [None] * 4
        for (start, to), (cost, letters) in steps(turn).items():
            if reached[start][0] < NOWHERE[0]:
                way = (reached[start][0] + cost, reached[start][1], letters)
                if ways[to] is None or way < ways[to]:
                    ways[to] = way
        order = sorted(w[1:] for w in ways if w)
        reached = [(w[0], order.index(w[1:])) if w else NOWHERE for w in ways]
    return reached


def _backward(turns: str, leave: int) -> list[int]:
    """Cost of the cheapest edits from each state to the given one."""
    left = [0 if s == leave else NOWHERE[0] for s in STATES]
    for turn in reversed(turns):
        before = [NOWHERE[0]] * 4
        for (start, to), (cost, _) in steps(turn).items():
            before[start] = min(before[start], cost + left[to])
        left = before
    return left


def _between(turns: str, enter: int, leave: int) -> str:
    if len(turns) == 1:
        return steps(turns)[enter, leave][1]
    half = len(turns) // 2
    there, on = _forward(turns[:half], enter), _backward(turns[half:], leave)
    meet = min(STATES, key=lambda s: (there[s][0] + on[s], there[s][1]))
    return _between(turns[:half], enter, meet) + _between(turns[half:], meet, leave)


@lru_cache(1 << 12)
def cheapest_edits(turns: str) -> str:
    """The letters of the cheapest edits of a conversation; of equally cheap ones, the first in order."""
    return _between(turns + END, START, START)


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation after its edits."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        state = SYSTEM if letter == KEEP and role[:1] == "s" else NEXT[state]
        yield (role if letter == KEEP else ROLES[state]), text


class _Conversation:
    """What is known of a conversation after its turns have passed by once, without their texts."""

    def __init__(self, turns: Iterator[dict]):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        shapes, before, initial, numbers = [], None, None, []
        for turn in turns:
            same = (turn["turn"], turn["role"], turn["sum"])
            fault = turn["fault"] or ("duplicate" if same == before else "truncated" if turn["open"] else None)
            before = same
            if fault:
                self.counts[fault] += 1
            self.counts["illegal"] += initial is not None and initial + turn["role"][:1] not in LEGAL
            initial = turn["role"][:1]
            shape = initial if initial in ("s", "u", "a") else "x"
            shapes.append(shape if not fault else shape.upper() if fault == "truncated" else MUST_GO)
            if turn["turn"] is not None and (not numbers or turn["turn"] != numbers[1]):
                numbers = [numbers[0] if numbers else turn["turn"], turn["turn"], numbers[2] + 1 if numbers else 1]
        if numbers:
            self.counts["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
        self.audit = cheapest_edits("".join(shapes))
        rows = iter(shapes)
        costs = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
        stays = lambda edit: edit != INSERT and next(rows).isupper() and edit != DELETE
        self.cost = sum(costs[edit] + TRUNCATED_COST * stays(edit) for edit in self.audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired text.

    ``turns`` has the columns ``conv_id, turn, role, text``.  Turns go by ``turn``,
    nulls first; those with equal numbers by role and a hash of the text.  Null roles
    and texts are empty.  A turn is blank if its text has only white space, else a
    duplicate if an earlier turn has its role and text, else truncated if it does not
    end in a mark.  Blank and duplicate turns are deleted.

    The columns are ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit, repaired_sha256``: ``gaps`` are the numbers missing between the first and
    the last, ``illegal`` the neighbours whose roles cannot follow each other,
    ``audit`` has one letter for each edit (keep, rerole, delete, insert), and the sum is over
    lines ``role:text``.  A conversation streams through one task, in which one letter
    of each turn is held.
    """
    bare = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("sum", F.xxhash64("text")).withColumn("place", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    # The first turn with each role and text; a crowded one is counted before it is shuffled.
    first = written(rows.groupBy("conv_id", "role", "sum").agg(F.min("place").alias("first")), "first-turns")
    first = first.select(F.col("conv_id").alias("of"), F.col("role").alias("same_role"), F.col("sum").alias("same_sum"), "first")
    seen = rows.join(first, rows["conv_id"].eqNullSafe(first["of"]) & (F.col("role") == F.col("same_role")) & (F.col("sum") == F.col("same_sum")))
    fault = F.when(bare == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
    shown = seen.select("conv_id", "turn", "role", "sum", fault.alias("fault"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"), "text")
    # Every turn passes twice: first without its text, to find the edits, then with it.
    passes = F.explode(F.array(F.lit(0), F.lit(1))).alias("pass")
    twice = shown.select("*", passes).withColumn("text", F.when(F.col("pass") == 1, F.col("text")))
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "pass", F.col("turn").asc_nulls_first(), "role", "sum")

    numbers, texts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), ("audit", "repaired_sha256")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, done = next(batches, None), []
        if start is None:
            return
        schema = pa.schema([start.schema.field("conv_id"), *((n, pa.int64()) for n in numbers), *((t, pa.string()) for t in texts)])
        for conv_id, both in groupby(_rows(chain([start], batches)), itemgetter("conv_id")):
            halves = groupby(both, itemgetter("pass"))
            found = _Conversation(next(halves)[1])
            total, between = sha256(), b""
            for role, text in repaired(((t["role"], t["text"]) for t in next(halves)[1]), found.audit):
                total.update(between + f"{role}:{text}".encode())
                between = b"\n"
            done.append({"conv_id": conv_id, **found.counts, "cost": found.cost, "audit": found.audit, "repaired_sha256": total.hexdigest()})
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    kind = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *(T.StructField(n, T.LongType()) for n in numbers), *(T.StructField(t, T.StringType()) for t in texts)])
    return ordered.mapInArrow(mend, kind)
