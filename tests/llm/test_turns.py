"""Repaired conversations, compared with a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from logsieve.llm import turns


def cheapest_by_force(shapes):
    """The first of the cheapest edits in order, by trying them all in the order of cost and letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(shapes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if len(roles) <= len(shapes) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(shapes):
            shape = shapes[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if shape != ".":
                more = 3 * shape.isupper()
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + shape.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + role))


def test_edits_equal_a_search():
    rng = random.Random(2)
    for _ in range(1500):
        shapes = "".join(rng.choice("suauaSUAxX.") for _ in range(rng.randint(0, 7)))
        assert turns.cheapest_edits(shapes) == cheapest_by_force(shapes)[1], shapes


def naive(rows):
    """Faults, edits and sum of one conversation whose turns are in order."""
    numbers = {t for t, _, _ in rows if t is not None}
    out = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    shapes, seen = "", set()
    for _, role, text in rows:
        bare = text.rstrip(turns.SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        shape = role[:1] if role[:1] in list("sua") else "x"
        shapes += shape if not fault else shape.upper() if fault == "truncated" else "."
        if fault:
            out[fault] += 1
    out["illegal"] = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    out["cost"], out["audit"] = cheapest_by_force(shapes)
    lines, left, last = [], iter(rows), ""
    for edit in out["audit"]:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    return out | {"repaired_sha256": sha256("\n".join(lines).encode()).hexdigest()}


def test_conversations_equal_the_naive_repair(spark):
    rng = random.Random(9)
    talks = {}
    for conv in [None, *range(60)]:
        roles = rng.choices(["user", "assistant", "system", "tool", ""], [5, 5, 2, 1, 1], k=rng.randint(1, 7))
        rows = [(i + 2 * (i > 3), r, rng.choice(["Hello.", "Why?", "and so", " \n", "", "Élan!", "Hello."])) for i, r in enumerate(roles)]
        if conv and conv % 3 == 0:
            rows = [(None, *rows[0][1:]), *rows[1:], rows[-1]]
        talks[conv] = rows
    table = [(c, *r, "x") for c, rows in talks.items() for r in rows]
    rng.shuffle(table)
    got = turns.repair(spark.createDataFrame(table, "conv_id long, turn int, role string, text string, sum string"))
    found = {r["conv_id"]: r.asDict() for r in got.collect()}
    assert found == {c: {"conv_id": c, **naive(rows)} for c, rows in talks.items()}


def test_nulls_are_empty_and_a_long_conversation_is_one_row(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 20001)] + [(2, None, None, None)]
    got = {r["conv_id"]: r for r in turns.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1]["audit"] == "K" * 20000 and got[1]["cost"] == 0
    assert (got[2]["blank"], got[2]["audit"], got[2]["repaired_sha256"]) == (1, "D", sha256().hexdigest())


def test_no_conversations(spark):
    assert turns.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
