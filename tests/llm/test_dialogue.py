"""Conversation repair against a search over all edits.

The conversations are made up, and broken on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from tessera.llm import dialogue

BLANK = " \t\n\v\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple]) -> tuple:
    """The first of all edit sequences by cost and audit, spelled out in full."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            lines = "\n".join(out)
            return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] != "")
                ways += [(more, "K", at + 1, role, text), *((more + 1, "R", at + 1, other, text) for other in ("user", "assistant"))]
        for more, edit, then, role, text in ways:
            if (state, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, audit + edit, then, NEXT[state, role[:1]], (*out, f"{role}:{text}")))


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv_id in [None, *range(150)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["", " \n", None, "Yes.", "No!\t", "cut off", f"Is it {turn}?", f"Word {turn} ", "ä." * 40])
            rows.append((conv_id, rng.choice([turn, turn, turn, None, turn + 3]), role, text))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_edits(spark, seed):
    rows = made_up(seed)
    turns = spark.createDataFrame([(*r, {"k": 1}) for r in rows], "conv_id long, turn long, role string, text string, `a.b` map<string,int>")
    found = {r["conv_id"]: tuple(r[c] for c in ("blank", "duplicate", "truncated", "cost", "audit", "repaired_sha256"))
             for r in dialogue.repair_report(turns.repartition(5)).collect()}
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for turns in groups.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), hashlib.md5(t[2].encode()).digest()))
    assert found == {conv_id: cheapest(turns) for conv_id, turns in groups.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 2, "assistant", "Yes."), (1, 3, "assistant", "No."), (1, 4, "assistant", "No."), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = dialogue.repair_plans(turns)
    report = {r["conv_id"]: r.asDict() for r in plans.collect()}
    assert report[1] == {"conv_id": 1, "gaps": 1, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 3, "cost": 3, "audit": "KRKD"}
    assert [tuple(r) for r in dialogue.repaired(turns, plans).collect()] == [
        (1, 1, "K", "system", "Be brief."), (1, 2, "R", "user", "Yes."), (1, 3, "K", "assistant", "No.")]
    assert report[2]["audit"] == "D"
    assert dialogue.repair_report(turns.limit(0)).collect() == []


def test_long_conversations_are_read_in_linear_time():
    parser = dialogue.Parser()
    for k in range(60_000):
        parser.read("ua"[k % 2] if k % 7 else "u", "truncated" if k % 11 == 0 else "")
    cost, audit = parser.result()
    assert len(audit.replace("I", "")) == 60_000 and cost > 0
