"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from lakecensus.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
BLANKS = " \t\n\v\f\r"


def order(row):
    turn, role, text = row
    return turn is not None, turn or 0, role, text


def searched(rows):
    """Faults, cost, audit and repaired lines of one conversation, by the cheapest path over (rows done, last role)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=order)
    faults, seen = [], set()
    for _, role, text in rows:
        core = text.strip(BLANKS)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        ways = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = rows[i]
                extra = faults[i] == "truncated"
                ways += [(extra, "K", i + 1, role, text)] + [(2 + extra, "R", i + 1, new, text) for new in ("user", "assistant")]
        for price, edit, at, role, text in ways:
            if (last, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + price, audit + edit, at, NEXT[last, role[:1]], lines + (f"{role}:{text}",)))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines)


def made_up(seed):
    rng = random.Random(seed)
    texts = ["Good.", "Why?", "cut off", " ", "", None, "So. \n", "x" * 70 + "1.", "x" * 70 + "2."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    return [
        (conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv in [None, *range(150)] for _ in range(rng.randrange(1, 12))
    ]


def check(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("text", "role", "turn", "conv_id", "'extra' as audit").repartition(3)
    plans = repair.stored_plans(df)
    repaired = repair.repaired_rows(df, plans)
    lines = defaultdict(list)
    for r in repaired.orderBy("place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    digests = dict(map(tuple, repair.conversation_digests(repaired).collect()))
    found = {r["conv_id"]: (*r[1:], "\n".join(lines.get(r["conv_id"], []))) for r in plans.collect()}
    conversations = defaultdict(list)
    for conv, *row in rows:
        conversations[conv].append(row)
    assert found == {conv: searched(own) for conv, own in conversations.items()}
    assert digests == {conv: hashlib.sha256("\n".join(own).encode()).hexdigest() for conv, own in lines.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_repairs(spark, seed):
    check(spark, made_up(seed))


def test_long_conversation(spark):
    rng = random.Random(3)
    check(spark, [(1, i, rng.choice(["user", "assistant", "system"]), f"{i}{rng.choice('.x')}") for i in range(600)])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = repair.stored_plans(empty)
    assert plans.collect() == [] and repair.conversation_digests(repair.repaired_rows(empty, plans)).collect() == []
