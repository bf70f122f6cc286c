"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cardwatch.llm.conversation_repair import conversation_reports, repair_conversations

STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows):
    """The report of one conversation: per state the cheapest edits so far, the least of equal ones."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.sha256((r[2] or "").encode()).digest()))
    faults, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    best = {"": (0, "", ())}

    def insertions(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in set(STATES[state]) & set("ua"):
                    offer(best, STATES[state][role], (cost + 5, edits + "I", (*lines, NAMES[role] + ":")))

    def offer(best, state, found):
        if state not in best or found[:2] < best[state][:2]:
            best[state] = found

    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        insertions(best)
        after = {}
        for state, (cost, edits, lines) in best.items():
            offer(after, state, (cost + 2, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            if role[:1] in STATES[state]:
                offer(after, STATES[state][role[:1]], (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
            for new in set(STATES[state]) & set("ua"):
                offer(after, STATES[state][new], (cost + extra + 1, edits + "R", (*lines, f"{NAMES[new]}:{text}")))
        best = after
    insertions(best)
    cost, edits, lines = min(best[s] for s in ("", "a") if s in best)
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [(r[1] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(seed, conversations, longest):
    """Random turns made up for the test, with every fault, repeated numbers and missing values."""
    r = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "Why?  ", " \t", "", None, "a", "b.", "c."]
    for conv in [*range(conversations), None]:
        for k in range(r.randint(1, longest)):
            text = r.choice(texts) if r.random() < 0.4 else f"text {r.random()}{r.choice(['.', '.', ''])}"
            role = ("user", "assistant")[k % 2] if r.random() < 0.7 else r.choice(["system", "user", "assistant", "tool", None])
            yield conv, r.choice([k, k, k, k + 1, None]), role, text, 7


@pytest.mark.parametrize("chunk,conversations,longest", [(1 << 16, 150, 9), (10, 12, 60), (16, 1, 400), (1 << 16, 3, 2500)])
def test_repairs_are_the_cheapest(spark, chunk, conversations, longest):
    rows = list(made_up_turns(chunk, conversations, longest))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in conversation_reports(repair_conversations(table, chunk)).collect()}
    by_id = defaultdict(list)
    for conv, *turn in rows:
        by_id[None if conv is None else str(conv)].append(turn[:3])
    assert got == {conv: expected(turns) for conv, turns in by_id.items()}


def test_empty_table_and_repeated_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_reports(repair_conversations(spark.createDataFrame([], schema))).count() == 0
    same = spark.createDataFrame([(1, 0, "user", "Hello.")] * 50 + [(1, 1, "assistant", "Hi.")], schema)
    row = conversation_reports(repair_conversations(same)).first()
    assert (row.duplicate, row.cost, row.audit) == (49, 98, "K" + "D" * 49 + "K")
