"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from ledgerkit.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edits string"


def follows(so_far: str, role: str) -> bool:
    return role in {"": "su", "s": "u", "u": "a", "a": "u"}[so_far[-1:]]


def searched_repair(turns):
    """(cost, edits, repaired turns) by trying edits from the cheapest on; turns are (role, text, fault)."""
    heap = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, edits, at, roles, made = heapq.heappop(heap)
        if at == len(turns) and roles[-1:] in ("", "a"):
            return cost, edits, made
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        names = [n for n in ("user", "assistant") if follows(roles, n[0])]
        for name in names:
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + name[0], (*made, f"{name}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, made))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and follows(roles, role[0]):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role[0], (*made, f"{role}:{text}")))
                for name in names:
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, roles + name[0], (*made, f"{name}:{text}")))


def expected(conv_id, rows):
    said, turns = set(), []
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in said else "truncated" if bare[-1] not in ".!?" else None
        said.add((role, text))
        turns.append((role, text, fault))
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, edits, made = searched_repair(turns)
    faults = [t[2] for t in turns]
    digest = hashlib.sha256("\n".join(made).encode()).hexdigest()
    return (conv_id, gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits, digest)


def repaired(spark, rows, named=None):
    turns = spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA).repartition(4)
    result = conversations.repair_conversations(turns, named)
    return {
        r.conv_id: (r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
        for r in result.collect()
    }


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(7)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "So it seems.", "Why?", "cut off", "", " \t", None, "Ünder.\n"]
    rows, want = [], {}
    for conv_id in range(250):
        numbers = sorted(draw.sample(range(30), draw.randint(1, 9)))
        turns = [(None if i == 0 and conv_id % 9 == 0 else n, draw.choice(roles), draw.choice(texts)) for i, n in enumerate(numbers)]
        rows += [(conv_id, *t) for t in turns]
        want[conv_id] = expected(conv_id, turns)
    assert repaired(spark, rows) == want


def test_long_conversation_and_turns_without_one(spark):
    long = [(n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 3000)]
    loose = [(1, "user", "Who am I?"), (2, "assistant", "Nobody.")]
    got = repaired(spark, [(1, *t) for t in long] + [(None, *t) for t in loose])
    assert got == {1: expected(1, long), None: expected(None, loose)}
    assert got[1][6:8] == (2, "K" * 2998 + "D")


def test_named_conversations_without_turns(spark):
    named = spark.createDataFrame([(5,), (5,), (6,), (None,)], "conv_id long")
    got = repaired(spark, [(5, 0, "user", "Hello there.")], named)
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {5: expected(5, [(0, "user", "Hello there.")]), 6: (6, *nothing), None: (None, *nothing)}
    assert repaired(spark, []) == {}
