"""Conversation repairs against a search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from airlint.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
LEGAL = {"s", "u", "su", "ua", "au"}


def faults(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in rows:
        own = text.strip(" \t\n\v\f\r")
        out.append("blank" if not own else "duplicate" if (role, text) in seen else "" if own[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple], found: list[str]) -> tuple[int, str, list[tuple]]:
    """Cost, edits and turns of the repair that is cheapest and then first as text."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, turns = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, list(turns)
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(heap, (cost + 2, edits + "I", i, new, (*turns, (name, "", "I"))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, turns))
            if found[i] in ("", "truncated"):
                cost += found[i] == "truncated"
                heapq.heappush(heap, (cost + 2, edits + "R", i + 1, new, (*turns, (name, text, "R"))))
                if role and last + role[0] in LEGAL:
                    heapq.heappush(heap, (cost, edits + "K", i + 1, role[:1], (*turns, (role, text, "K"))))


def conversations() -> list[tuple]:
    rng = random.Random(4)
    out = []
    for conversation in [None, *range(150)]:
        turn = rng.choice([0, 5])
        # The last ones go over several blocks, one of them with the same turn number throughout.
        for i in range(1400 if conversation in (148, 149) else rng.randint(1, 9)):
            turn += conversation != 149 and rng.choice([0, 1, 1, 1, 1, 3])
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.4 else ["user", "assistant"][i % 2]
            role = rng.choice(["system", "tool", None, role]) if rng.random() < 0.2 else role
            text = rng.choice(["Why?", "So. \n", "and", "Yes!", " \t", "", None, "é"]) if rng.random() < 0.4 else f"No {rng.random()}."
            out.append((conversation, None if rng.random() < 0.03 else turn, role, text, "x"))
    return out


@pytest.fixture(scope="module")
def rows():
    return conversations()


def test_repairs_are_the_cheapest(spark, rows):
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    summary = {r.conv_id: tuple(r)[1:] for r in found.conversations.collect()}
    turns = defaultdict(list)
    for r in found.turns.orderBy("place", "part").collect():
        turns[r.conv_id].append((r.role, r.text, r.edit))
    given = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        given[conversation].append((turn, role or "", text or ""))
    assert summary.keys() == given.keys()
    for conversation, own in given.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        bad = faults(own)
        numbers = {r[0] for r in own if r[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, edits, repaired = cheapest(own, bad)
        assert summary[conversation] == (gaps, *map(bad.count, ("blank", "duplicate", "truncated")), illegal, cost, edits)
        assert turns[conversation] == repaired


def test_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.turns.collect() == [] and found.conversations.collect() == []
