"""Periodic runs against a plain search over every period, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from airlint.llm.periodic_runs import collapse_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that repeats with its smallest period, at least 4 times and over 6 words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    rng = random.Random(3)
    out = [None, "", " \n\t ", "one", "a " * 5, "a " * 6, "a b " * 4, "x a b\n" * 3 + "x a", "é é " * 9, "a " * 3000, "ab ab AB AB " * 5]
    for _ in range(300):
        words = rng.choices("abc" if rng.random() < 0.5 else "ab", k=rng.randint(0, 12))
        for _ in range(rng.randint(0, 4)):
            words = words * rng.randint(1, 5) + rng.choices("abc", k=rng.randint(0, 6))
        out.append(" ".join(words[:600]))
    return out


def test_every_run_is_found_once(spark):
    rows = [(None if i == 5 else i // 2, t, "x", "y") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words string").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split() if " " not in (text or "") else text.split(" ")[:-1]
        runs = runs_of(words)
        want.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert got == sorted(want, key=repr)


def test_no_documents_and_too_few_repeats(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(nothing).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(nothing, least_repeats=3)
