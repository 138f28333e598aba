"""Text operators against plain Python, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from airlint.llm.exact_dedup import exact_duplicates
from airlint.llm.mixing import mix_sources, mixed_texts, place_of, targets
from airlint.llm.near_dedup import near_duplicates
from airlint.llm.queries import secret_spans
from airlint.llm.secrets import find_secrets
from airlint.llm.substring_dedup import remove_repeated_passages
from airlint.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, kept string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def corpus() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, periodic, empty, null and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéÄ ßx", k=rng.randint(2, 7))).replace(" ", "") or "q" for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = words(120), words(45)
    texts = [None, "", "  \n\t ", "one", "ONE", "one two", "a " * 300, "a " * 300, "é" * 200, " ".join(base), " ".join(base).upper()]
    for _ in range(30):
        near = list(base)
        for _ in range(rng.randint(1, 14)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append("\n".join(near))
    for _ in range(30):
        texts.append(" ".join(words(rng.randint(0, 60)) + passage[rng.randint(0, 9):] + words(rng.randint(0, 60))))
    texts.append("  ".join(words(20_000)))
    rng.shuffle(texts)
    return [(3 * i, t, rng.choice(["b", "a", None, "a", "ä"]), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("part_bytes", [2_000, 4 << 20])
def test_repeated_passages_go(docs, rows, part_bytes):
    seen, want = set(), {}
    for i, text, *_ in rows:
        found = WORD.findall(text or "")
        gone = [False] * len(found)
        for s in range(len(found) - 19):
            key = tuple(found[s : s + 20])
            if key in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(key)
        want[i] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, part_bytes=part_bytes).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 1000


@pytest.mark.parametrize("part_bytes", [2_000, 4 << 20])
def test_repeated_bytes_go(docs, rows, part_bytes):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for s in range(len(data) - 49):
            own.add(data[s : s + 50])
            if data[s : s + 50] in seen:
                gone[s : s + 50] = b"\1" * 50
        seen |= own
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, part_bytes=part_bytes).collect()}
    assert got == want


@pytest.mark.parametrize("width, block", [(2, 1024), (5, 1024), (5, 3)])
def test_near_duplicates_are_the_components_of_all_links(docs, rows, width, block, monkeypatch):
    monkeypatch.setattr("airlint.llm.near_dedup._BLOCK", block)
    sets, root = {}, {}
    for i, text, *_ in rows:
        found = WORD.findall(lower(text or ""))
        size = min(width, len(found))
        sets[i], root[i] = {tuple(found[s : s + size]) for s in range(len(found) - size + 1)} if found else set(), i

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=width).collect()}
    assert got == {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates_share_a_folded_text(docs, rows, keep, pick):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text or "")].append(i)
    want = {i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates(docs, keep=keep).collect()} == want


def test_mix_meets_its_targets_and_repeats_itself(docs, rows):
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    mixed = mix_sources(docs, block=16)
    got = {r.doc_id: r for r in mixed.collect()}
    assert {i: r["size"] for i, r in got.items()} == size
    assert all(0 <= r.taken <= 3 * r["size"] for r in got.values())
    for source in {r[2] for r in rows}:
        own = [got[r[0]] for r in rows if r[2] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.1)
        assert own[0].source_size == sum(r["size"] for r in own)
    assert {r.doc_id: r for r in mix_sources(docs.repartition(2), block=16).collect()} == got
    texts = defaultdict(int)
    for r in mixed_texts(mixed).collect():
        texts[r.doc_id] += len(WORD.findall(r.text))
    assert texts == {i: r.taken for i, r in got.items() if r.taken}


def test_mix_takes_its_share_of_many_small_sources(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "'a b c d' as text", "nullif(format_string('s%03d', id div 2), 's007') as source")
    taken = defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r.source, r.target] += r.taken
        assert r.source_size == 8 and r.taken <= 12
    assert len(taken) == 300 and {round(target) for _, target in taken} == {3, 6, 15}
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())


def test_mixing_texts_takes_one_python_step(spark):
    """Each Python step of a stage has workers of its own, and they keep their memory for as long as the session runs."""
    docs = spark.range(20).selectExpr("id doc_id", "concat(' a  b', id, ' c ') text", "concat('s', id % 2) source")
    plan = mixed_texts(mix_sources(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1 and "LogicalRDD" not in plan


def test_mixed_texts_are_unbroken_runs_in_shards(spark):
    # Made-up documents whose words tell where they stood.
    texts = {i: f" {i}.0" + "".join(f"  {i}.{w}" for w in range(1, 50 + 37 * i)) + "\n" for i in range(40)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = mix_sources(docs, block=16, shards=5)
    rows = mixed_texts(mixed, shards=5).withColumn("partition", spark_partition_id()).collect()
    assert any(0 < r.taken < r["size"] for r in rows)
    assert all(r.text in texts[r.doc_id] and r.partition == r.shard for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard, r.slot].append(r)
    for shard in range(5):
        own = [r.slot for r in rows if r.shard == shard]
        assert own == sorted(own) and set(own) == set(range(max(own) + 1))
    for parts in slots.values():
        ends = [0]
        for r in parts:
            assert r.offset == ends[-1]
            ends.append(r.offset + len(WORD.findall(r.text)))
        assert ends[-1] <= 16 and len({r.source for r in parts}) == 1


def test_targets_share_out_what_capped_sources_leave():
    assert targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 3) == pytest.approx({"a": 30, "b": 120, None: 60})
    assert targets({"a": 0}, (5,), 3) == {"a": 0}


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_block_order_is_a_permutation(n):
    import numpy as np

    assert sorted(place_of(np.arange(n), n, 3).tolist()) == list(range(n))


def test_secrets_of_every_kind(spark):
    # Credentials made up for this test.
    opaque = "Zk9" + "aB3dE5fG7h" * 3
    texts = [
        None, "", 'é PASSWORD = "abcdefghijkl" x', "password=short token=abcdefghijklmnop", "xAKIA" + "B7" * 8 + " AKIAB",
        "0123456789abcdef0 0123456789abcde", "token: " + "ab12" * 6, f"see {opaque} here", f"{opaque}", "secret: password=abcdefghijklm",
    ]
    docs = spark.createDataFrame([(i, t, "o" if i == 7 else f"o{i}", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, spans int")
    got = {
        r.doc_id: r.s for r in find_secrets(docs).selectExpr("doc_id", "transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)) s").collect()}
    assert got == {
        0: [], 1: [], 2: ["assign:2:26"], 3: ["assign:15:37"], 4: ["access:1:21"], 5: ["hex:0:17"],
        6: ["assign:0:31", "hex:7:31"], 7: [f"owned:4:{4 + len(opaque)}"], 8: [f"owned:0:{len(opaque)}"], 9: ["assign:0:30"],
    }


def test_the_secrets_of_a_table_tell_copied_examples_from_live_ones(spark, tmp_path):
    # Credentials made up for this test. Three sources publish the first; one holds the second.
    copied, live = "password=example12345", "é token: Qw7" + "x" * 12
    held = [(1, copied, "a"), (2, copied, "b"), (3, copied, "c"), (4, live, "a"), (5, None, None)]
    spark.createDataFrame(held, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    assert [tuple(s) for s in got[2].held] == [("assign", 0, 21, "copied", 3, 3)]
    assert [tuple(s) for s in got[4].held] == [("assign", 2, 24, "live", 1, 1)]
    assert {i: (r.n_assign, r.n_access, r.n_hex, r.n_live, r.spans) for i, r in got.items()} == {
        **dict.fromkeys((1, 2, 3), (1, 0, 0, 0, "assign:0:21")), 4: (1, 0, 0, 1, "assign:2:24"), 5: (0, 0, 0, 0, "")}
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in got.values())


def test_opaque_secrets_stay_whoever_holds_them(spark):
    # Credentials made up for this test.
    one, two, three = ("Zk9" + c + "aB3dE5fG7h" * 3 for c in "xyz")
    held = [(one, "a"), (two, "a"), (two, "b"), (three, "a"), (three, "b"), (three, None)]
    docs = spark.createDataFrame([(i, f"see {t}", o) for i, (t, o) in enumerate(held)], "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.use) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == {i: [("owned", "copied" if t == three else "live")] for i, (t, _) in enumerate(held)}


def test_secrets_count_documents_once(spark):
    # Credentials made up for this test.
    one, two = "token=abcdefghijklm", "token=nopqrstuvwxyz"
    texts = [(0, f"{one} {one} {one}", "a"), (1, one, "b"), (2, f"{two} {two}", "a"), (3, two, "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = {r.doc_id: {(s.owners, s.repositories, s.reused) for s in r.spans} for r in find_secrets(docs).collect()}
    assert got == {0: {(2, 2, False)}, 1: {(2, 2, False)}, 2: {(1, 2, True)}, 3: {(1, 2, True)}}


def test_empty_tables_give_empty_results(nothing):
    for operator in (remove_repeated_passages, remove_repeated_bytes, near_duplicates, exact_duplicates, mix_sources, find_secrets):
        assert operator(nothing).count() == 0, operator.__name__
