"""Near-duplicate documents by SetSketch registers over word shingles.

Every shingle sends out a stream of random points in time, each aimed at a register, and a
register keeps the earliest. Times are stored on an exponential scale and truncated, so
the sketch of a union is the register-wise maximum, and two sketches agree in about as many
registers as their sets are similar. Documents that agree in a whole band of registers are
candidates; a likelihood estimate over all registers drops the hopeless ones, and full
shingle sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.llm.hashing import join, mix, pack, slices, text_bytes, unpack, windows, words
from airlint.operators.graph import connected_components
from airlint.session import new_run_dir

BANDS, ROWS = 42, 6
_REGISTERS = BANDS * ROWS
#: Base of the exponential scale, rate of the points, and the largest register value.
_BASE, _RATE, _TOP = 1.001, 20.0, 2**16 - 1
_SET_BITS = 48
#: How often documents are compared with one of each bucket before the rest is compared in blocks.
_PASSES = 3
_BLOCK = 1024
#: Bytes of packed shingle sets on each side of a block in which pairs are confirmed.
_SET_BYTES = 16 << 20
#: How far the estimate may fall short of a link: five times its deviation.
_DOUBT = 0.13


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, end to end and sorted, and where each text's begin.

    A text with fewer words than ``width`` has all of them as its only shingle.
    """
    found = words(*text_bytes(texts), lower=True)
    text_of, n = found.text_of(), np.diff(found.first)
    ids, many = [], []
    for size in range(1, width + 1):
        at = np.arange(len(found.ids))
        left = found.first[text_of + 1] - at
        at = at[(left >= width) if size == width else (n[text_of] == size) & (left == size)]
        if len(at):
            ids.append(join(windows(found.ids, size)[at], np.full(len(at), size, np.uint64)))
            many.append(text_of[at])
    ids = np.concatenate(ids) if ids else np.zeros(0, np.uint64)
    text = np.concatenate(many) if many else np.zeros(0, np.int64)
    ids = ids >> np.uint64(64 - _SET_BITS)
    order = np.lexsort((ids, text))
    ids, text = ids[order], text[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (text[1:] != text[:-1])
    return ids[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def sketch(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of sets laid end to end, one row each; empty sets get zeros."""
    sets = len(first) - 1
    earliest = np.full(sets * _REGISTERS, np.inf)
    of, seed, time, turn = np.repeat(np.arange(sets), np.diff(first)), mix(ids + np.uint64(1)), np.zeros(len(ids)), 0
    while len(of):
        turn += 1
        draw = mix(seed + np.uint64(turn * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (_RATE * _REGISTERS)
        aim = (mix(draw) >> np.uint64(32)) * np.uint64(_REGISTERS) >> np.uint64(32)
        np.minimum.at(earliest, of * _REGISTERS + aim.astype(np.int64), time)
        open_sets = of[np.append(True, of[1:] != of[:-1])]
        latest = np.zeros(sets)
        latest[open_sets] = earliest.reshape(sets, -1)[open_sets].max(axis=1)
        go = time < latest[of]
        of, seed, time = of[go], seed[go], time[go]
    with np.errstate(divide="ignore"):
        scale = np.floor(1 - np.log(earliest) / np.log(_BASE))
    return np.clip(scale, 0, _TOP).astype(np.uint16).reshape(sets, _REGISTERS)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarities that make the order of each pair's registers most likely."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - above - below
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (_BASE - 1) / _BASE) / np.log(_BASE)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in ((above, up), (below, down), (same, 1 - up - down)))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        third = (high - low) / 3
        rising = log_likelihood(low + third) < log_likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    A document's set holds its distinct runs of ``width`` words, with A-Z lower-cased; fewer
    words make up one run. Documents are linked if their sets have ``percent`` or more of
    their union in common. ``component_id`` is the smallest id that links lead to, and
    that document is the one kept. Null and empty texts have no set and no links. Ids
    must be set; rows that repeat an id count as one document with several versions.
    Other columns are ignored.

    Equal sets are merged first. Each band's bucket then compares its documents with one of
    them at a time, and only documents that are still in different groups go on, so a
    bucket of n copies costs n comparisons. What such passes leave apart is compared in
    blocks, which return links alone.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, first = shingle_sets(batch["text"], width)
                registers = sketch(ids, first)
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(mix(ids + np.uint64(k))))[first]).view(np.int64) for k in (5, 6)]
                yield pa.RecordBatch.from_arrays([
                    batch["id"], pa.array(np.diff(first)), pa.array(sums[0]), pa.array(sums[1]),
                    pa.array([r.tobytes() for r in registers], pa.binary())], ["id", "n", "set1", "set2", "registers"])

    sketches = stage(texts.mapInArrow(sketched, "id long, n long, set1 long, set2 long, registers binary"), "sketches")
    full = sketches.where("n > 0")
    classes = full.groupBy("n", "set1", "set2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    equal = stage(full.select("id", "n", "set1", "set2").join(classes.where("copies > 1"), ["n", "set1", "set2"]).select("id", "first"), "equal")
    apart = full.join(equal.where("id != first").select("id"), "id", "left_anti")

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for r in range(ROWS):
                    key = join(key, rows[:, :, r])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch["id"].to_numpy(), BANDS)), pa.array(np.repeat(batch["n"].to_numpy(), BANDS)),
                    pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(batch))), pa.array(key.reshape(-1).view(np.int64))],
                    ["id", "n", "number", "band"])

    bands = apart.select("id", "n", "registers").mapInArrow(banded, "id long, n long, number int, band long")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stage(bands.join(shared, "band"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, first = shingle_sets(batch["text"], width)
                parts = np.split(ids, first[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(np.diff(first)), pa.array([pack(np.diff(p, prepend=np.uint64(0))) for p in parts], pa.binary())],
                    ["id", "n", "set"])

    candidates = members.select("id").distinct()
    known = stage(texts.mapInArrow(sets, "id long, n long, set binary").join(candidates, "id", "left_semi"), "sets")
    sides = -(-(known.agg(F.sum(F.octet_length("set"))).first()[0] or 1) // _SET_BYTES)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, _REGISTERS) for c in ("registers_a", "registers_b"))
                close = likely_similarity(a, b, batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) > percent / 100 - _DOUBT
                yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(close))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that are similar enough, from rows in which each block's sets come before its pairs."""
        block, held = None, {}
        for batch in batches:
            linked = []
            for of, a, b, n, packed in zip(*(batch[c].to_pylist() for c in ("block", "a", "b", "n", "set"))):
                if of != block:
                    block, held = of, {}
                if b is None:
                    held.setdefault(a, []).append(np.cumsum(unpack(packed, n)))
                linked.append(b is not None and any(_similar(x, y, percent) for x in held[a] for y in held[b]))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def side(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b, n_a, n_b) that are similar enough."""
        near = pairs.where("100 * least(n_a, n_b) >= %d * greatest(n_a, n_b)" % percent).distinct()
        near = near.join(side(sketches, "a", "registers"), "a").join(side(sketches, "b", "registers"), "b")
        return confirm(near.mapInArrow(likely, "a long, b long, n_a long, n_b long"), name)

    def confirm(near: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar enough. A set is sent once to each block of pairs, not to each pair."""
        row, column = (F.pmod(F.xxhash64(c), F.lit(sides)) for c in "ab")
        pairs = stage(near.select((row * sides + column).alias("block"), "a", "b"), name)
        needed = pairs.select("block", F.explode(F.array("a", "b")).alias("id")).distinct().join(known.where("n > 0"), "id")
        rows = needed.withColumnRenamed("id", "a").unionByName(pairs, allowMissingColumns=True)
        return rows.repartition("block").sortWithinPartitions("block", F.col("b").isNotNull()).mapInArrow(confirmed, "a long, b long")

    edges = equal.select(F.col("id").alias("src"), F.col("first").alias("dst"))
    groups = candidates.select("id", F.col("id").alias("group"))
    for turn in range(_PASSES):
        open_bands = _unsettled(members.where("size > 2"), groups) if turn else members.withColumn("group", F.col("id"))
        pick = F.struct((F.xxhash64("id", "band", F.lit(turn)) if turn else F.col("id")).alias("order"), "id", "n", "group")
        pivots = open_bands.groupBy("band").agg(F.min(pick).alias("p")).select(
            "band", F.col("p.id").alias("b"), F.col("p.n").alias("n_b"), F.col("p.group").alias("group_b"))
        pairs = open_bands.join(pivots, "band").where("group != group_b").select(F.col("id").alias("a"), "b", F.col("n").alias("n_a"), "n_b")
        edges = stage(edges.unionByName(links(pairs, f"likely{turn}").toDF("src", "dst")), f"edges{turn}")
        groups = stage(connected_components(candidates.withColumnRenamed("id", "node"), edges).toDF("id", "group"), f"groups{turn}")

    def compared(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """Similar pairs of different groups in a block of a band, where it is the first that they share."""
        out = [np.zeros((2, 0), np.int64)]
        if len(left) and len(right):
            ids, n, group = ([t[c].to_numpy() for t in (left, right)] for c in ("id", "n", "group"))
            registers = [np.frombuffer(b"".join(t["registers"].to_pylist()), np.uint16).reshape(-1, _REGISTERS) for t in (left, right)]
            packed = [t["set"].to_pylist() for t in (left, right)]
            held = cache(lambda side, at: np.cumsum(unpack(packed[side][at], int(n[side][at]))))
            band, apart = left["number"][0].as_py(), right["apart"].to_numpy()
            for start in range(0, len(left), 8):
                of = slice(start, start + 8)
                small, large = np.minimum(n[0][of, None], n[1]), np.maximum(n[0][of, None], n[1])
                i, j = np.nonzero(((ids[0][of, None] < ids[1]) | ~apart) & (group[0][of, None] != group[1]) & (100 * small >= percent * large))
                a, b = registers[0][i + start], registers[1][j]
                first = (a == b).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
                i, j, a, b = i[first] + start, j[first], a[first], b[first]
                close = likely_similarity(a, b, n[0][i], n[1][j]) > percent / 100 - _DOUBT
                i, j = i[close], j[close]
                linked = np.array([_similar(held(0, x), held(1, y), percent) for x, y in zip(i.tolist(), j.tolist())], bool)
                out.append(np.stack([ids[0][i], ids[1][j]])[:, linked])
        return pa.table(dict(zip(("src", "dst"), np.concatenate(out, axis=1))))

    def block_count(which: str) -> Column:
        """Into how many blocks a band's members go, by their number and the bytes of their sets."""
        rows, shingles = F.count_if(F.expr(which)), F.sum(F.when(F.expr(which), F.col("n")))
        return F.ceil(F.greatest(rows / _BLOCK, shingles * (_SET_BITS // 8) / _SET_BYTES))

    left = _unsettled(members.where("size > 2"), groups)
    left = left.join(left.groupBy("band").agg(F.mode("group", True).alias("main")), "band").withColumn("apart", F.col("group") != F.col("main"))
    stage(stage(left, "left").groupBy("band").agg(block_count("apart").alias("rows"), block_count("true").alias("columns")), "blocks")

    def blocks(own: str, other: str, which: str) -> DataFrame:
        """Members spread over their side's blocks, each sent to all blocks of the other side."""
        tables = {name: spark.read.parquet(f"{folder}/{name}") for name in ("left", "blocks", "sketches", "sets")}
        rows = tables["left"].where(which).join(tables["blocks"], "band").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        rows = rows.join(tables["sketches"].select("id", "n", "registers"), ["id", "n"])
        return rows.join(tables["sets"], ["id", "n"]).groupBy("band", "row", "column")

    # One side of a pair is always outside its band's largest group.
    rest = blocks("row", "column", "apart").cogroup(blocks("column", "row", "true")).applyInArrow(compared, "src long, dst long")
    found = connected_components(texts.select(F.col("id").alias("node")).distinct(), edges.unionByName(rest))
    return sketches.select("id", "n").join(found, F.col("id") == F.col("node")).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` of their union in common."""
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of bands whose documents are in more than one group."""
    grouped = members.join(groups, "id")
    several = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return grouped.join(several.select("band"), "band", "left_semi")
