"""Mixing sources to target weights, in blocks of equally many words.

The documents of a source, put one after the other, are cut into blocks. Sources that need only a few
blocks have smaller ones, so that whole blocks come near their targets too. Output slots are
shared out by drawing, shard after shard, how many come from each source. The j-th slot of
a source takes the block at place j of a pseudorandom order of its blocks, which starts
anew, in the same order, once every block was used. The slots that a shard has from all
sources are put in a pseudorandom order of their own. All of these mappings are plain
arithmetic, so a document finds the slots of its blocks without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from airlint.llm.hashing import mix
from airlint.llm.text import word_count

_ROUNDS = 24
#: Blocks that the target of a source has at least, if it has as many words.
_FINE = 100
_FIGURES = (StructField("_number", IntegerType()), StructField("_size", LongType()), StructField("_target", DoubleType()))
#: A word with the white space before it; the last one also has what follows it.
_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?+"
_PIECES = "array<struct<shard: int, slot: long, offset: long, first_word: long, n_words: long>>"


@dataclass
class Source:
    """What the mix takes from one source."""

    size: int
    target: float
    #: Words in a block, and how many blocks there are.
    block: int
    blocks: int
    slots: int
    seed: int
    #: The last slot, exclusive, of each shard.
    shard_ends: np.ndarray
    #: What to add to a slot's number to get its place among all slots of its shard.
    shift: np.ndarray


def place_of(block: np.ndarray, n: int | np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """The place of each of ``n`` blocks in the pseudorandom order named by ``seed``.

    Every round pairs the places up at random and swaps half of the pairs, which keeps
    them distinct for any n. Blocks of several orders have an n and a seed each.
    """
    place, key = block.astype(np.int64), np.atleast_1d(seed).astype(np.uint64) * np.uint64(_ROUNDS)
    for r in range(_ROUNDS):
        pivot = (mix(key + np.uint64(r)) % np.atleast_1d(n).astype(np.uint64)).astype(np.int64)
        partner = (pivot - place) % n
        coin = mix(np.maximum(place, partner).astype(np.uint64) + mix(key + np.uint64(r + 2**32)))
        place = np.where(coin & np.uint64(1), partner, place)
    return place


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Words to take of each source.

    Sources in code-point order, null last, get ``weights`` in turn as their shares of all
    words. None gets over ``most`` times its size; the excess is shared out by weight.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, share, out = float(sum(sizes.values())), float(sum(weight.values())), {}
    for s in sorted(names, key=lambda s: most * sizes[s] / weight[s]):
        out[s] = min(most * sizes[s], left * weight[s] / share)
        left, share = left - out[s], share - weight[s]
    return out


def plan_mix(sizes: dict[str | None, int], weights: tuple[float, ...], most: float, block: int,
             shards: int, seed: int) -> tuple[dict[str | None, Source], np.ndarray]:
    """Targets, blocks and slots of every source, and the length of each shard in slots.

    One row per source passes the driver.
    """
    goal = targets(sizes, weights, most)
    width = {s: min(block, max(1, int(goal[s] / _FINE))) for s in sizes}
    blocks = {s: -(-n // width[s]) for s, n in sizes.items()}
    slots = {s: min(round(goal[s] * blocks[s] / n), int(most * blocks[s])) if n else 0 for s, n in sizes.items()}
    names, rng = list(goal), np.random.default_rng(seed)
    left = np.array([slots[s] for s in names], np.int64)
    drawn = np.zeros((shards, len(names)), np.int64)
    for shard in range(shards):
        n = left.sum() // (shards - shard)
        if shard == shards - 1:
            drawn[shard] = left
        elif n:
            drawn[shard] = np.minimum(rng.multinomial(n, left / left.sum()), left)
        left = left - drawn[shard]
    ends = np.cumsum(drawn, axis=0)
    shift = np.cumsum(drawn, axis=1) - ends
    return {s: Source(sizes[s], goal[s], width[s], blocks[s], slots[s], seed * 1_000_003 + i, ends[:, i], shift[:, i])
            for i, s in enumerate(names)}, drawn.sum(axis=1)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block: int = 128, shards: int = 64,
                seed: int = 1) -> DataFrame:
    """The documents with size, source_size, target, taken and the ``pieces`` that the mix takes.

    A piece is a run of a document's words in one output slot, ``offset`` words behind the
    slot's start. Slots are numbered from 0 in each shard. No word is taken over ``most`` times. ``size`` is the number
    of words, 0 for null texts, which have no pieces, as have documents that the mix leaves
    out. Null is a source of its own. Equal input and ``seed`` give equal pieces; rows that
    repeat an id are separate documents. Columns of the input with the names of the new
    ones are replaced.
    """
    sized = docs.withColumn("size", word_count(F.col(text_column)))
    sums = sized.groupBy(F.col(source_column).alias("s")).agg(F.sum("size").alias("n")).collect()
    plan, lengths = plan_mix({r.s: r.n for r in sums}, weights, most, block, shards, seed)

    # Places in a source are summed up over even groups of its documents, then over the groups.
    groups = 1 + sum(r.n for r in sums) // 1_000_000
    grouped = sized.withColumns({"_group": F.pmod(F.xxhash64(id_column), F.lit(groups)), "_tie": F.xxhash64(text_column)})
    in_source = Window.partitionBy(source_column).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy(source_column, "_group").agg(F.sum("size").alias("_n")).select(
        F.col(source_column).alias("_source"), F.col("_group").alias("_of"), F.coalesce(F.sum("_n").over(in_source), F.lit(0)).alias("_before"))
    in_group = Window.partitionBy(source_column, "_group").orderBy(id_column, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("_at", F.coalesce(F.sum("size").over(in_group), F.lit(0))).join(
        F.broadcast(before) if groups * len(plan) < 10_000 else before,
        F.col(source_column).eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of")))

    spark, given = docs.sparkSession, docs.schema[source_column]
    # From an Arrow table, Spark knows that they are few, and needs no Python on the executors to read them.
    figures = spark.createDataFrame(
        pa.table([list(plan), range(len(plan)), [s.size for s in plan.values()], [float(s.target) for s in plan.values()]], ["_name", *(f.name for f in _FIGURES)]),
        StructType([StructField("_name", given.dataType), *_FIGURES]))
    sources = spark.sparkContext.broadcast(list(plan.values()))

    @F.pandas_udf(_PIECES)
    def pieces(source: pd.Series, at: pd.Series, size: pd.Series) -> pd.Series:
        out, of_row = [[] for _ in range(len(source))], source.to_numpy()
        filled = np.flatnonzero(size > 0)
        filled = filled[np.argsort(of_row[filled], kind="stable")]
        for rows in np.split(filled, np.flatnonzero(np.diff(of_row[filled])) + 1) if len(filled) else []:
            s = sources.value[of_row[rows[0]]]
            block, start, n = s.block, at.to_numpy()[rows], size.to_numpy()[rows]
            first, last = start // block, (start + n - 1) // block
            many = last - first + 1
            row = np.repeat(np.arange(len(rows)), many)
            of = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[row]
            begin = np.maximum(of * block - start[row], 0)
            end = np.minimum((of + 1) * block - start[row], n[row])
            place = place_of(of, s.blocks, s.seed)
            for turn in range(-(-s.slots // s.blocks)):
                number = place + turn * s.blocks
                i = np.flatnonzero(number < s.slots)
                shard = np.searchsorted(s.shard_ends, number[i], side="right")
                slot = place_of(number[i] + s.shift[shard], lengths[shard], (seed << 32) + shard)
                offset = start[row[i]] + begin[i] - of[i] * block
                for to, *piece in zip(*(a.tolist() for a in (rows[row[i]], shard, slot, offset, begin[i], end[i] - begin[i]))):
                    out[to].append(tuple(piece))
        return pd.Series(out)

    new = ("source_size", "target")
    known = placed.drop(*new).join(figures, F.col(source_column).eqNullSafe(F.col("_name")))
    return known.withColumn("pieces", pieces("_number", F.col("_at") + F.col("_before"), "size")).withColumn(
        "taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]),
    ).withColumnsRenamed({"_size": "source_size", "_target": "target"}).drop("_group", "_of", "_source", "_before", "_at", "_tie", "_name", "_number")


def mixed_texts(mixed: DataFrame, text_column: str = "text", shards: int = 64) -> DataFrame:
    """The output shards: one row per piece of ``mix_sources``, with the text cut to its words.

    ``shard``, ``slot`` and ``offset`` take the place of ``pieces``. With as many ``shards``
    as in the mix, each is one partition, in order of slots. A text is one unbroken run of a
    document's words: what is left out between two runs never brings them together, and
    documents that share a slot stay apart. White space before a word goes with it, and what
    follows the last word stays there.
    """
    place = ("shard", "slot", "offset")
    others = [c for c in mixed.columns if c not in ("pieces", text_column, *place)]
    # The words are bound to a variable, or the text would be split anew for each of its pieces.
    texts = F.transform(F.array(F.regexp_extract_all(text_column, F.lit(_WORD), F.lit(0))), lambda found: F.transform("pieces", lambda p: F.array_join(
        F.slice(found, p["first_word"].cast("int") + 1, p["n_words"].cast("int")), "")))[0]
    pieces = mixed.select(*others, "pieces", texts.alias("_texts")).select(
        *others, F.explode(F.arrays_zip(F.col("pieces").alias("at"), F.col("_texts").alias("text"))).alias("_piece"))
    return pieces.select(*others, F.col("_piece.text").alias(text_column), *[F.col("_piece.at")[c].alias(c) for c in place]).repartitionById(
        shards, "shard").sortWithinPartitions(*place)
