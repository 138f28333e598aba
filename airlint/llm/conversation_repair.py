"""Cheapest repairs that make the roles of conversations alternate.

A conversation is read as one letter per row, for its role and fault. All letter sequences are put
into an automaton that is built from their ends, so that equal endings, in whichever conversation,
are one node. What a repair costs from a node on, and the edits that it takes, depends
only on the node and on the role before it, and is worked out once.

Long conversations are cut into blocks. A block is solved for each role before it and each
role that it may end with; then the blocks of a conversation are joined up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.session import new_run_dir

#: Rows in a block, as a power of 2, and characters of edits that a task keeps for reuse.
_BLOCK_BITS, _KEPT = 9, 50_000_000
#: What may stand before a row: nothing, or a system, user or assistant turn. An inserted turn
#: after each of these leads to the one numbered here; these are the inserts that end a conversation well.
_BEFORE, _INSERTED, _CLOSING = " sua", (2, 2, 3, 2), ("", "II", "I", "")
#: Legal neighbours.
_FOLLOWS = {"s": " ", "u": " sa", "a": "u"}
_DELETE, _INSERT, _CHANGE, _CUT_OFF = 3, 2, 2, 1
#: Cost, edits and the role after each edit ("-" if deleted), by the role before and the last role.
_Ways = list[list[tuple[int, str, str] | None]]
_END: _Ways = [[(0, "", "") if a == b else None for b in range(4)] for a in range(4)]


def _ways(letter: str, rest: _Ways) -> _Ways:
    """The cheapest edits of a row and all after it. The ends of equally cheap ones differ only where
    their first edits do, so comparing edits as text finds the least."""
    role, extra = letter.lower(), _CUT_OFF if letter.isupper() or letter == "+" else 0

    def then(cost: int, edit: str, new: str, way: tuple | None) -> list:
        return [(cost + way[0], edit + way[1], new + way[2])] if way else []

    out: _Ways = [[None] * 4 for _ in range(4)]
    for last in range(4):
        own = []
        for before in range(4):
            ways = then(_DELETE, "D", "-", rest[before][last])
            if letter != "x":
                new = _INSERTED[before]
                ways += then(_CHANGE + extra, "R", _BEFORE[new], rest[new][last])
                if _BEFORE[before] in _FOLLOWS.get(role, ()):
                    ways += then(extra, "K", role, rest[_BEFORE.index(role)][last])
            own.append(ways)
        best = [min(w, default=None) for w in own]
        for _ in range(3):
            best = [min(own[b] + then(_INSERT, "I", _BEFORE[_INSERTED[b]], best[_INSERTED[b]]), default=None) for b in range(4)]
        for before in range(4):
            out[before][last] = best[before]
    return out


class _Automaton:
    """Nodes by their letter and the node that follows."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.nodes: dict[tuple[str, int], int] = {}
        self.ways, self.kept = [_END], 0

    def solve(self, letters: str) -> _Ways:
        if self.kept > _KEPT:
            self._forget()
        node = 0
        for letter in reversed(letters):
            edge = (letter, node)
            if edge not in self.nodes:
                self.nodes[edge] = len(self.ways)
                self.ways.append(_ways(letter, self.ways[node]))
                self.kept += sum(len(w[1]) * 2 + 100 for row in self.ways[-1] for w in row if w)
            node = self.nodes[edge]
        return self.ways[node]


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 16 ways through each distinct sequence, with their places if sorted by edits."""
    automaton = _Automaton()
    for batch in batches:
        found = [list(chain.from_iterable(automaton.solve(s))) for s in batch["letters"].to_pylist()]
        order = [{w[1]: i for i, w in enumerate(sorted(filter(None, ways), key=itemgetter(1)))} for ways in found]
        part = lambda i: [[w and w[i] for w in ways] for ways in found]
        places = [[w and o[w[1]] for w in ways] for ways, o in zip(found, order)]
        yield pa.RecordBatch.from_arrays([batch["letters"], pa.array(part(0), pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
                                          pa.array(part(1), pa.list_(pa.string())), pa.array(part(2), pa.list_(pa.string()))],
                                         ["letters", "costs", "places", "edits", "roles"])


def _joined_up(blocks: Iterable[dict]) -> list[tuple]:
    """The way to take through each block of a conversation, given from the last block to the first."""
    rest, choices, ends = [_INSERT * len(c) for c in _CLOSING], [], []
    for block in blocks:
        costs, places = block["costs"], block["places"]
        choice = [min((costs[4 * b + e] + rest[e], places[4 * b + e], e) for e in range(4) if costs[4 * b + e] is not None) for b in range(4)]
        rest = [c[0] for c in choice]
        choices.append([c[2] for c in choice])
        ends.append((block["conversation"], block["block"], block["first"], block["last"]))
    out, before, last = [], 0, None
    for (conversation, number, first, end), choice in zip(reversed(ends), reversed(choices)):
        out.append([conversation, number, 4 * before + choice[before], int(last is not None and last not in _FOLLOWS.get(first, ())), ""])
        before, last = choice[before], end
    out[-1][-1] = _CLOSING[before]
    return out


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "block", "way", "joint", "closing"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string())
    rows, out = chain.from_iterable(b.to_pylist() for b in batches), []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    for _, blocks in groupby(rows, itemgetter("conversation")):
        out += _joined_up(blocks)
        if len(out) > 10_000:
            yield pack()
            out = []
    if out:
        yield pack()


@dataclass
class Repaired:
    """``turns``: conv_id, place, part, role, text and edit of each repaired turn, in order of place and part.
    ``conversations``: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit."""

    turns: DataFrame
    conversations: DataFrame


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> Repaired:
    """Repair each conversation at the least cost, so that it has no turns, or user and assistant
    turns by turns, with at most a system turn before them.

    Rows are taken by turn (nulls first), then role and text. A row is blank if it has only white space,
    a duplicate if the conversation had its role and text before, and truncated if it doesn't end in a full stop,
    exclamation or question mark; its first fault counts. Roles are told by their first letter. Blank rows and
    duplicates are deleted (D, 3). Others are kept (K, 0), get the role user or assistant (R, 2) or are deleted;
    truncated ones that stay cost 1. Turns with an empty text may be inserted anywhere (I, 2). Of equally
    cheap repairs, the one whose edits come first as text is taken.

    ``gaps`` counts the numbers missing between a conversation's turns, ``illegal`` the neighbours
    whose roles may not follow each other. Null roles and texts count as empty, a null id is a conversation of
    its own, and other columns are ignored. An empty table gives empty results.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "conversations")
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    taken = rows.select(F.col(id_column).cast("long").alias("conversation"), F.col(turn_column).cast("long").alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text"))
    order = [F.asc_nulls_first(c) for c in taken.columns]
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    # Places rise with the order through all partitions, and no task holds a whole long conversation.
    taken.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("place"), F.md5("text").alias("digest"), (end == "").alias("blank"), (~end.isin(*".!?")).alias("open"),
    ).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")

    key = ["conversation", "role", "digest"]
    again = stored.where("not blank").groupBy(*key).agg(F.min("place").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = F.col("r.conversation").eqNullSafe(F.col("a.conversation")) & (F.col("r.role") == F.col("a.role")) & (F.col("r.digest") == F.col("a.digest"))
    marked = stored.drop("text").alias("r").join(again.alias("a"), same, "left").select("r.*", F.coalesce(F.col("place") > F.col("original"), F.lit(False)).alias("copy"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    gone = F.col("blank") | F.col("copy")
    letter = F.when(gone, "x").when(F.col("open"), F.translate(initial, "sua-", "SUA+")).otherwise(initial)

    rows_ = F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"), initial.alias("initial"))))
    count = lambda c: F.count_if(c)
    marked.groupBy("conversation", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(
        rows_.alias("rows"), count(F.col("blank")).alias("blank"), count(~F.col("blank") & F.col("copy")).alias("duplicate"), count(~gone & F.col("open")).alias("truncated"),
    ).withColumn("letters", F.array_join("rows.letter", "")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    # Sorted by their ends, sequences that share nodes lie together.
    backwards = F.reverse("letters")
    ways = blocks.select("letters").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards).mapInArrow(
        _solved, "letters string, costs array<long>, places array<int>, edits array<string>, roles array<string>")
    ways.write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    ends = blocks.select("conversation", "block", "letters", F.col("rows")[0]["initial"].alias("first"), F.element_at("rows", -1)["initial"].alias("last"))
    paths = ends.join(ways.select("letters", "costs", "places"), "letters").drop("letters").repartition("conversation").sortWithinPartitions(
        F.asc_nulls_first("conversation"), F.desc("block")).mapInArrow(_paths, "conversation long, block long, way int, joint int, closing string")

    at = F.col("b.conversation").eqNullSafe(F.col("p.conversation")) & (F.col("b.block") == F.col("p.block"))
    chosen = blocks.alias("b").join(paths.alias("p"), at).select("b.*", "way", "joint", "closing").join(ways, "letters").select(
        "conversation", "block", "rows", "blank", "duplicate", "truncated", "joint", "closing",
        F.get("costs", "way").alias("cost"), F.get("edits", "way").alias("edits"), F.get("roles", "way").alias("roles"))
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    return Repaired(_turns(stored, chosen), _conversations(stored, chosen))


def _conversations(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    def illegal(rows: Column) -> Column:
        pairs = F.zip_with(rows["initial"], F.slice(rows["initial"], 2, F.size(rows)), lambda a, b: F.concat(a, b))
        return F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au")))

    total = lambda c: F.sum(c).cast("long")
    audits = F.transform(F.sort_array(F.collect_list(F.struct("block", F.concat("edits", "closing").alias("edits")))), lambda b: b["edits"])
    found = chosen.groupBy("conversation").agg(
        total("blank").alias("blank"), total("duplicate").alias("duplicate"), total("truncated").alias("truncated"),
        total(illegal(F.col("rows")) + F.col("joint")).alias("illegal"), total(F.col("cost") + _INSERT * F.length("closing")).alias("cost"),
        F.array_join(audits, "").alias("audit"))
    turns = stored.groupBy("conversation", "turn").agg(F.lit(1).alias("one")).groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return found.alias("f").join(turns.alias("t"), F.col("f.conversation").eqNullSafe(F.col("t.conversation"))).select(
        F.col("f.conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _turns(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    """The edits of each row, with inserts before it, applied to the row; closing inserts follow the last row."""
    edits = F.regexp_extract_all("edits", F.lit("(I*[DKR])"), F.lit(1))
    row = F.arrays_zip(F.col("rows.place").alias("place"), edits.alias("edits"))
    by_row = chosen.select("roles", F.posexplode(row).alias("n", "row"), F.transform(edits, F.length).alias("sizes"), F.size("rows").alias("many"), "closing")
    start = F.aggregate(F.slice("sizes", 1, F.col("n")), F.lit(0), lambda a, b: a + b)
    closing = F.when(F.col("n") == F.col("many") - 1, F.col("closing")).otherwise("")
    by_row = by_row.select(F.col("row.place").alias("place"), F.concat("row.edits", closing).alias("edits"),
                           F.concat(F.substring("roles", start + 1, F.length("row.edits")), F.right(F.lit("ua"), F.length(closing))).alias("roles"))
    each = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("role"))
    role = F.when(F.col("e.edit") == "K", F.col("role")).when(F.col("e.role") == "u", "user").otherwise("assistant")
    return stored.select("conversation", "place", "role", "text").join(by_row, "place").select(
        "conversation", "place", "role", "text", F.posexplode(each).alias("part", "e")).where("e.edit != 'D'").select(
        F.col("conversation").alias("conv_id"), "place", "part", role.alias("role"), F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"), F.col("e.edit").alias("edit"))
