"""Questions that every part of a corpus asks about its own contents, answered by all parts.

Documents are dealt into parts by ranges of their order column. A round lets every
part name the keys that it holds, each once however often it occurs there, sorted and
cut into ranges of the key space. One task per range sees which parts hold a key and
answers each part with one byte per key it named. Hot keys therefore weigh one entry
per part, and no entry names a document: a smaller part number means smaller ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm.hashing import pack, unpack

#: What a part asks: sorted distinct keys, and a second value for each of them.
Keys = tuple[np.ndarray, np.ndarray]
_ASKED = "part long, range long, n long, keys binary, extra binary"
_ANSWERS = "part long, turn int, range long, n long, flags binary"


class Corpus:
    """Documents dealt into parts of about ``part_bytes`` of text by ranges of ``order``.

    ``docs`` has the columns order (long) and text. A null order comes before all others.
    """

    def __init__(self, docs: DataFrame, part_bytes: int = 4 << 20):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.parts = max(1, -(-size // part_bytes))
        #: Ranges of the key space, a power of two.
        self.bits = max(1, (self.parts - 1).bit_length())
        share = [i / self.parts for i in range(1, self.parts)]
        bounds = docs.agg(F.percentile_approx("order", share, 20 * self.parts)).first()[0] if share else None
        bounds = np.unique(np.array(bounds or [], np.int64))

        @F.pandas_udf("long")
        def part(order: pd.Series) -> pd.Series:
            at = np.searchsorted(bounds, order.fillna(0).to_numpy(np.int64), side="left")
            return pd.Series(np.where(order.isna(), 0, at))

        self.docs = docs.select("order", "text").withColumn("part", part("order"))

    def ask(self, turn: int, keys: Callable[[pa.Table, dict[int, np.ndarray]], Keys],
            answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
            before: DataFrame | None = None) -> DataFrame:
        """The answers of one round, to be given to later rounds and to ``result``.

        ``keys`` gets a part's documents in order, and the answers of earlier rounds.
        ``answer`` gets keys, second values and part numbers, and returns a byte each.
        """
        ranges, shift = 1 << self.bits, np.uint64(64 - self.bits)

        def asked(part: int, docs: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
            named, extra = keys(docs, answers)
            ends = np.searchsorted(named >> shift, np.arange(ranges + 1, dtype=np.uint64))
            rows = [
                (part, r, b - a, pack(np.diff(named[a:b], prepend=np.uint64(r << int(shift)))), pack(extra[a:b]))
                for r, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if b > a
            ]
            return _table(rows, ("part", pa.int64()), ("range", pa.int64()), ("n", pa.int64()),
                          ("keys", pa.binary()), ("extra", pa.binary()))

        def answered(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("part").to_pydict()
            sizes, start = rows["n"], np.uint64(rows["range"][0] << int(shift))
            named = [np.cumsum(unpack(k, n), dtype=np.uint64) + start for k, n in zip(rows["keys"], sizes)]
            extra = [unpack(e, n) for e, n in zip(rows["extra"], sizes)]
            part = np.repeat(np.arange(len(sizes)), sizes)
            flags = np.split(answer(np.concatenate(named), np.concatenate(extra), part), np.cumsum(sizes)[:-1])
            out = [(p, turn, r, n, pack(f.astype(np.uint8))) for p, r, n, f in zip(rows["part"], rows["range"], sizes, flags)]
            return _table(out, ("part", pa.int64()), ("turn", pa.int32()), ("range", pa.int64()),
                          ("n", pa.int64()), ("flags", pa.binary()))

        return self._apply(asked, _ASKED, before).groupBy("range").applyInArrow(answered, _ANSWERS)

    def result(self, make: Callable[[pa.Table, dict[int, np.ndarray]], pa.Table], schema: str,
               answers: DataFrame) -> DataFrame:
        """The rows that ``make`` returns for each part, given all answers to it."""
        return self._apply(lambda _, docs, got: make(docs, got), schema, answers)

    def _apply(self, make: Callable, schema: str, answers: DataFrame | None) -> DataFrame:
        def sorted_docs(docs: pa.Table) -> pa.Table:
            return docs.sort_by([("order", "ascending")]) if docs["order"].null_count == 0 else pa.concat_tables(
                [docs.filter(docs["order"].is_null()), docs.filter(docs["order"].is_valid()).sort_by("order")])

        if answers is None:
            return self.docs.groupBy("part").applyInArrow(
                lambda docs: make(docs["part"][0].as_py(), sorted_docs(docs), {}), schema)

        def both(docs: pa.Table, answers: pa.Table) -> pa.Table:
            got: dict[int, list[np.ndarray]] = {}
            for row in answers.sort_by([("turn", "ascending"), ("range", "ascending")]).to_pylist():
                got.setdefault(row["turn"], []).append(unpack(row["flags"], row["n"], 1))
            return make(docs["part"][0].as_py(), sorted_docs(docs), {k: np.concatenate(v) for k, v in got.items()})

        return self.docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(both, schema)


def _table(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([pa.array(c, k) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def in_earlier_part(keys: np.ndarray, _: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Whether a part with a smaller number names the key too."""
    order = np.lexsort((part, keys))
    sorted_keys = keys[order]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = sorted_keys[1:] == sorted_keys[:-1]
    return again


def lookup(keys: np.ndarray, asked: np.ndarray, flags: np.ndarray | None) -> np.ndarray:
    """The answers for keys of which all were asked about; 0 where nothing was asked."""
    if flags is None or not len(flags):
        return np.zeros(len(keys), np.uint8)
    return flags[np.searchsorted(asked, keys)]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in a run of ``width`` that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.subtract.at(edge, np.minimum(starts + width, n), 1)
    return np.cumsum(edge[:-1]) > 0
