"""Stretches of words that repeat with a period, found with a dictionary of basic factors.

The dictionary names every factor whose length is a power of two, such that equal factors
of a text share a name; a name is made from those of the factor's halves. In a run of period q
every factor of length w, with w / 2 < q <= w, occurs again exactly q words on. So starts that
follow each other at the same distance to their successors are the runs of that period, in
full length, and each run shows at one length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm.hashing import join, slices, text_bytes, words
from airlint.llm.substring_dedup import _joined

_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def periodic_runs(ids: np.ndarray, text_of: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period.

    ``ids`` are the words of texts laid end to end, ``text_of`` says which text each is
    in. No run goes beyond its text, none can be extended, and each has its smallest period.
    """
    runs, n, width = [np.zeros((3, 0), np.int64)], len(ids), 1
    at, key = np.arange(n), join(text_of.astype(np.uint64), ids)
    while len(at):
        order = np.argsort(key, kind="stable")
        place, same = at[order], key[order][1:] == key[order][:-1]
        start, apart = place[:-1][same], np.diff(place)[same]
        near = (2 * apart > width) & (apart <= width)
        runs.append(_stretches(start[near], apart[near], width))

        # Only what occurs again can be half of a longer factor that does.
        name = np.full(n + width, -1)
        again = np.append(same, False) | np.append(False, same)
        name[place[again]] = np.cumsum(np.append(True, ~same))[again]
        at = np.flatnonzero((name[:n] >= 0) & (name[width:] >= 0))
        key = name[at] * (n + 1) + name[at + width]
        width *= 2
    start, length, period = np.concatenate(runs, axis=1)
    long = np.flatnonzero(length >= np.maximum(least_length, least_repeats * period))
    long = long[np.lexsort((period[long], start[long]))]
    return start[long], length[long], period[long]


def _stretches(start: np.ndarray, apart: np.ndarray, width: int) -> np.ndarray:
    """The runs that factors of ``width`` words make up if successive ones are equally far from their successors."""
    order = np.argsort(start)
    start, apart = start[order], apart[order]
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(apart) != 0))[: len(start)])
    many = np.diff(np.append(new, len(start)))
    return np.stack([start[new], many - 1 + apart[new] + width, apart[new]])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period) and the collapsed ``text``.

    A run is a stretch of words that repeats with its smallest period, at least
    ``least_repeats`` times (4 or more) and over ``least_length`` words; it can't be extended on either
    side. Starts count words from 0. Of each run the first period stays, unless another run
    drops it; kept words are joined by one blank. A null or empty text has no words, no runs
    and an empty text. Rows are independent of each other, so repeated and null ids are kept
    as they are. Other columns are ignored.
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than four periods can't be told apart at one length")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                data, begin = text_bytes(batch["text"])
                found = words(data, begin)
                text_of, n = found.text_of(), len(found.ids)
                start, length, period = periodic_runs(found.ids, text_of, least_length, least_repeats)
                repeats = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
                kept = np.flatnonzero(np.cumsum(repeats)[:n] == 0)
                runs = pa.StructArray.from_arrays([start - found.first[text_of[start]], length, period], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    batch["id"], np.diff(found.first), pa.ListArray.from_arrays(np.searchsorted(start, found.first).astype(np.int32), runs),
                    _joined(data, found, kept, text_of, len(batch)),
                ], ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(collapsed, _SCHEMA)
