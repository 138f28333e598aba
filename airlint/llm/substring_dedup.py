"""Removal of word passages that occurred earlier in the corpus.

Every document is cut into non-overlapping blocks of half a window, which form the
index, and is also read as overlapping runs of the same length, which probe it. A window
that occurs twice holds a whole block wherever it occurs first, so a probe hits it.
Hits are then extended: the whole windows around them are compared over the corpus, and
windows that follow each other make up maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm import rounds
from airlint.llm.hashing import SEPARATOR, Words, text_bytes, windows, words

_BLOCK_BITS = 44


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 20, part_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the kept words as ``text``.

    A word goes if a window of ``window`` words over it also starts earlier: in a
    document with a smaller id, or further up in the same one. Kept words are joined by
    one blank. A null or empty text has no words and stays empty; texts shorter than a
    window stay whole. A null id counts as the smallest; rows that repeat an id are read
    as separate documents, one after the other. Other columns are ignored.
    """
    block = window // 2
    corpus = rounds.Corpus(docs.select(F.col(id_column).cast("long").alias("order"), F.col(text_column).alias("text")), part_bytes)

    def runs(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``width`` words start that end in the same document, and their identifiers."""
        left = found.first[found.text_of() + 1] - np.arange(len(found.ids))
        at = np.flatnonzero(left >= width)
        return at, windows(found.ids, width)[at] if len(at) else np.zeros(0, np.uint64)

    def blocks(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, ids = runs(found, block)
        indexed = (at - found.first[found.text_of()[at]]) % block == 0
        return at, ids & ~np.uint64(2 ** (64 - _BLOCK_BITS) - 1), indexed

    def probes(docs: pa.Table, _: dict) -> rounds.Keys:
        _, ids, indexed = blocks(words(*text_bytes(docs["text"])))
        keys = np.unique(ids)
        extra = np.isin(keys, ids[indexed])
        return keys, extra.astype(np.uint64)

    def hits(keys: np.ndarray, indexed: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Keys that several parts hold, at least one of them as an indexed block."""
        _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
        return (n[at] > 1) & (np.bincount(at, indexed)[at] > 0)

    def around_hits(found: Words, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a hit, as far as it can be an indexed block of theirs."""
        at, ids, _ = blocks(found)
        hit = at[rounds.lookup(ids, np.unique(ids), answers.get(1)) > 0]
        near = rounds.covered(np.maximum(hit - block + 1, 0), block, len(found.ids))
        starts, whole = runs(found, window)
        return starts[near[starts]], whole[near[starts]]

    def extended(docs: pa.Table, answers: dict) -> rounds.Keys:
        keys = np.unique(around_hits(words(*text_bytes(docs["text"])), answers)[1])
        return keys, np.zeros(len(keys), np.uint64)

    def cut(docs: pa.Table, answers: dict) -> pa.Table:
        data, at = text_bytes(docs["text"])
        found = words(data, at)
        starts, whole = runs(found, window)
        _, first, same = np.unique(whole, return_index=True, return_inverse=True)
        here = starts[np.arange(len(whole)) != first[same]] if len(whole) else starts
        near, ids = around_hits(found, answers)
        before = near[rounds.lookup(ids, np.unique(ids), answers.get(2)) > 0]
        gone = rounds.covered(np.concatenate([here, before]), window, len(found.ids))
        text_of, n = found.text_of(), len(at) - 1
        return pa.table({
            "doc_id": docs["order"], "n_words": np.diff(found.first),
            "n_removed": np.bincount(text_of[gone], minlength=n).astype(np.int64),
            "text": _joined(data, found, np.flatnonzero(~gone), text_of, n),
        })

    hit = corpus.ask(1, probes, hits)
    earlier = corpus.ask(2, extended, rounds.in_earlier_part, hit)
    return corpus.result(cut, "doc_id long, n_words long, n_removed long, text string", hit.unionByName(earlier))


def _joined(data: np.ndarray, found: Words, kept: np.ndarray, text_of: np.ndarray, n: int) -> pa.Array:
    """The kept words of each text with one blank between them."""
    last = np.ones(len(kept), bool)
    last[:-1] = text_of[kept[1:]] != text_of[kept[:-1]]
    size = found.end[kept] - found.start[kept] + ~last
    total = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(total[-1]) + np.repeat(found.start[kept] - total[:-1], size)
    out = data[source] if len(source) else data[:0]
    out = np.where(SEPARATOR[out], np.uint8(0x20), out)
    ends = total[np.searchsorted(text_of[kept], np.arange(n + 1))]
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())
