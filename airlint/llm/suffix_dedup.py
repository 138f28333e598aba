"""Removal of byte strings that occurred in an earlier document.

Suffixes are put into buckets by their first bytes, and a bucket is refined by the bucket
identifiers of later offsets: the bucket of 16 bytes is named by those of 8 bytes at
offsets 0 and 8, that of 32 bytes by those of 16 bytes, and so on to the full length.
Identifiers are hashes, so every task names a bucket alike and no round sorts the corpus.

Only some suffixes are compared over the corpus: of each string of full length, the one
that begins with the smallest short bucket inside it. Equal strings pick the same place,
so strings that lie side by side are compared by one entry for their common surroundings.
Buckets whose surroundings differ are refined to single strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm import rounds
from airlint.llm.hashing import join, mix, text_bytes, windows

_KEY_BITS = 44
_PLACE_BITS = 30


class _Suffixes:
    """Groups of neighbouring strings of ``length`` bytes that share their chosen suffix."""

    def __init__(self, docs: pa.Table, length: int, bucket: int):
        self.data, self.at = text_bytes(docs["text"])
        order = docs["order"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()
        self.rank = np.unique(order, return_inverse=True)[1]
        none = np.zeros(0, np.int64)
        self.first = self.last = self.doc = none
        self.key = self.context = self.string = none.astype(np.uint64)
        n = len(self.data) - length + 1
        if n <= 0:
            return
        eight = np.ndarray(len(self.data) - 7, "<u8", np.ascontiguousarray(self.data), 0, (1,))
        short = windows(mix(eight), bucket, 8)
        self.string = windows(short, length, bucket)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least, span, width = (short & ~low) | np.arange(len(short), dtype=np.uint64), 1, length - bucket + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        starts = np.repeat(self.at[1:], np.diff(self.at))[:n] - np.arange(n) >= length
        starts = np.flatnonzero(starts)
        chosen = (least[starts] & low).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = chosen[1:] != chosen[:-1]
        self.first = starts[new]
        self.last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else none
        self.key = short[chosen[new]] >> np.uint64(64 - _KEY_BITS) << np.uint64(64 - _KEY_BITS)
        self.context = join(join(self.string[self.first], self.string[self.last]), (self.last - self.first).astype(np.uint64))
        self.doc = self.rank[np.searchsorted(self.at, self.first, side="right") - 1]

    def classes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each group its class, numbered by (key, context), and the classes' keys and contexts."""
        order = np.lexsort((self.context, self.key))
        key, context = self.key[order], self.context[order]
        new = np.ones(len(order), bool)
        new[1:] = (key[1:] != key[:-1]) | (context[1:] != context[:-1])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return number, key[new], context[new]

    def settled(self, flags: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Groups that an earlier document holds whole, and the strings still to be compared."""
        number, keys, _ = self.classes()
        flags = np.zeros(len(keys), np.uint8) if flags is None else flags
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, number, self.doc)
        gone = (flags[number] & 1 > 0) | (self.doc > least[number])
        open_ = np.flatnonzero(~gone & (flags[number] & 2 > 0))
        size = self.last[open_] - self.first[open_] + 1
        begin = np.cumsum(size) - size
        return gone, np.arange(size.sum()) + np.repeat(self.first[open_] - begin, size)


def _refine(keys: np.ndarray, context: np.ndarray, part: np.ndarray) -> np.ndarray:
    """1: an earlier part holds the class. 2: the bucket has several classes."""
    order = np.lexsort((part, context, keys))
    k, c = keys[order], context[order]
    same = k[1:] == k[:-1]
    earlier = np.zeros(len(k), bool)
    earlier[1:] = same & (c[1:] == c[:-1])
    bucket = np.concatenate([[0], np.cumsum(~same)])
    split = np.bincount(bucket[1:], same & (c[1:] != c[:-1]), bucket[-1] + 1) > 0
    out = np.empty(len(k), np.uint8)
    out[order] = earlier + 2 * split[bucket]
    return out


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          length: int = 50, bucket: int = 20, part_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts in a
    document with a smaller id. ``n_spans`` counts the maximal runs of bytes that went.
    What stays may break inside a character, so it is binary. A null or empty text has no
    bytes; texts shorter than ``length`` stay whole. A null id counts as the smallest, and
    documents with equal ids don't remove each other's bytes. Other columns are ignored.
    ``length`` must exceed ``bucket``, and ``bucket`` 8.
    """
    corpus = rounds.Corpus(docs.select(F.col(id_column).cast("long").alias("order"), F.col(text_column).alias("text")), part_bytes)

    def buckets(docs: pa.Table, _: dict) -> rounds.Keys:
        return _Suffixes(docs, length, bucket).classes()[1:]

    def strings(docs: pa.Table, answers: dict) -> rounds.Keys:
        found = _Suffixes(docs, length, bucket)
        keys = np.unique(found.string[found.settled(answers.get(1))[1]])
        return keys, np.zeros(len(keys), np.uint64)

    def cut(docs: pa.Table, answers: dict) -> pa.Table:
        found = _Suffixes(docs, length, bucket)
        whole, single = found.settled(answers.get(1))
        keys, number = np.unique(found.string[single], return_inverse=True)
        doc = found.rank[np.searchsorted(found.at, single, side="right") - 1]
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, number, doc)
        earlier = doc > least[number]
        if 2 in answers:
            earlier |= answers[2][number] > 0
        edge = np.zeros(len(found.data) + 1, np.int32)
        for first, last in ((found.first[whole], found.last[whole]), (single[earlier], single[earlier])):
            np.add.at(edge, first, 1)
            np.subtract.at(edge, last + length, 1)
        gone = np.cumsum(edge[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = found.at[(found.at > 0) & (found.at < len(gone))]
        opens[inner] = gone[inner]
        upto = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[found.at])
        ends = np.concatenate([[0], np.cumsum(~gone)])[found.at].astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(ends), pa.py_buffer(found.data[~gone])])
        return pa.table({"doc_id": docs["order"], "n_bytes": np.diff(found.at), "n_removed": upto(gone),
                         "n_spans": upto(opens), "kept": kept.cast(pa.binary())})

    classes = corpus.ask(1, buckets, _refine)
    earlier = corpus.ask(2, strings, rounds.in_earlier_part, classes)
    return corpus.result(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
                         classes.unionByName(earlier))
