"""Distinct sampled segmentations of texts, and the way back from piece ids to text.

Drawing k segmentations without replacement means to give each the sum of its log
probability and a Gumbel variable, and to take the k largest. A best-first search finds them
without listing the others: the largest sum under a node of the lattice is drawn directly,
a branch keeps its parent's sum for one child, and all siblings left behind on a path
share one smaller sum each. Only siblings with the largest sum are opened again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Generator, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm.hashing import mix, slices
from airlint.llm.unigram import Lattice, Vocabulary

#: Log of a share that is nothing beside 1.
_NEGLIGIBLE = 60.0
#: Characters of different units above which a task forgets their lattices, and bytes of text that it takes at once.
_KEPT, _SLICE = 1_000_000, 1 << 18
#: Walks to take: the nodes that they start at, and their seeds.
_Walks = tuple[np.ndarray, np.ndarray]
#: A path with its log probability and log inclusion score.
_Found = tuple[np.ndarray, float, float]
#: A search asks for walks and is sent the edges taken, in order.
_Search = Generator[_Walks, np.ndarray, list[_Found]]
_SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, exact boolean"


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


class _Sampler:
    """Random paths through units, whose lattices are kept for later texts.

    Nodes and edges are numbered through all lattices, edges by the node that they start at.
    """

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        self.vocabulary, self.sharpness = vocabulary, sharpness
        self.first, self.begin, self.stop = np.zeros(0, np.int32), np.zeros(1, np.int32), np.zeros(0, bool)
        self.to, self.piece = np.zeros(0, np.int32), np.zeros(0, np.int32)
        # Of each edge: its log probability, and the chance of it and those before it at its node.
        self.log_p, self.upto = np.zeros(0), np.zeros(0, np.float32)
        self._forget()

    def _forget(self) -> None:
        """Begin anew in the same arrays."""
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.text, self.nodes, self.edges = [], 0, 0

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        """Write values behind those there are. Room is made for more than them, so most calls copy nothing else."""
        held, end = getattr(self, name), at + len(values)
        if end > len(held):
            room = np.empty(end * 3 // 2, held.dtype)
            room[:at] = held[:at]
            setattr(self, name, room)
            held = room
        held[at:end] = values

    def codes(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's units, valid until the next call."""
        if self.nodes > _KEPT:
            self._forget()
        known = len(self.number)
        codes = [np.fromiter(map(self.number.__getitem__, self.vocabulary.units(t)), np.int64) for t in texts]
        if len(self.number) > known:
            self._add(known, Lattice(self.vocabulary, list(islice(self.number, known, None)), by_length=True))
        return codes

    def _add(self, units: int, lattice: Lattice) -> None:
        nodes, edges = self.nodes, self.edges
        order, begin, log_p = lattice.chances(self.sharpness)
        upto = np.cumsum(np.exp(log_p))
        upto -= np.append(0.0, upto)[begin[lattice.start[order]]]
        upto[begin[1:][np.diff(begin) > 0] - 1] = 1  # Draws are smaller, so the last edge takes what is left.
        stop = np.zeros(len(lattice.text), bool)
        stop[lattice.last] = True
        self._put("first", units, lattice.first + nodes)
        self._put("begin", nodes + 1, begin[1:] + edges)
        self._put("stop", nodes, stop)
        for name, values in {"to": lattice.end[order] + nodes, "piece": lattice.piece[order], "log_p": log_p, "upto": upto}.items():
            self._put(name, edges, values)
        self.text.append(lattice.text)
        self.nodes, self.edges = nodes + len(lattice.text), edges + len(order)

    def start(self, edges: np.ndarray) -> np.ndarray:
        """The node that each edge starts at."""
        return np.searchsorted(self.begin[: self.nodes + 1], edges, side="right") - 1

    def walk(self, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each node to the end of its unit: which walk, and which edge, in order."""
        walks, taken, of, turn = [], [], np.arange(len(node)), 0
        while True:
            go = ~self.stop[node]
            of, node = of[go], node[go]
            if not len(of):
                break
            turn += 1
            edge, draw = self.begin[node], _uniform(seed[of] + np.uint64(turn))
            rest = np.flatnonzero(self.upto[edge] < draw)
            while len(rest):
                edge[rest] += 1
                rest = rest[self.upto[edge[rest]] < draw[rest]]
            walks.append(of)
            taken.append(edge)
            node = self.to[edge]
        if not walks:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        walks, taken = np.concatenate(walks), np.concatenate(taken)
        order = np.argsort(walks, kind="stable")
        return walks[order], taken[order]

    def run(self, searches: list[_Search]) -> list[list[_Found]]:
        """What the searches find. The walks that they ask for are taken together."""
        found, waiting, walked = [[] for _ in searches], range(len(searches)), [None] * len(searches)
        while True:
            asked, still = [], []
            for i, answer in zip(waiting, walked):
                try:
                    asked.append(searches[i].send(answer))
                    still.append(i)
                except StopIteration as end:
                    found[i] = end.value
            if not still:
                return found
            nodes, seeds = (np.concatenate(parts) for parts in zip(*asked))
            walk, taken = self.walk(nodes, seeds)
            waiting, walked = still, np.split(taken, np.searchsorted(walk, np.cumsum([len(n) for n, _ in asked])[:-1]))


def _below(top: float, location: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``location`` that are known to be smaller than ``top``."""
    with np.errstate(divide="ignore"):
        free = location - np.log(-np.log(draw))
        return -np.logaddexp(-top, -free)


def _segmentations(sampler: _Sampler, codes: np.ndarray, key: np.uint64, k: int) -> _Search:
    """Up to k distinct paths of one text, with ``codes`` as its units."""
    first = yield sampler.first[codes], mix(key + np.arange(len(codes), dtype=np.uint64))
    seed = key
    top = -np.log(-np.log(_uniform(np.array([seed]))[0]))
    found, queue, path, depth, barred = [], [], first, 0, ()
    while True:
        log_p = sampler.log_p[path]
        before = np.concatenate([[0.0], np.cumsum(log_p)])
        found.append((path, float(before[-1]), top))
        seed = mix(np.array([seed]))[0]
        # What is left at each node of the path, from the one where this path left another.
        # Nodes behind so unlikely a start that double precision can't add their share are left out.
        far = depth + int(np.searchsorted(before[depth] - before[depth:-1], _NEGLIGIBLE))
        left = -np.expm1(log_p[depth:far])
        if len(left):
            out = (*barred, int(path[depth]))
            left[0] = 1 - np.exp(sampler.log_p[list(out)]).sum()
            left[left < 1e-12] = 0
            with np.errstate(divide="ignore"):
                place = before[depth:far] + np.log(left)
            next_ = _below(top, place, _uniform(seed + np.arange(1, len(left) + 1, dtype=np.uint64)))
            for i in np.argsort(-next_)[: k + 1 - len(found)]:
                if np.isfinite(next_[i]):
                    at = depth + int(i)
                    heapq.heappush(queue, (-float(next_[i]), len(found), at, path, out if i == 0 else (int(path[at]),)))
        if len(found) == k or not queue:
            break
        top, _, depth, old, barred = heapq.heappop(queue)
        top = -top
        path = yield from _branch(sampler, codes, old, depth, barred, mix(np.array([~seed]))[0])
    floor = -queue[0][0] if queue else -np.inf
    # The chance to be drawn, given the largest sum that was not.
    score = lambda log_p: 0.0 if floor == -np.inf else float(np.log(-np.expm1(-np.exp(log_p - floor)))) if log_p - floor > -30 else log_p - floor
    return [(path, log_p, score(log_p)) for path, log_p, _ in found]


def _branch(sampler: _Sampler, codes: np.ndarray, old: np.ndarray, depth: int, barred: tuple, seed: np.uint64) -> Generator[_Walks, np.ndarray, np.ndarray]:
    """A random path that follows ``old`` for ``depth`` edges and then takes none of ``barred``."""
    node = sampler.start(old[depth])
    choice = np.array([edge for edge in range(sampler.begin[node], sampler.begin[node + 1]) if edge not in barred])
    weight = np.cumsum(np.exp(sampler.log_p[choice] - sampler.log_p[choice].max()))
    edge = choice[np.searchsorted(weight, _uniform(np.array([seed ^ np.uint64(1)]))[0] * weight[-1])]
    done = int(sampler.stop[sampler.to[old[:depth]]].sum())
    nodes = np.concatenate([[sampler.to[edge]], sampler.first[codes[done + 1 :]]])
    rest = yield nodes, mix(seed + np.arange(len(nodes), dtype=np.uint64))
    return np.concatenate([old[:depth], [edge], rest])


def _ids(sampler: _Sampler, edges: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of paths laid end to end, with unknown characters as their bytes, and where each path begins."""
    own, piece = sampler.vocabulary, sampler.piece[edges]
    odd = np.flatnonzero(piece < 0)
    if not len(odd):
        return piece, begin
    if own.bytes_ is None:
        return np.where(piece < 0, own.unknown, piece).astype(np.int32), begin
    text = "".join(sampler.text)
    parts = [own.bytes_[np.frombuffer(text[i].encode(), np.uint8)] for i in sampler.start(edges[odd])]
    many = np.ones(len(piece), np.int64)
    many[odd] = [len(p) for p in parts]
    out = np.repeat(piece, many)
    out[np.repeat(piece < 0, many)] = np.concatenate(parts)
    return out, np.append(0, np.cumsum(many))[begin]


def _decoded(vocabulary: Vocabulary, ids: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of several normalised texts, whose ids begin at the places given."""
    _, at, data = vocabulary.as_bytes.take(pa.array(ids)).buffers()
    ends = np.frombuffer(at, np.int64)[begin] if len(ids) else begin.astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(ends), data])


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of piece ids, as its model normalised it; bytes that aren't UTF-8 become U+FFFD."""
    return _decoded(vocabulary, ids, np.array([0, len(ids)]))[0].as_py()[vocabulary.led :].decode(errors="replace")


def sample_segmentations(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
                         samples: int = 2, sharpness: float = 1.0, seed: int = 1) -> DataFrame:
    """One row per document and sample: doc_id, sample, ids, log_probability, log_inclusion, exact.

    The ``samples`` segmentations of a text differ from each other and are drawn without
    replacement by their probability to the power of ``sharpness``, in order from 1 up. A
    text that has fewer gives fewer rows. ``log_inclusion`` is the log of the chance to be
    among them, given the rest. ``exact`` tells that the ids decode to the
    text again (as normalised by the model, if it does that), which fails where it holds U+2581 itself, or unknown characters without byte pieces.
    Draws depend on ``seed`` and the id, so rows that repeat an id and text agree. Null and
    empty texts have one segmentation without ids. A null id counts as 0 for the draws.
    Other columns are ignored. The model file is read by the driver alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        sampler = _Sampler(own, sharpness)
        for whole in batches:
            for batch in slices(whole, "text", _SLICE):
                texts = [t or "" for t in batch["text"].to_pylist()]
                keys = mix(batch["id"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(seed << 32))
                found = sampler.run([_segmentations(sampler, c, key, samples) for c, key in zip(sampler.codes(texts), keys)])
                many = np.fromiter(map(len, found), np.int64, len(found))
                of, samples_ = np.repeat(np.arange(len(found)), many), list(chain.from_iterable(found))
                begin = np.append(0, np.cumsum([len(path) for path, _, _ in samples_], dtype=np.int64))
                ids, begin = _ids(sampler, np.concatenate([path for path, _, _ in samples_]), begin)
                given = pa.array(list(map(own.normalised, texts)), pa.large_string()).cast(pa.large_binary())
                exact = pc.equal(_decoded(own, ids, begin), given.take(pa.array(of)))
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(of)), pa.array(np.arange(len(of)) - (np.cumsum(many) - many)[of] + 1, pa.int32()),
                    pa.ListArray.from_arrays(begin.astype(np.int32), ids.astype(np.int32)), pa.array([p for _, p, _ in samples_], pa.float64()),
                    pa.array([score for _, _, score in samples_], pa.float64()), exact,
                ], ["doc_id", "sample", "ids", "log_probability", "log_inclusion", "exact"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(sampled, _SCHEMA)
