"""Segmentation lattices of a unigram piece vocabulary.

A text is first normalised as its model says, which mostly puts a blank in front, and every
blank is written as U+2581. It falls into units that no piece spans, mostly words with their blank, so the segmentations
of a text are all combinations of those of its units.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

BLANK = "▁"
#: How far below the rarest piece an unknown character scores.
_UNKNOWN_PENALTY = 10.0


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _key(shorter: np.ndarray, point: np.ndarray) -> np.ndarray:
    return (shorter << 21) | point


@dataclass
class Vocabulary:
    """Pieces with their natural log probabilities. Ids are places in ``pieces``."""

    pieces: list[str]
    scores: np.ndarray
    #: Ids of ordinary pieces, of the 256 bytes (if the vocabulary has them) and of unknown text.
    ordinary: np.ndarray
    bytes_: np.ndarray | None
    unknown: int
    #: The model's normaliser specification; None if texts only get a blank in front.
    rules: bytes | None = None
    #: Whether normalised texts have a blank in front that isn't theirs.
    led: bool = True

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        Pieces of a merge vocabulary carry only their rank; the piece of rank r then gets
        the probability 1 / r, scaled to a sum of 1.
        """
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        kinds = np.array([p.type for p in model.pieces])
        kind = model.SentencePiece
        ordinary = np.flatnonzero(np.isin(kinds, [kind.NORMAL, kind.USER_DEFINED]))
        scores = np.array([p.score for p in model.pieces], float)
        if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
            rank = np.arange(1, len(ordinary) + 1)
            scores[ordinary] = -np.log(rank) - np.log((1 / rank).sum())
        coded = np.flatnonzero(kinds == kind.BYTE)
        rules = model.normalizer_spec
        rules.name = rules.name or "unnamed"  # The library refuses a specification that serialises to nothing.
        plain = rules.add_dummy_prefix and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        return cls([p.piece for p in model.pieces], scores, ordinary, coded if len(coded) == 256 else None,
                   int(np.flatnonzero(kinds == kind.UNKNOWN)[0]), None if plain else rules.SerializeToString(), rules.add_dummy_prefix)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for i in self.ordinary.tolist():
            out.add_word(self.pieces[i], i)
        out.make_automaton()
        return out

    @cached_property
    def beginnings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """All beginnings of ordinary pieces by length: sorted keys and the piece that each one is, or -1.

        A key holds the place of the beginning one character shorter, and the last character.
        """
        size = self.lengths[self.ordinary]
        points = _points("".join(self.pieces[i] for i in self.ordinary))
        first, shorter, out = np.cumsum(size) - size, np.zeros(len(size), np.int64), []
        for length in range(1, size.max(initial=0) + 1):
            of = np.flatnonzero(size >= length)
            keys, shorter[of] = np.unique(_key(shorter[of], points[first[of] + length - 1]), return_inverse=True)
            piece, whole = np.full(len(keys), -1, np.int32), of[size[of] == length]
            piece[shorter[whole]] = self.ordinary[whole]
            out.append((keys, piece))
        return out

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of all pieces in a text, found by the automaton."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int32)
        end, piece = found[::2] + 1, found[1::2]
        return end - self.lengths[piece], end, piece

    def matches_by_length(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same matches from short to long. All places of the text are looked up at once."""
        points = np.append(_points(text), 0)
        place, shorter, out = np.arange(len(text)), np.zeros(len(text), np.int64), []
        for length, (keys, piece) in enumerate(self.beginnings, 1):
            key = _key(shorter, points[np.minimum(place + length - 1, len(text))])
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = np.flatnonzero(keys[at] == key)
            place, shorter = place[known], at[known]
            found = piece[shorter]
            whole = np.flatnonzero(found >= 0)
            out.append((place[whole], place[whole] + length, found[whole]))
        return tuple(np.concatenate(parts).astype(np.int32) for parts in zip(*out)) if out else (np.zeros(0, np.int32),) * 3

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces], np.int32)

    @cached_property
    def as_bytes(self) -> pa.Array:
        """What each piece stands for in a text."""
        out = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for value, i in enumerate([] if self.bytes_ is None else self.bytes_.tolist()):
            out[i] = bytes([value])
        return pa.array(out, pa.large_binary())

    @cached_property
    def unit(self) -> re.Pattern:
        """Matches the units of a text: the whole text if a piece joins words or lines."""
        joined = any(re.search(f"[^{BLANK}]{BLANK}|\n", self.pieces[i]) for i in self.ordinary)
        return re.compile(r"(?s).+" if joined else f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n+")

    @cached_property
    def normaliser(self) -> SentencePieceNormalizer:
        return SentencePieceNormalizer(normalizer_spec=self.rules)

    def normalised(self, text: str) -> str:
        """What the pieces of a text spell, with blanks as blanks."""
        if self.rules is None:
            return " " + text if text else ""
        return self.normaliser.normalize(text).replace(BLANK, " ")

    def units(self, text: str) -> list[str]:
        return self.unit.findall(self.normalised(text).replace(" ", BLANK))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "beginnings", "as_bytes", "unit", "lengths", "normaliser")}


class Lattice:
    """All pieces at all places of some units, laid end to end with a node before each character
    and one after each unit. An unknown character is an edge of its own with piece -1."""

    def __init__(self, vocabulary: Vocabulary, units: list[str], by_length: bool = False):
        self.units, self.vocabulary = units, vocabulary
        size = np.fromiter(map(len, units), np.int64, len(units))
        self.last = np.cumsum(size + 1) - 1
        self.first = self.last - size
        self.text = "\0".join(units) + "\0"
        start, end, piece = (vocabulary.matches_by_length if by_length else vocabulary.matches)(self.text)
        alone = np.ones(len(self.text), bool)
        alone[start[end - start == 1]] = alone[self.last] = False
        unknown = np.flatnonzero(alone).astype(np.int32)
        self.start = np.concatenate([start, unknown])
        self.end = np.concatenate([end, unknown + 1])
        self.piece = np.concatenate([piece, np.full(len(unknown), -1, np.int32)])
        least = vocabulary.scores[vocabulary.ordinary].min()
        self.score = np.concatenate([vocabulary.scores[piece], np.full(len(unknown), least - _UNKNOWN_PENALTY)])
        self.unit_of = np.repeat(np.arange(len(units)), size + 1)

    def _waves(self, key: np.ndarray, *then: np.ndarray) -> list[np.ndarray]:
        """The edges in groups of equal key, from small to large, each sorted by the other columns."""
        order = np.lexsort((*then[::-1], key))
        return np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(order) else []

    def fewest_pieces(self) -> np.ndarray:
        """How many pieces the best segmentation of each unit has.

        Of equal scores, the one whose last piece is longest wins, at every character. An
        unknown character counts its bytes, or one for a whole run if there are no byte pieces.
        """
        best, count = np.zeros(len(self.text)), np.zeros(len(self.text), np.int64)
        unknown = np.zeros(len(self.text), bool)
        for edges in self._waves(self.end - self.first[self.unit_of[self.start]], self.end, self.start):
            start, end = self.start[edges], self.end[edges]
            new = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
            score = best[start] + self.score[edges]
            top = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, new), np.diff(np.append(new, len(end)))))
            top = top[np.append(True, end[top][1:] != end[top][:-1])]
            start, end, odd = start[top], end[top], self.piece[edges[top]] < 0
            more = np.ones(len(top), np.int64)
            if self.vocabulary.bytes_ is None:
                more[odd & unknown[start]] = 0
            else:
                more[odd] = [len(self.text[i].encode()) for i in start[odd]]
            best[end], count[end], unknown[end] = score[top], count[start] + more, odd
        return count[self.last]

    def chances(self, sharpness: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edges by start node, where each node's begin, and the log probability of each edge
        given its node, if segmentations are drawn by their scores times ``sharpness``."""
        rest, order = np.zeros(len(self.text)), np.argsort(self.start, kind="stable")
        ahead = (self.last[self.unit_of] - np.arange(len(self.text)))[self.start[order]]
        # Small types are sorted in linear time.
        waves = order[np.argsort(ahead.astype(np.min_scalar_type(ahead.max(initial=0))), kind="stable")]
        for edges in np.split(waves, np.cumsum(np.bincount(ahead))[:-1]):
            if not len(edges):
                continue
            start = self.start[edges]
            new = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
            many = np.diff(np.append(new, len(start)))
            value = sharpness * self.score[edges] + rest[self.end[edges]]
            top = np.maximum.reduceat(value, new)
            rest[start[new]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, many)), new))
        log_p = sharpness * self.score[order] + rest[self.end[order]] - rest[self.start[order]]
        return order, np.searchsorted(self.start[order], np.arange(len(self.text) + 1)), np.minimum(log_p, 0)
