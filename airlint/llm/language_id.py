"""Languages of texts, told by a small convolutional network over bytes.

A text is cut into windows of equal length. In each window, filters of several widths look for
short byte sequences, the best match of each filter over the window is kept, and a softmax
layer turns these into a share for each language. A text gets the mean of its windows' shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm.hashing import slices, text_bytes

#: The language of texts without a letter.
UNDETERMINED = "und"
#: Bytes in a window, and how many windows go through the network at once.
WINDOW, _AT_ONCE = 256, 32
#: Filters look at so many bytes; there are _FILTERS of each width. Bytes are vectors of _DEPTH numbers.
_WIDTHS, _FILTERS, _DEPTH = (2, 3, 4), 16, 8

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
_LETTER = (_SMALL >= 128) | ((_SMALL >= ord("a")) & (_SMALL <= ord("z")))


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The windows of whole texts, filled up with zeros, with A-Z as a-z, and the text that each is of."""
    data, at = text_bytes(texts)
    many = -(-np.diff(at) // WINDOW)
    first = np.cumsum(many) - many
    out = np.zeros(int(many.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * WINDOW - at[:-1], np.diff(at))] = _SMALL[data]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(many)), many)


@dataclass
class LanguageModel:
    """Learned languages and the weights of the network."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _match(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors under each place of each window, and how well each filter matches them."""
        bytes_ = np.pad(windows, ((0, 0), (0, max(_WIDTHS) - 1)))
        below = np.lib.stride_tricks.sliding_window_view(bytes_, WINDOW, axis=1)
        under = self.weights["byte"][below.transpose(0, 2, 1)].reshape(len(windows), WINDOW, -1)
        return under, (under.reshape(-1, under.shape[2]) @ self.weights["filter"]).reshape(len(windows), WINDOW, -1)

    @cached_property
    def _pairs(self) -> np.ndarray:
        """How well two bytes match each filter's first half, and how well they match its second half."""
        single = self.weights["byte"] @ self.weights["filter"].reshape(max(_WIDTHS), _DEPTH, -1)
        return (single[::2, :, None] + single[1::2, None]).reshape(2, 1 << 16, -1)

    def _best(self, windows: np.ndarray) -> np.ndarray:
        """The best match of each filter in each window; the same as from ``_match``, by table."""
        bytes_ = np.pad(windows, ((0, 0), (0, max(_WIDTHS) - 1))).astype(np.intp)
        pair = bytes_[:, :-1] << 8 | bytes_[:, 1:]
        match = self._pairs[0].take(pair[:, :WINDOW], axis=0)
        match += self._pairs[1].take(pair[:, 2:], axis=0)
        return match.max(axis=1)

    def _softmax(self, best: np.ndarray) -> np.ndarray:
        values = np.maximum(best + self.weights["bias"], 0) @ self.weights["out"] + self.weights["prior"]
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """A row for each text with the share of each language; windows count by their letters."""
        windows, text_of = windows_of(texts)
        weight = _LETTER[windows].sum(axis=1)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), _AT_ONCE):
            part = slice(i, i + _AT_ONCE)
            np.add.at(total, text_of[part], self._softmax(self._best(windows[part])) * weight[part, None])
        return total / np.maximum(np.bincount(text_of, weight, len(texts)), 1)[:, None]

    @classmethod
    def fit(cls, windows: np.ndarray, labels: np.ndarray, turns: int = 400, batch: int = 128, seed: int = 1) -> LanguageModel:
        """Learn by ``turns`` steps of Adam, each on a ``batch`` with all languages alike."""
        languages, label = np.unique(labels.astype(str), return_inverse=True)
        rng, wide = np.random.default_rng(seed), _FILTERS * len(_WIDTHS)
        open_ = np.repeat([np.arange(max(_WIDTHS)) < w for w in _WIDTHS], _FILTERS, axis=0).T.repeat(_DEPTH, axis=0)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        w = {"byte": draw(256, _DEPTH) * 16, "filter": draw(max(_WIDTHS) * _DEPTH, wide) * open_, "bias": np.zeros(wide, np.float32),
             "out": draw(wide, len(languages)), "prior": np.zeros(len(languages), np.float32)}
        w["byte"][0] = 0
        model = cls(languages.tolist(), w)
        if len(languages) < 2:
            return model
        members = [np.flatnonzero(label == i) for i in range(len(languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for turn in range(1, turns + 1):
            chosen = np.array([rng.choice(members[i]) for i in rng.integers(0, len(languages), batch)])
            under, match = model._match(windows[chosen])
            place = match.argmax(axis=1)
            best = np.take_along_axis(match, place[:, None], 1)[:, 0]
            active = np.maximum(best + w["bias"], 0)
            miss = model._softmax(best)
            miss[np.arange(batch), label[chosen]] -= 1
            miss /= batch
            back = miss @ w["out"].T * (active > 0)
            seen = under[np.arange(batch)[:, None], place]
            pull = {"out": active.T @ miss, "prior": miss.sum(axis=0), "bias": back.sum(axis=0),
                    "filter": np.einsum("bf,bfd->df", back, seen) * open_, "byte": np.zeros_like(w["byte"])}
            spot = place[..., None] + np.arange(max(_WIDTHS))
            bytes_ = np.pad(windows[chosen], ((0, 0), (0, max(_WIDTHS) - 1)))[np.arange(batch)[:, None, None], spot]
            np.add.at(pull["byte"], bytes_, (back[..., None] * w["filter"].T).reshape(*spot.shape, _DEPTH))
            pull["byte"][0] = 0
            speed = 0.01 * min(1, 2 - 2 * turn / turns)
            for k, g in pull.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= speed * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)
        return model


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
                    sample: int = 4_000, per_text: int = 8) -> LanguageModel:
    """Fit the network on up to ``sample`` labelled documents, picked by a hash of their id.

    Up to ``per_text`` windows, spread over the whole text, stand for each; they are all that
    reaches the driver. Null labels and null or empty texts are left out.
    """
    known = docs.select(F.xxhash64(F.col(id_column), F.col(text_column)).alias("key"), F.col(label_column).cast("string").alias("label"), F.col(text_column).alias("text"))
    known = known.where((F.col("label") != UNDETERMINED) & (F.octet_length("text") > 0))
    picked = known.select("key").orderBy("key").limit(sample).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                windows, text_of = windows_of(batch["text"])
                many = np.bincount(text_of, minlength=len(batch))
                place = np.arange(len(windows)) - (np.cumsum(many) - many)[text_of]
                # Of n windows, those where place * per_text / n passes a whole number.
                kept = np.flatnonzero(place * per_text % many[text_of] < per_text)
                yield pa.RecordBatch.from_arrays([
                    batch["key"].take(text_of[kept]), batch["label"].take(text_of[kept]), pa.array(map(bytes, windows[kept]), pa.binary())],
                    ["key", "label", "window"])

    rows = known.join(F.broadcast(picked), "key").mapInArrow(cut, "key long, label string, window binary").toPandas()
    rows = rows.sort_values(["key", "label", "window"])
    windows = np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW)
    return LanguageModel.fit(windows, rows["label"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with the likeliest learned language, ``language``, and its share, ``score``.

    Only the text counts, and all of it. Null texts, those without a letter, and all texts if nothing was learned get
    UNDETERMINED with a score of 0. Columns named language or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        names = np.array(own.languages, object)
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            shares = np.concatenate([np.zeros((0, len(names))), *(own.shares(b["text"]) for b in slices(whole, "text"))])
            yield pd.DataFrame({"language": names[shares.argmax(axis=1)], "score": shares.max(axis=1)})

    text = F.col(text_column)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    found = docs.withColumn("language", F.when(lettered, identify(text)))
    return found.withColumns({"score": F.coalesce("language.score", F.lit(0.0)), "language": F.coalesce("language.language", F.lit(UNDETERMINED))})
