"""Token counts of texts under a unigram piece vocabulary, without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.llm.unigram import Lattice, Vocabulary

_REMEMBERED = 1_000_000


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and n_tokens.

    An automaton over the vocabulary lists all pieces in a text, and dynamic programming
    carries the best score and its number of pieces from character to character. Scores
    start anew at every word, so a text counts as many tokens as its words, however long it
    is. Texts are normalised as the model says. Null and empty texts count 0. Repeated ids and null ids stay separate rows; other
    columns are ignored. The model file is read by the driver alone.

    Counts of words are remembered within a task, for up to a million words at a time.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        own = vocabulary.value
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                units = [own.units(t or "") for t in texts.iloc[start : start + 256]]
                if len(known) > _REMEMBERED:
                    known.clear()
                new = list({u for us in units for u in us} - known.keys())
                if new:
                    known.update(zip(new, Lattice(own, new).fewest_pieces().tolist()))
                counts += [sum(map(known.__getitem__, us)) for us in units]
            yield pd.Series(counts, dtype="int64")

    return docs.select(F.col(id_column).alias("doc_id"), n_tokens(text_column).alias("n_tokens"))
