"""Languages on texts of made-up languages, each with words and letters of its own."""

from __future__ import annotations

import random

from airlint.llm.language_id import UNDETERMINED, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SOUNDS = {"aa": ["ti", "on", "the", "sh"], "bb": ["ü", "ung", "sch", "on"], "cc": ["é", "que", "eau", "sh"]}


def made_up(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(list(SOUNDS))
        words = ["".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(6, 200))]
        text = " ".join(words)
        out.append((i, text.upper() if i % 9 == 0 else text, lang, "x"))
    return out


def test_held_out_texts_get_their_language(spark):
    model = learn_languages(spark.createDataFrame([*made_up(1, 300), (1, None, "aa", ""), (None, "", None, ""), (7, "the", None, "")], SCHEMA))
    assert model.languages == sorted(SOUNDS)
    rows = made_up(2, 300)
    found = identify_languages(spark.createDataFrame(rows, SCHEMA).repartition(3), model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang == r.language for r in found) >= 0.98 * len(rows)

    # All of a text counts, so a long end in another language decides.
    first, rest = rows[0], next(r for r in rows if r[2] != rows[0][2])
    mixed = spark.createDataFrame([(1, first[1][:300] + " " + (rest[1].lower() + " ") * 50, "", "")], SCHEMA)
    assert identify_languages(mixed, model).first().language == rest[2]


def test_texts_without_letters_and_nothing_to_learn(spark):
    odd = spark.createDataFrame([(1, None, "aa", ""), (1, "", "aa", ""), (None, "12 – 34 …!", "aa", ""), (2, "б", "aa", "")], SCHEMA)
    model = learn_languages(spark.createDataFrame(made_up(1, 40), SCHEMA))
    assert [(r.language == UNDETERMINED, r.score == 0) for r in identify_languages(odd, model).orderBy("text").collect()] == [(True, True)] * 3 + [(False, False)]
    nothing = odd.limit(0)
    assert identify_languages(nothing, model).collect() == []
    assert {r.language for r in identify_languages(odd, learn_languages(nothing)).collect()} == {UNDETERMINED}


def test_learning_again_gives_the_same_model(spark):
    docs = spark.createDataFrame(made_up(1, 60), SCHEMA)
    one, two = (identify_languages(docs, learn_languages(d)).orderBy("doc_id").collect() for d in (docs, docs.repartition(5)))
    assert one == two
