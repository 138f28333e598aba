"""Token counts, sampled segmentations and vector links against libraries and plain numpy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from airlint.llm.sentencepiece_sampling import decode, sample_segmentations
from airlint.llm.token_counts import count_tokens
from airlint.llm.unigram import Lattice, Vocabulary, default_model
from airlint.llm.vector_dedup import similar_vectors

TEXTS = [None, "", " ", "to the", "Hello,  wörld!\n\nA line\twith 漢字 and \U0001f600.", "x" * 3000, "the " * 2000, "ends with blank ", "the same", "the same"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_counts_equal_those_of_a_tokenizer(docs, vocabulary):
    own = vocabulary
    pieces = [("<unk>", 0.0), *((own.pieces[i], float(own.scores[i])) for i in own.ordinary), *((own.pieces[i], -1e4) for i in own.bytes_)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    want = {i: sum(len(tokenizer.encode(u).ids) for u in own.units(t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, default_model()).collect()} == want


def test_segmentations_are_distinct_and_decode_to_the_text(docs, vocabulary):
    rows = sample_segmentations(docs, default_model(), samples=4).collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        assert len({tuple(r.ids) for r in own}) == len(own) == (4 if text and text.strip() else len(own)) >= 1
        assert all(r.exact and decode(vocabulary, np.array(r.ids, int)) == (text or "") for r in own)
    again = sample_segmentations(docs.repartition(3), default_model(), samples=4).collect()
    key = lambda r: (r.doc_id, r["sample"])
    assert sorted(again, key=key) == sorted(rows, key=key)


def test_each_sample_tells_if_it_decodes_to_the_text(spark, tmp_path):
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, kind in (("<unk>", "UNKNOWN"), ("<s>", "CONTROL"), ("</s>", "CONTROL"), ("▁", "NORMAL"), ("a", "NORMAL"), ("ab", "NORMAL")):
        model.pieces.add(piece=piece, score=-1.0, type=model.SentencePiece.Type.Value(kind))
    (tmp_path / "small.model").write_bytes(model.SerializeToString())
    docs = spark.range(20).selectExpr("id as doc_id", "'abab' as text")
    rows = sample_segmentations(docs, str(tmp_path / "small.model"), samples=4).collect()
    assert len(rows) == 80
    assert all(r.exact == (0 not in r.ids) for r in rows)
    assert {r.exact for r in rows} == {True, False}


@pytest.fixture(params=[(True, True), (False, True), (True, False), (False, False)])
def normalising_model(vocabulary, tmp_path, request):
    """A unigram model whose normaliser folds characters, with and without a blank in front and byte pieces."""
    led, with_bytes = request.param
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, with_bytes
    kind = model.SentencePiece.Type.Value
    model.pieces.add(piece="<unk>", score=0, type=kind("UNKNOWN"))
    for i in vocabulary.bytes_ if with_bytes else []:
        model.pieces.add(piece=vocabulary.pieces[i], score=0, type=kind("BYTE"))
    random = np.random.default_rng(5)
    for i in vocabulary.ordinary[:6000]:
        model.pieces.add(piece=vocabulary.pieces[i], score=-random.uniform(4, 12), type=kind("NORMAL"))
    for letter in "▁abcdefghijklmnopqrstuvwxyz":
        if letter not in vocabulary.pieces[vocabulary.ordinary[0] : vocabulary.ordinary[6000]]:
            model.pieces.add(piece=letter, score=-random.uniform(12, 14), type=kind("NORMAL"))
    model.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=led).serialized_normalizer_spec())
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "unigram.model")


def test_texts_are_normalised_as_the_model_says(spark, normalising_model):
    texts = [*TEXTS, "  Ｆｕｌｌ width  ﬁgures\tand\r\n tabs  ", "e\u0301te\u0301", "\u200b", "a\u3000b", "½ ™ ①", "漢字漢字 漢"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, own = SentencePieceProcessor(model_file=normalising_model), Vocabulary.load(normalising_model)
    want = {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, normalising_model).collect()} == want
    for r in sample_segmentations(docs, normalising_model).collect():
        assert r.exact == (own.unknown not in r.ids)
        if r.exact:
            assert decode(own, np.array(r.ids, int)) == tokenizer.normalize(texts[r.doc_id] or "").replace("▁", " ")[own.led :]


def test_pieces_are_the_same_by_length_and_by_automaton(vocabulary):
    units = [u for t in TEXTS for u in vocabulary.units(t or "")]
    edges = [Lattice(vocabulary, units, by_length) for by_length in (False, True)]
    one, other = (set(zip(e.start.tolist(), e.end.tolist(), e.piece.tolist())) for e in edges)
    assert one == other and len(one) == len(edges[0].start) == len(edges[1].start)


def test_samples_follow_the_probabilities_without_replacement(spark, vocabulary):
    n = 8000
    docs = spark.range(n).selectExpr("id as doc_id", "'to the' as text")
    rows = sample_segmentations(docs, default_model(), sharpness=0.5).collect()
    chance = {tuple(r.ids): math.exp(r.log_probability) for r in rows}
    got = {s: Counter(tuple(r.ids) for r in rows if r["sample"] == s) for s in (1, 2)}
    for ids, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        for want, count in ((p, got[1][ids]), (second, got[2][ids])):
            assert abs(count - n * want) < 5 * math.sqrt(n * want) + 5


def test_lattice_chances_sum_up_to_one(vocabulary):
    edges, begin, log_p = Lattice(vocabulary, ["▁the", "▁漢x", "▁"]).chances()
    sums = [np.exp(log_p[a:b]).sum() for a, b in zip(begin[:-1], begin[1:]) if b > a]
    assert sums == pytest.approx([1.0] * len(sums))


def test_vectors_link_as_in_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    rows = [(i, [float(x) for x in centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0, 0.1, 0.2, 1])], int(rng.integers(3)))
            for i in range(900)]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, kept string")
    n, root = Counter(), {r[0]: r[0] for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    fine = [(i, np.array(v), s) for i, v, s in rows if s is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for k, (i, v, s) in enumerate(fine):
        for j, w, t in fine[:k]:
            if s == t and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                n.update((i, j))
                low, high = sorted((top(i), top(j)))
                root[high] = low
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table, block=64).collect()}
    assert got == {i: (n[i], top(i), top(i) == i) for i in root}
    assert similar_vectors(table.limit(0)).count() == 0


def test_links_along_the_line_between_centroids_are_found(spark):
    angles = np.linspace(0, math.pi / 2, 300)
    rows = [(i, [math.cos(a), math.sin(a)] + [0.0] * 254, 1) for i, a in enumerate(angles)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    near = np.cos(angles[:, None] - angles) >= 0.98
    assert {r.vec_id: r.n_links for r in similar_vectors(table).collect()} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
