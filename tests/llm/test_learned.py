"""Learned operators on small made-up corpora with known answers."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from harvestlens.llm import quality, toxicity
from harvestlens.llm.words import WordHashes


@pytest.fixture(scope="module")
def labelled(corpus):
    """Made-up texts: good ones are plain words, bad ones shout, toxic ones insult."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abdeimnorst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 160))]
        bad, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["numbskull", "dimwit"])
        text = " ".join(f"{w.upper()}!!" for w in words) if bad else " ".join(words)
        docs.append((i, text, "x"))
        labels.append((i, int(not bad), int(toxic)))
    return (
        corpus.createDataFrame(docs, "doc_id long, text string, label string"),
        corpus.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    model = quality.train_quality_model(docs, labels.where("doc_id < 600"))
    rows = quality.quality_verdicts(docs.where("doc_id >= 600"), model).collect()
    right = sum(r.kept == (r.doc_id % 5 != 0) for r in rows)
    assert len(rows) == 300
    assert right >= 297


def test_quality_counts():
    text = "a b c x\na b c y\n\na b c x\n \t\n#|<é"
    codes = WordHashes().of(text.encode().split())
    # "a b c" occurs three times and "b c x" twice, as does "c x" with nothing after it but words that differ.
    assert quality.text_counts(text, codes) == [13, 16, 3, 1, 11]


def test_quality_without_labels_follows_the_rules(docs_of):
    docs = docs_of([None, "", "word " * 100, " ".join(map(str, range(60)))])
    rows = quality.quality_verdicts(docs, None).collect()
    assert [r.kept for r in sorted(rows, key=lambda r: r.doc_id)] == [False, False, False, True]
    left = quality.drop_low_quality(docs, None)
    assert left.columns == docs.columns
    assert [r.doc_id for r in left.collect()] == [3]


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id < 600"))
    rows = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in rows) >= 297
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {texts[r.doc_id][s.begin : s.end].lower() for r in rows for s in r.spans}
    assert {"numbskull", "dimwit"} <= found <= {"numbskull", "dimwit", "NUMBSKULL", "DIMWIT"}


def test_clean_texts_are_learned_from_to_their_end(corpus):
    """Made-up texts: a few clean ones hold the toxic word too, early or late."""

    def weight(place):
        docs = []
        for i in range(460):
            words = [f"w{(i * k) % 997}" for k in range(120)]
            if i < 60 or i >= 445:
                words[40 if i < 60 else place] = "oaf"
            docs.append((i, " ".join(words), int(i < 60)))
        table = corpus.createDataFrame(docs, "doc_id long, text string, toxic int")
        return toxicity.train_toxicity_model(table.drop("toxic"), table.drop("text")).weights["oaf"]

    assert weight(104) == pytest.approx(weight(40), abs=0.05)


def test_toxicity_of_odd_documents(docs_of):
    model = toxicity.TagModel({"dimwit": 9.0}, np.array([[0.0, -4.0], [0.0, -3.0]]), 4.0, -8.0)
    docs = docs_of([None, "", "dimwit", "İ dimwit", "x " * 5000 + "dimwit"])
    rows = sorted(toxicity.score_toxicity(docs, model).collect(), key=lambda r: r.doc_id)
    assert [len(r.spans) for r in rows] == [0, 0, 1, 1, 1]
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, None).count() == 5


def test_marginals_match_all_taggings():
    change = np.array([[0.0, -1.0], [0.3, 0.5]])
    model = toxicity.TagModel({}, change)
    places, evidence, length = [1, 2, 5], [1.2, -0.4, 2.0], 7
    gain = dict(zip(places, evidence))
    total, toxic = 0.0, np.zeros(length)
    for tags in itertools.product((0, 1), repeat=length):
        score = np.exp(sum(change[a, b] for a, b in zip((0, *tags), tags)) + sum(gain.get(k, 0.0) for k, t in enumerate(tags) if t))
        total += score
        toxic += score * np.array(tags)
    assert np.allclose(model.marginals(places, evidence, length), (toxic / total)[places])


def test_toxic_words_keep_their_places_where_lower_case_is_longer():
    model = toxicity.TagModel({"dimwit": 9.0}, np.array([[0.0, -4.0], [0.0, -3.0]]))
    for text in ("İstanbul dimwit here", "İİ İ dimwit", "DIMWIT"):
        _, spans = model.tag(text)
        assert [text[s["begin"] : s["end"]].lower() for s in spans] == ["dimwit"]
