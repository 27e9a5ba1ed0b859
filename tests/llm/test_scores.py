"""Quality and toxicity models: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import quality, toxicity
from ledgerlens.llm.features import sample_texts
from ledgerlens.llm.ftrl import FtrlWeights
from ledgerlens.llm.words import WHITESPACE, char_classes, words_of

from .conftest import prose


def made_up_corpus(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up texts; half are ruined by a mark after every word."""
    rnd = random.Random(seed)
    labels = [i % 2 for i in range(n)]
    return [prose(rnd, 60) if good else prose(rnd, 60).replace(" ", "%%% ") for good in labels], labels


def test_equal_words_hash_alike_wherever_they_stand():
    texts = pa.array(["Hello wide world", None, "", "wide hello", "a" * 3_000_000 + " WORLD"])
    found = {}
    for part in words_of(texts, char_classes(WHITESPACE)):
        for i in range(len(part)):
            found[part.first_doc + i] = part.hashes[part.bounds[i]:part.bounds[i + 1]].tolist()
    assert found[3] == [found[0][1], found[0][0]]
    assert found[4][1] == found[0][2]
    assert found[1] == found[2] == []


def test_quality_on_held_out_texts():
    texts, labels = made_up_corpus(400, 1)
    model = quality.fit(pa.array(texts[:300]), np.array(labels[:300]))
    right = (model.scores(pa.array(texts[300:])) >= quality.THRESHOLD) == np.array(labels[300:], bool)
    assert right.mean() >= 0.95


def test_weights_follow_the_gradient():
    learner = FtrlWeights(3, alpha=0.5, l1=0.0)
    for _ in range(50):
        weights = learner.at(np.array([1]))
        learner.update(np.array([1]), weights, np.array([-1.0]))
    assert learner.at(np.array([1]))[0] > 0.5
    assert learner.at(slice(None))[[0, 2]].tolist() == [0.0, 0.0]


def test_toxicity_grades_and_finds_held_out_texts():
    rnd = random.Random(2)
    # Made-up texts; the toxic ones hold one to nine invented insults.
    toxic = np.array([i % 4 == 0 for i in range(800)], int)
    texts = [prose(rnd, 50) + " grumbok" * (1 + i % 3 * 4) * int(bad) + prose(rnd, 20) for i, bad in enumerate(toxic)]
    model = toxicity.fit(pa.array(texts[:600]), toxic[:600])
    exceeds = model.exceeds(pa.array(texts[600:]))
    assert (np.diff(exceeds, axis=1) <= 1e-12).all()
    assert ((exceeds[:, 0] >= model.cutoff) == toxic[600:]).mean() >= 0.97


@pytest.mark.parametrize("labelled", [[], [(1, 1), (5, 0), (5, 1), (None, 1), (8, None)]])
def test_scores_are_defined_for_odd_rows(spark, make_docs, odd_rows, labelled):
    docs = make_docs(odd_rows)
    labels = spark.createDataFrame([(i, q, q) for i, q in labelled], "doc_id bigint, quality int, toxic int")
    model = quality.train(docs, labels)
    scores = docs.select("doc_id", quality.quality_score(model, docs["text"]).alias("score")).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns
    severity = toxicity.toxicity(toxicity.train(docs, labels), docs["text"])
    assert all(0 <= r["s"]["severity"] <= 3 for r in docs.select(severity.alias("s")).collect())


def test_training_samples_are_bounded_in_bytes(make_docs):
    docs = make_docs([(i, "x" * (10 if i % 2 else 1000)) for i in range(40)] + [(1, "a"), (1, "b"), (50, None)])
    ids = docs.selectExpr("doc_id", "0 as __label").distinct()
    sample = sample_texts(docs, ids, 100, max_bytes=5500)
    lengths = [len(t or "") for t in sample["text"].to_pylist()]
    assert sum(lengths) <= 5500 and lengths.count(1000) == 5
    # One text of each id, and all the short ones.
    assert len(set(sample["doc_id"].to_pylist())) == len(lengths) == 26
    assert len(sample_texts(docs, ids, 7)) == 7
