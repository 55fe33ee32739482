"""The quality classifier: trust in the rules, hashed words, and stored labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfscan.llm import quality


def test_rules_are_trusted_by_how_often_they_are_right():
    rng = np.random.default_rng(2)  # made-up votes: the last rule is right in half of all cases only
    bad = rng.random(20_000) < 0.3
    right = rng.random((20_000, 5)) < [0.95, 0.9, 0.9, 0.85, 0.5]
    votes = np.where(right == bad[:, None], -1, 1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality.estimate(patterns, counts.astype(float))
    exact = np.array([bad[place.ravel() == i].mean() for i in range(len(patterns))])
    assert np.average(np.abs(found - exact), weights=counts) < 0.03


def test_words_of_one_shape_are_told_apart():
    rng = np.random.default_rng(3)  # made-up words of four small letters, so only the words themselves differ
    words = np.array(["".join(w) for w in rng.choice(list("abcdefgh"), (60, 4))])
    good = np.arange(600) % 2
    texts = pa.array([" ".join(words[rng.integers(0, 30, 40) + 30 * g]) for g in good])
    scorer = quality.train(texts.slice(0, 400), good[:400].astype(float))
    assert ((scorer.score(texts.slice(400)) >= 0.5) == good[400:]).mean() > 0.95


def test_a_good_word_all_over_a_text_does_not_make_it_good():
    prose = "the bird sat on the wall and the cat looked up at it from below for an hour "
    texts = pa.array([f"{prose} day {i}" if i % 2 else f"zq{i % 7} " * 50 for i in range(200)])
    scorer = quality.train(texts, np.arange(200) % 2 * 1.0)
    assert scorer.score(pa.array(["the " * 200]))[0] < scorer.score(pa.array([prose]))[0]


def test_stored_documents_agree_with_their_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    found = quality.score_quality(docs, quality.fit(docs)).join(labels, "doc_id").where("quality is not null")
    right = found.selectExpr("avg(int((quality_score >= 0.5) = (quality = 1))) as share").first().share
    assert right > 0.97
