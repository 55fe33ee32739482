"""The toxicity model: marginals against all state sequences, and held-out accuracy."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from shelfscan.llm import toxicity
from shelfscan.llm.words import ALNUM_FOLDED, split

SCHEMA = "doc_id long, text string, score string"


def test_marginals_equal_the_sum_over_all_state_sequences():
    rng = np.random.default_rng(0)
    place, weights, moves = np.array([0, 1, 2, 3, 0, 0, 1]), rng.normal(size=7), rng.normal(size=(2, 2))
    got, pairs = toxicity.marginals(weights, place, moves)
    want, want_pairs, total = np.zeros(7), np.zeros((2, 2)), 0.0
    for states in itertools.product((0, 1), repeat=7):
        steps = [(states[i - 1], states[i]) for i in range(7) if place[i]]
        mass = np.exp(weights @ states + sum(moves[s] for s in steps))
        total += mass
        want += mass * np.array(states)
        for s in steps:
            want_pairs[s] += mass
    assert np.allclose(got, want / total) and np.allclose(pairs, want_pairs / total)


def test_unseen_texts_are_told_apart_and_spans_found(spark):
    rng = random.Random(1)  # made-up texts; "vile" and "rotten" stand for insults
    def text(toxic):
        words = [f"é{rng.randrange(500)}" for _ in range(rng.randrange(20, 80))]
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(["vile", "Rotten"])
        return " ".join(words)
    docs = [(i, text(i % 4 == 0), "x") for i in range(800)]
    df = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(2000, None), (2001, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(df, labels)
    odd = spark.createDataFrame([(None, None, ""), (-1, "", ""), (-1, "...\n", ""), (-2, "fine " * 50_000, "")], SCHEMA)
    got = toxicity.score_texts(df.where("doc_id >= 600").union(odd), model).collect()
    assert len(got) == 204 and all(r.score < 0.5 for r in got if (r.doc_id or -1) < 0)
    texts = {i: t for i, t, _ in docs}
    seen = [r for r in got if (r.doc_id or -1) >= 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in seen]) > 0.95
    found = {w for r in seen for s in r.spans for w in texts[r.doc_id][s.start : s.end].split()}
    assert {"vile", "Rotten"} <= found


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = toxicity.fit_on_labels(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_texts(none, model).count() == 0
    assert toxicity.score_texts(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first().score < 0.5


def test_unseen_forms_of_toxic_words_weigh_more_than_unseen_clean_words():
    rng = random.Random(4)  # made-up texts; "snarkl..." stands for insults
    def text(toxic):
        words = [f"{rng.choice('abcdefg')}on{rng.randrange(300)}" for _ in range(40)]
        return " ".join([*words[:20], *([f"snarkl{rng.randrange(12)}x"] if toxic else []), *words[20:]])
    toxic = np.arange(1200) % 2
    model = toxicity.fit(pa.array([text(t) for t in toxic]), toxic, 0.5)
    words = split(pa.array(["snarkl77x bon977"]), ALNUM_FOLDED)
    insult, clean = toxicity._weights(model.words, toxicity._cells(words, np.zeros(2, int)))
    assert insult > clean + 2
