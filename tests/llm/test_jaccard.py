"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from shelfscan.llm import jaccard


def by_pairs(docs, shingle=4, percent=85):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(shingle, len(words))
        sets[i] = {tuple(words[a : a + k]) for a in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("held", "rule"), [(4_000_000, {}), (500, {}), (500, {"shingle": 5, "percent": 80})])
def test_groups_match_all_pairs(spark, monkeypatch, held, rule):
    monkeypatch.setattr(jaccard, "HELD_ENTRIES", held)
    rng = random.Random(7)  # made-up texts: families that drift apart word by word, so that links form chains
    docs = [(1000, None), (1001, " \n"), (1002, "One two"), (1003, "one TWO"), (1004, "one two three")]
    common = " ".join(f"common{k}" for k in range(30))
    for family in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 40, 150]))]
        for _ in range(12):
            docs.append((len(docs) * 37 % 997, " ".join(words) + (f" {common}" if family % 3 == 0 else "")))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(300)}"
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(df, **rule).collect()}
    assert got == by_pairs(docs, **rule)
    assert len({c for _, c in got.values()}) < len(docs) - 30


def test_tasks_that_settle_in_many_parts_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "HELD_ENTRIES", 60)
    verified = []
    links = jaccard.links
    monkeypatch.setattr(jaccard, "links", lambda texts, pairs, *rule: verified.append(pairs) or links(texts, pairs, *rule))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        rng = random.Random(12)  # made-up texts: many equal ones, and near copies of them
        base = [[f"w{rng.randrange(60)}" for _ in range(45)] for _ in range(6)]
        docs = []
        for i in rng.sample(range(1000), 120):
            words = list(rng.choice(base))
            if rng.random() < 0.4:
                words[rng.randrange(45)] = "x"
            docs.append((i, " ".join(words)))
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(df).collect()}
        pairs = [tuple(sorted(r)) for each in verified for r in each.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    assert got == by_pairs(docs)
    assert pairs and len(pairs) == len(set(pairs))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert jaccard.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e"), (5, "a b c d e"), (5, "a b c d e"), (9, "A b c d e")]
    got = jaccard.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(5, 2, 5), (5, 2, 5), (9, 2, 5), (None, 2, None)]
