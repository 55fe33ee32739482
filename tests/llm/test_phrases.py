"""Phrase and proximity search against plain scans of the word lists."""

from __future__ import annotations

import random
import re

import pytest

from shelfscan.llm import phrases

SCHEMA = "doc_id long, text string, hits string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scan(text, items, size):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        query = words(item)
        k = min(size, len(query))
        for a in range(len(query) - k + 1) if k else []:
            for b in range(len(own) - k + 1):
                if own[b : b + k] == query[a : a + k]:
                    hit.update(range(b, b + k))
                    found |= {str(name)} if name is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)  # made-up texts of few different words
    docs = [(i, " ".join(rng.choices(["A", "b,", "Cé", "d.\n", "e-f"], k=rng.choice([0, 1, 4, 40, 200])))) for i in range(120)]
    docs += [(None, docs[4][1]), (4, docs[4][1]), (500, None), (501, "..."), (502, "rare words " * 3000 + docs[9][1])]
    items = [(i, " ".join(rng.choices(["a", "B", "cé", "d", "e f"], k=k))) for i, k in enumerate([0, 1, 3, 4, 5, 6, 8, 9])]
    return docs, [*items, (None, "rare words rare"), (3, "rare rare"), (10, None)]


@pytest.mark.parametrize("block", [500_000, 7])
def test_passages_match_a_scan(spark, scratch, monkeypatch, texts, block):
    docs, items = texts
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    index = phrases.build_index(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(3), f"{scratch}/index")
    found = phrases.find_copied_passages(index, spark.createDataFrame(items, "item_id long, text string"), passage=4)
    got = sorted(((r.id, r.n_words, sum(h.last - h.first for h in r.hits), r.items) for r in found.collect()), key=str)
    assert got == sorted(((i, *by_scan(t, items, 4)) for i, t in docs), key=str)


def test_words_near_each_other(spark, scratch):
    df = spark.createDataFrame([(1, "one x two x x x three", ""), (2, "two one three", ""), (3, "one two", ""), (4, "three", "")], SCHEMA)
    index = phrases.build_index(df.coalesce(1), f"{scratch}/index")
    assert {r.id for r in phrases.find_near(index, "One two THREE", 2).collect()} == {2}
    assert {r.id for r in phrases.find_near(index, "one two three", 6).collect()} == {1, 2}
    assert phrases.find_near(index, "absent one", 6).count() == 0


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "item_id long, text string")
    index = phrases.build_index(spark.createDataFrame([], SCHEMA), f"{scratch}/index")
    assert phrases.find_copied_passages(index, none).count() == 0
    some = phrases.build_index(spark.createDataFrame([(1, "a b", "")], SCHEMA), f"{scratch}/some")
    assert [tuple(r) for r in phrases.find_copied_passages(some, none).collect()] == [(1, 2, [], [])]
