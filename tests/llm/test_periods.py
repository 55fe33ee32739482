"""Periodic runs against a comparison of every word with the words behind it."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np

from shelfscan.llm.jobs import periodic_runs
from shelfscan.llm.periods import WaveletTree, collapse_runs

SCHEMA = "doc_id long, text string, id string, runs int"


def by_comparison(words):
    """Start, length and period of every run: a shift's longest stretch of equal words, unless a shorter shift explains it."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : end + period]
            if end > start and length >= max(24, 3 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    """A made-up text: a few passages, each repeated a broken number of times."""
    words = []
    for _ in range(rng.randrange(5)):
        root = [rng.choice(["a", "bé", "c,", "日", "A"][: rng.choice([1, 2, 5])]) for _ in range(rng.randrange(1, 40))]
        length = rng.randrange(1, 5 * len(root) + 20)
        words += (root * length)[:length]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_matches_the_comparison_of_all_shifts(spark):
    rng = random.Random(8)
    docs = [(i, repetitive_text(rng)) for i in range(400)] + [(None, "x " * 30), (3, "y " * 24), (900, None), (901, ""), (902, " \n"), (903, "z " * 23)]
    df = spark.createDataFrame([(i, t, "", 0) for i, t in docs], SCHEMA).repartition(3)
    expected = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_comparison(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        strongest = max(runs, key=lambda r: r[1] / r[2], default=None)
        expected.append((i, len(words), runs, strongest, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in collapse_runs(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(len(row[2]) for row in expected) > 300


def test_one_long_repetitive_text(spark):
    passage = " ".join(f"w{k}" for k in range(1000))
    df = spark.createDataFrame([(1, "start " + " ".join([passage] * 300) + " end", "", 0)], SCHEMA)
    row = collapse_runs(df).collect()[0]
    assert [tuple(r) for r in row.runs] == [(1, 300_000, 1000)] and row.collapsed == f"start {passage} end"


def test_report(spark):
    rows = periodic_runs(spark.createDataFrame([(1, "a " + "b " * 24 + "c", "", 0), (2, None, "", 0)], SCHEMA)).orderBy("doc_id").collect()
    nothing = sha256(b"").hexdigest()
    assert tuple(rows[1]) == (2, 0, None, None, None, None, nothing, nothing)
    assert tuple(rows[0])[:6] == (1, 1, 1, 24, 1, 24_000)
    assert tuple(rows[0])[6:] == (sha256(b"1,24,1\n").hexdigest(), sha256(b"a b c").hexdigest())


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(2)
    values = rng.permutation(500)
    lows = rng.integers(0, 500, 2000)
    highs = np.array([rng.integers(low, 501) for low in lows])
    above = rng.integers(-1, 520, 2000)
    expected = [min((v for v in values[a:b] if v > c), default=-1) for a, b, c in zip(lows, highs, above, strict=True)]
    assert WaveletTree(values).successor(lows, highs, above).tolist() == expected


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
