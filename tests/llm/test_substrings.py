"""Repeated-substring removal against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

from shelfscan.llm.substrings import remove_repeated_substrings

SCHEMA = "doc_id long, text string, id string, seen int"


def by_dictionary(docs, size):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first: dict = {}
    for i, own in words:
        for a in range(len(own) - size + 1):
            key = tuple(own[a : a + size])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    result = []
    for i, own in words:
        gone = set()
        for a in range(len(own) - size + 1):
            if i is not None and first[tuple(own[a : a + size])] < i:
                gone.update(range(a, a + size))
        result.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(result, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_matches_a_dictionary_of_windows(spark):
    # Made-up texts: few different words, so that windows repeat within and across documents.
    rng = random.Random(5)
    docs = [(rng.randrange(10**12), " ".join(rng.choice("aé b c d ee").strip() or "x" for _ in range(rng.choice([0, 3, 12, 13, 60, 400]))))
            for _ in range(150)]
    docs += [(None, docs[3][1]), (7, None), (8, ""), (9, " \t\n"), (10, docs[5][1]), (10, docs[5][1]), (2**62, docs[4][1] + " end")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(5)
    for size in (4, 13):
        assert rows_of(remove_repeated_substrings(df, window=size)) == by_dictionary(docs, size)


def test_one_text_in_most_rows_and_a_very_long_text(spark):
    same = " ".join(f"w{k}" for k in range(40))
    long = " ".join(f"v{k}" for k in range(400_000)) + " " + same
    docs = [(i, same) for i in range(500)] + [(1000, long)]
    got = remove_repeated_substrings(spark.createDataFrame([(i, t, "", 0) for i, t in docs], SCHEMA))
    removed = {r.doc_id: r.n_removed for r in got.collect()}
    assert removed == {0: 0} | dict.fromkeys([*range(1, 500), 1000], 40)


def test_empty_table(spark):
    got = remove_repeated_substrings(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"] and got.count() == 0
