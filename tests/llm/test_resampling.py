"""Importance resampling against plain counting in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from shelfscan.llm.resampling import resample

SCHEMA = "doc_id long, text string, id string, score int"


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def by_counting(docs, target, percent, longest, least_words):
    s, t = [0] * 50, [0] * 50
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for bucket in features(text, longest)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 50) / ((s[b] + 1) * (sum(t) + 50)))) for b in range(50)]
    rows, able = [], []
    for doc_id, text in docs:
        n_words, found = features(text, longest)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            if n_words >= least_words:
                able.append((-score, doc_id))
        rows.append((doc_id, len(found), weight, score))
    drawn = sorted(able)[: percent * len(able) // 100]
    return sorted(((*row, drawn.index((-row[3], row[0])) + 1 if row[3] is not None and (-row[3], row[0]) in drawn else None)
                   for row in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_counting(spark, longest):
    # Made-up texts over a small vocabulary, with odd separators, and ids with gaps.
    rng = random.Random(3)
    vocabulary = ["Apple", "pear", "ÄPFEL", "x1", "9", "fig", "kiwi", "日本", "PLUM"]

    def text():
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\x00", "-", "\n\n"]) for _ in range(rng.choice([0, 1, 4, 30])))

    docs = [(i * 7, text()) for i in range(300)] + [(None, "fig fig fig fig fig"), (9_001, None), (9_002, ""), (9_003, " --- ")]
    target = [text() for _ in range(20)] + [None, "fig fig fig"]
    df = spark.createDataFrame([(i, x, "", 0) for i, x in docs], SCHEMA).repartition(4)
    got = resample(df, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, longest=longest,
                   least_words=4, seed=7, buckets=50)
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_counting(docs, target, 30, longest, 4)


def test_equal_scores_go_to_the_smaller_id_and_repeated_rows_are_ranked_one_by_one(spark):
    docs = [(5, "a b c", "", 0)] * 4
    got = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([("a",)], "text string"), percent=50, least_words=1)
    assert sorted((r["rank"] or 0) for r in got.collect()) == [0, 0, 1, 2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    assert resample(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), none, percent=100, least_words=1).collect()[0]["rank"] == 1


def test_prefers_texts_like_the_target(spark):
    docs = [(i, ("fruit tree leaf " if i % 2 else "bank loan rate ") * 10, "", 0) for i in range(400)]
    target = spark.createDataFrame([("leaf of a fruit tree",)] * 50, "text string")
    drawn = resample(spark.createDataFrame(docs, SCHEMA), target).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r.doc_id % 2 for r in drawn) >= 36
