"""Content-defined chunks, and the comparison with edited and following texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from shelfscan.llm import fingerprints as fp


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdeéfghij", k=rng.randrange(1, 9))) for _ in range(n))


def test_chunks_follow_the_rules_and_the_text():
    rng = random.Random(2)
    texts = [made_up(rng, 400), "", "a" * 3000, "x", made_up(rng, 5), "ab" * 500 + made_up(rng, 90)]
    data, bounds = fp.text_buffers(pa.array(texts))
    cuts = fp.cut_points(data, bounds)
    assert set(bounds[1:].tolist()) - {0} <= set(cuts)
    sizes = np.diff([0, *cuts])
    assert sizes.max() <= fp.MOST and all(s >= fp.LEAST or c in bounds for s, c in zip(sizes, cuts, strict=True))
    alone = [fp.fingerprints(pa.array([t]))[0].tobytes() for t in texts]
    assert alone == [p.tobytes() for p in fp.fingerprints(pa.array(texts))]  # whatever stands around a text
    moved, own = fp.fingerprints(pa.array(["new start " + texts[0], texts[0]]))
    assert fp.containment(own, moved) > 0.95


def test_every_document_meets_the_next(spark):
    rng = random.Random(4)
    docs = [(i * 7 - 50, made_up(rng, rng.choice([0, 3, 50, 900]))) for i in range(200)] + [(10**15, None), (None, made_up(rng, 60))]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, run string").repartition(6)
    got = {r.doc_id: r for r in fp.compare_with_edited(df).collect()}
    ordered = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
    assert len(got) == len(docs)
    for k, (i, text) in enumerate(ordered):
        text, after = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == fp.fingerprints(pa.array([edited]))[0].tobytes().hex()
        if len(text) > 1000:
            assert got[i].near_edited > 0.55 > 0.1 > got[i].near_next


def test_small_tables(spark):
    schema = "doc_id long, text string"
    assert fp.compare_with_edited(spark.createDataFrame([], schema)).count() == 0
    one = fp.compare_with_edited(spark.createDataFrame([(1, "abcd efgh")], schema)).first()
    assert (one.n_chars, one.near_next, one.edited_sha256) == (9, 1.0, hashlib.sha256(b"abcd efab").hexdigest())
    assert fp.compare_with_edited(spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], schema)).count() == 3
