"""Draws the documents of a corpus that look most like a target collection.

Both sides are counted as bags of hashed n-grams.  A document's weight is the mean logarithm of how much
commoner its n-grams' buckets are in the target than in the corpus.  Gumbel noise on top of
the weights turns "take the highest" into sampling without replacement by importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.steps import saved
from shelfscan.llm.words import blocks

#: Everything but a-z, digits and non-ASCII characters stands between words (after lower-casing).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Cells that n-grams are hashed to.
BUCKETS = 10_000


def hashed_ngrams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, the row of each, and how many words each row has.

    Every distinct run is hashed once: a run is its beginning, one word shorter, and a last word.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    encoded = words.filter(real).dictionary_encode()
    rows = rows.filter(real).to_numpy(zero_copy_only=False)
    last = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spellings = [word.encode() for word in encoded.dictionary.to_pylist()]

    runs, crcs, run_rows = last, [zlib.crc32(word) for word in spellings], rows
    found = [_take(crcs, runs, buckets)]
    found_rows = [rows]
    for size in range(2, longest + 1):
        starts = max(len(rows) - size + 1, 0)
        whole = run_rows[:starts] == rows[size - 1 :]  # both ends in one text
        pairs = (runs[:starts] * len(spellings) + last[size - 1 :])[whole]
        distinct = pa.array(pairs).dictionary_encode()
        begins, ends = np.divmod(distinct.dictionary.to_numpy(), max(len(spellings), 1))
        crcs = [zlib.crc32(b" " + spellings[end], crcs[begin]) for begin, end in zip(begins.tolist(), ends.tolist(), strict=True)]
        runs = np.full(starts, -1, dtype=np.int64)
        runs[whole] = distinct.indices.to_numpy(zero_copy_only=False)
        run_rows = np.where(whole, rows[:starts], -1)
        found.append(_take(crcs, runs[whole], buckets))
        found_rows.append(run_rows[whole])
    return np.concatenate(found), np.concatenate(found_rows), np.bincount(rows, minlength=len(texts))


def _take(crcs: list[int], runs: np.ndarray, buckets: int) -> np.ndarray:
    return (np.array(crcs, dtype=np.int64) % buckets)[runs]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of a whole ``text`` column fall in each bucket.  Only these ``buckets`` numbers leave Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for block in blocks(batches, "text"):
            total += np.bincount(hashed_ngrams(block["text"], longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    result = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm, in thousandths, of its share in the target over its share in the corpus (one is added to every count)."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             seed: int = 2024, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``least_words`` words, by likeness to the target's texts.

    Returns one row per input row: the id, ``n_features`` (runs of 1 to ``longest`` words,
    repeats counted), ``weight`` (floored mean gain of those, 0 without any), ``score``
    (weight plus noise that only the seed and the id decide) and ``rank`` (1 for the
    highest score, ties to the smaller id; null if not drawn).

    Null and empty texts have no words.  A row without an id has no score and isn't drawn or
    counted.  Repeated ids are ranked one by one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts, longest, buckets),
                         bucket_counts(target.select(F.col(text_column).alias("text")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            cells, rows, n_words = hashed_ngrams(block["text"], longest, buckets)
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(len(block) + 1))
            sums = np.diff(np.concatenate(([0], np.cumsum(gains[cells[order]])))[ends])
            n_features = np.diff(ends)
            yield pa.record_batch({"id": block["id"], "n_words": pa.array(n_words, pa.int64()), "n_features": pa.array(n_features, pa.int64()),
                                   "weight": pa.array(sums // np.maximum(n_features, 1), pa.int64())})

    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    return _ranked(scored, F.col("score").isNotNull() & (F.col("n_words") >= least_words), percent).select(
        F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """Number the drawn rows by falling score, without sorting them in one task.

    Scores are whole thousandths of logarithms, so there are at most some 100,000
    different ones however many rows there are: their counts tell where each score's
    rows begin.  The noise spreads even equal weights: no score has more than
    about one row in 2,500.
    """
    falling = Window.orderBy(F.desc("score"))
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    starts = counts.select(
        "score", (F.sum("n").over(falling) - F.col("n")).alias("before"),
        F.expr(f"{percent} * sum(n) OVER () div 100").alias("drawn")).where("before < drawn")
    placed = scored.withColumn("able", eligible).join(F.broadcast(starts), "score", "left")
    within = Window.partitionBy("score").orderBy("id", "weight", "n_features")
    place = F.col("before") + F.row_number().over(within)
    columns = ["id", "n_features", "weight", "score"]
    able = F.col("able") & F.col("before").isNotNull()
    return placed.where(able).select(*columns, F.when(place <= F.col("drawn"), place).alias("rank")).union(
        placed.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
