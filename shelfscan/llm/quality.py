"""A text quality classifier that needs no labels.

Simple rules vote on every text: good, bad, or no opinion.  Expectation-maximisation
over the votes of the whole corpus estimates how far each rule can be trusted, and so
how likely each combination of votes means a bad text.  With these likelihoods as
labels a linear scorer is trained on hashed words and word pairs and on what the
characters of a text look like; it also judges texts on which no rule has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfscan.llm.words import SPACED, Words, blocks, mix, split, text_buffers

#: Texts that the scorer is trained on, at most.
TRAINING_TEXTS = 4000
#: A text's features are of three families: hashed words, hashed pairs of neighbouring words, and three characters in a row.
FAMILIES = 3
CELL_BITS = 18
FEATURES = FAMILIES << CELL_BITS
#: Features in fewer training texts share one weight a family, which unseen ones get too.
LEAST_TEXTS = 5
#: A character stands for its kind.  Letters and digits have one kind each, ASCII symbols their own.
_KINDS = np.arange(256) % 64
_KINDS[[*range(97, 123)]], _KINDS[[*range(65, 91)]], _KINDS[[*range(48, 58)]], _KINDS[128:] = 1, 2, 3, 1
_KINDS[[*range(33)]] = 0


def _shares(words: Words, marked: np.ndarray) -> np.ndarray:
    """Share of each text's words that are marked."""
    return np.diff(np.concatenate(([0], np.cumsum(marked)))[words.bounds]) / np.maximum(words.counts, 1)


def _totals(mask: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(mask)))


def measures(words: Words) -> np.ndarray:
    """Per text, from 0 to 1: words in capitals, words with several symbols, words of symbols only, repeated words, plain words."""
    data, sizes = words.data, words.ends - words.starts
    capital, letter = _totals((data >= 65) & (data <= 90)), _totals(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))
    capitals, letters = (total[words.ends] - total[words.starts] for total in (capital, letter))
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(rows[order]) != 0)
    # Long texts repeat more words, so their number is set against a power of the length.
    different = np.diff(_totals(new)[words.bounds]) / np.maximum(words.counts, 1) ** 0.9
    return np.stack([
        _shares(words, (capitals == letters) & (letters > 1)), _shares(words, sizes - letters >= 2), _shares(words, letters == 0),
        np.where(words.counts >= 40, 1 - np.minimum(different, 1), 0), _shares(words, (letters >= sizes - 1) & (letters > 0)),
    ], axis=1)


def votes(measured: np.ndarray) -> np.ndarray:
    """The rules' votes: one row a text, one column a rule; 1 good, -1 bad, 0 no opinion."""
    capitals, symbols, bars, repeats, plain = measured.T
    prose = (plain >= 0.85) & (capitals < 0.1) & (repeats < 0.6)
    bad = np.stack([capitals >= 0.3, symbols >= 0.3, bars >= 0.2, repeats >= 0.7, plain < 0.5], axis=1)
    found = -bad.astype(np.int64)
    found[prose, 4] = 1
    return found


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each combination of votes means a bad text, by expectation-maximisation over all texts' votes."""
    rules, bad = patterns.shape[1], np.clip(0.5 - 0.4 * np.sign(patterns.sum(axis=1)), 0.1, 0.9)
    for _ in range(100):
        share = np.clip((counts @ bad + 1) / (counts.sum() + 2), 0.001, 0.999)
        chance = np.log(np.stack([1 - np.full(len(bad), share), np.full(len(bad), share)]))
        for state, weight in enumerate((counts * (1 - bad), counts * bad)):
            for r in range(rules):
                seen = np.array([weight[patterns[:, r] == v].sum() + (2 if v == (1, -1)[state] else 1) for v in (-1, 0, 1)])
                chance[state] += np.log(seen / seen.sum())[patterns[:, r] + 1]
        bad = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -30, 30)))
    return bad


def _hashed(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of fingerprints, each once a text, and their texts."""
    return np.divmod(np.unique((rows << CELL_BITS) | (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)), 1 << CELL_BITS)[::-1]


def _features(words: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of some texts: cell, text and value.

    Values are shares of a text's words or characters.  A word that is repeated counts
    once, or one common word, repeated all over a text, would make it a good one.
    """
    texts = np.arange(len(bounds) - 1)
    owner = np.repeat(texts, words.counts)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(words.hashes[inner] * np.uint64(3) + words.hashes[inner + 1])
    kinds = _KINDS[words.data]
    threes = (kinds[:-2] << 12) | (kinds[1:-1] << 6) | kinds[2:] if len(kinds) > 2 else np.empty(0, np.int64)
    rows = np.repeat(texts, np.diff(bounds))[: len(threes)]
    inside = np.arange(len(threes)) + 3 <= bounds[rows + 1]
    families = [(*_hashed(words.hashes, owner), words.counts), (*_hashed(pairs, owner[inner]), words.counts),
                (threes[inside], rows[inside], np.diff(bounds) - 2)]
    found = [((f << CELL_BITS) | cells, rows, 1 / sizes[rows]) for f, (cells, rows, sizes) in enumerate(families)]
    cells, rows, values = (np.concatenate(part) for part in zip(*found, strict=True))
    return cells, rows, values


@dataclass
class Scorer:
    """Weights of the features and of each measure's tenths."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    tenths: np.ndarray = field(default_factory=lambda: np.zeros((5, 11)))
    bias: float = 1.0

    def _sum(self, mean: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(mean + self.tenths[np.arange(5), levels].sum(axis=1) + self.bias, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality from 0 to 1; texts without words get 0."""
        words, bounds = split(texts, SPACED), text_buffers(texts)[1]
        cells, rows, values = _features(words, bounds)
        found = np.bincount(rows, self.weights[cells] * values, len(texts))
        return np.where(words.counts > 0, self._sum(found, _tenths(measures(words))), 0.0)


def _tenths(measured: np.ndarray) -> np.ndarray:
    return (measured * 10).astype(np.int64)


def train(texts: pa.Array, good: np.ndarray) -> Scorer:
    """Logistic regression on likelihoods as labels, by gradient steps scaled by each weight's own history."""
    n, keys, values, measured = len(texts), [], [], []
    for start in range(0, n, 100):  # only distinct features and their values are kept
        few = texts.slice(start, 100)
        words = split(few, SPACED)
        cells, rows, value = _features(words, text_buffers(few)[1])
        key, place = np.unique((rows + start) * FEATURES + cells, return_inverse=True)
        keys, values, measured = [*keys, key], [*values, np.bincount(place, value)], [*measured, measures(words)]
    cells = np.concatenate([key % FEATURES for key in keys], dtype=np.int32, casting="unsafe")
    rows = np.concatenate([key // FEATURES for key in keys], dtype=np.int32, casting="unsafe")
    value = np.concatenate(values)
    del keys, values
    own = np.arange(FEATURES, dtype=np.int32)
    shared = np.where(np.bincount(cells, minlength=FEATURES) >= LEAST_TEXTS, own, own >> CELL_BITS << CELL_BITS)
    cells = shared[cells]
    levels, scorer = _tenths(np.concatenate(measured)), Scorer()
    speed, speed_tenths = np.full(FEATURES, 1e-9), np.full((5, 11), 1e-9)
    for _ in range(60):
        error = good - scorer._sum(np.bincount(rows, scorer.weights[cells] * value, n), levels)
        slope = np.bincount(cells, error[rows] * value, FEATURES)
        speed += slope**2
        scorer.weights += slope / np.sqrt(speed)
        slope = np.stack([np.bincount(level, error, 11) for level in levels.T])
        speed_tenths += slope**2
        scorer.tenths += 0.3 * slope / np.sqrt(speed_tenths)
    scorer.weights = scorer.weights[shared]
    return scorer


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Scorer:
    """Learn from the votes on all texts of ``docs``; the scorer from up to 4,000 of them, chosen by a hash of their ids.

    Where ids repeat, any 4,000 of the rows with the chosen ids are taken.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.record_batch({"votes": pa.array(votes(measures(split(block["text"], SPACED))).tolist(), pa.list_(pa.int32()))})

    found = texts.select("text").mapInArrow(vote, "votes array<int>").groupBy("votes").count().collect()
    if not found:
        return Scorer()
    patterns = np.array([r["votes"] for r in found])
    bad = dict(zip(map(tuple, patterns.tolist()), estimate(patterns, np.array([r["count"] for r in found], float)).tolist(), strict=True))
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS).distinct()
    sample = texts.join(F.broadcast(chosen), "id").select("text").limit(TRAINING_TEXTS).toArrow()["text"].combine_chunks()
    voted = [v for i in range(0, len(sample), 100) for v in votes(measures(split(sample.slice(i, 100), SPACED))).tolist()]
    return train(sample, np.array([1 - bad.get(tuple(v), 0.5) for v in voted]))


def score_quality(docs: DataFrame, scorer: Scorer, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """All rows and columns of ``docs`` with the quality (0 to 1) of each whole text; a column of that name is replaced.

    Null texts and texts without words get 0.
    """
    kept = docs.drop(score_column)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(shared.value.score(block[text_column]))],
                                             [*block.schema.names, score_column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(score_column, DoubleType())]))
