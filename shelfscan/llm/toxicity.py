"""Toxic spans and toxicity scores of texts, from a linear-chain conditional random field.

The field has two states a word, clean and toxic.  It sees a word's spelling, beginning,
end and shape and its neighbours.  It learns from tokens: in texts
labelled as toxic, the words that are much commoner there than in clean texts count as
toxic.  Forward-backward marginals then tag the words of any text, and a text's score
comes from its marginals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import ALNUM_FOLDED, BASES, Words, blocks, span_hashes, split, text_buffers

#: Labelled texts that the model is fitted on, at most, of each label.
TRAINING_TEXTS = 2000
#: A word's features: itself, how it begins and ends, its shape, and the words before and after it.
FEATURES = 6
WORD_BITS = 18
#: Bytes of a word's beginning and end.
AFFIX = 4
#: A chain ends with its line, or after so many words.
CHAIN = 128
#: A word is toxic in a toxic text if it is in so many of them (and this share), and so many times as common as in clean ones.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 3, 0.01, 6.0
#: Weight of words of which the labelled texts say nothing at all.
UNKNOWN = -7.0


@dataclass
class Model:
    words: np.ndarray  # what each hashed feature of a word adds to the weight of its toxic state
    moves: np.ndarray  # weights of the moves between states; its first entry is 0
    document: np.ndarray  # weights of a text's features


def _cells(words: Words, place: np.ndarray) -> np.ndarray:
    """The features of each word, one row a feature; the first is the word itself."""
    starts, ends, data = words.starts, words.ends, words.data
    codes = ALNUM_FOLDED.codes[data]
    begins = span_hashes(codes, starts, np.minimum(starts + AFFIX, ends), BASES[0])
    finishes = span_hashes(codes, np.maximum(ends - AFFIX, starts), ends, BASES[0])
    own = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    # A word's shape: whether it begins and ends with a digit, capital, small letter or other character, and whether it is long.
    first, last = (np.searchsorted([58, 91, 128], data[at], side="right") for at in (starts, ends - 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = np.flatnonzero(place[1:] > 0)
    before[inner + 1], after[inner] = own[inner], own[inner + 1]
    affixes = [(h >> np.uint64(64 - WORD_BITS)).astype(np.int64) for h in (begins, finishes)]
    return np.stack([own, *affixes, 8 * first + 2 * last + (ends - starts > AFFIX), before, after], dtype=np.int32, casting="unsafe") + (np.arange(FEATURES, dtype=np.int32) << WORD_BITS)[:, None]


def _weights(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return UNKNOWN + sum(table[feature].astype(float) for feature in cells)


def _chains(words: Words) -> np.ndarray:
    """Position of each word in its chain."""
    lines = np.cumsum(words.data == 0x0A)
    n = len(words.starts)
    opens = np.ones(n, dtype=bool)
    opens[1:] = lines[words.starts[1:]] != lines[words.starts[:-1]]
    opens[words.bounds[:-1][words.bounds[:-1] < n]] = True
    at = np.arange(n)
    return (at - np.maximum.accumulate(np.where(opens, at, 0))) % CHAIN


def marginals(weights: np.ndarray, place: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic state, and the expected number of moves between states.

    ``weights`` favour the toxic state; ``place`` is a word's position in its chain.  All
    chains move on together, longest first; only ratios between the states are kept.
    """
    n = len(weights)
    if not n:
        return np.empty(0), np.zeros((2, 2))
    starts = np.flatnonzero(place == 0)
    lengths = np.diff(np.append(starts, n))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longer = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="left")  # chains of more than t words
    own, move = np.exp(np.clip(weights, -30, 30)), np.exp(moves)
    before, after = own.copy(), np.ones(n)
    for t in range(1, lengths[0]):
        at = starts[: longer[t]] + t
        last = before[at - 1]
        before[at] = np.clip(own[at] * (move[0, 1] + move[1, 1] * last) / (move[0, 0] + move[1, 0] * last), 1e-30, 1e30)
    for t in range(lengths[0] - 2, -1, -1):
        at = starts[: longer[t + 1]] + t
        ahead = own[at + 1] * after[at + 1]
        after[at] = (move[1, 0] + move[1, 1] * ahead) / (move[0, 0] + move[0, 1] * ahead)
    both = before * after
    inner = np.flatnonzero(place[1:] > 0)
    left, right = before[inner], own[inner + 1] * after[inner + 1]
    pairs = np.array([[np.full(len(inner), move[0, 0]), move[0, 1] * right], [left * move[1, 0], left * move[1, 1] * right]])
    return both / (1 + both), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def _features(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: 1, the largest marginal, and the expected number of toxic words and their share, on a log scale."""
    counts = np.diff(bounds)
    likely = np.where(toxic >= 0.1, toxic, 0.0)  # or the many words of a long text would add up
    total = np.diff(np.concatenate(([0.0], np.cumsum(likely)))[bounds])
    top = np.zeros(len(counts))
    full = np.flatnonzero(counts)
    if len(full):
        top[full] = np.maximum.reduceat(toxic, bounds[:-1][full])
    return np.stack([np.ones(len(counts)), top, np.log1p(np.maximum(total, 0)), np.log1p(1000 * np.maximum(total, 0) / np.maximum(counts, 1)) / 5], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def fit(texts: pa.Array, toxic: np.ndarray, share: float) -> Model:
    """Fit on labelled texts: the field on one half of them, the text scores on the other.

    ``share`` is the share of toxic texts where the model is to be used.  Without any
    toxic text everything counts as clean.
    """
    if not (toxic == 1).any():
        return Model(np.zeros(FEATURES << WORD_BITS, np.float32), np.zeros((2, 2)), np.array([UNKNOWN, 0.0, 0.0, 0.0]))
    parts = []
    for start in range(0, len(texts), 100):  # only the words' numbers and places are kept
        words = split(texts.slice(start, 100), ALNUM_FOLDED)
        place = _chains(words)
        parts.append((_cells(words, place), place, words.counts))
    (cells, place, counts), size = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True)), FEATURES << WORD_BITS
    rows, bounds = np.repeat(np.arange(len(toxic)), counts), np.concatenate(([0], np.cumsum(counts)))
    field = np.random.default_rng(0).permutation(len(toxic)) % 2 == 0
    seen = np.divmod(np.unique(rows[field[rows]] * size + cells[0, field[rows]]), size)
    bad, good = (np.bincount(seen[1][toxic[seen[0]] == label], minlength=size) for label in (1, 0))
    ratio = (bad / max((toxic[field] == 1).sum(), 1)) / ((good + 0.5) / max((toxic[field] == 0).sum(), 1))
    least = max(LEAST_TEXTS, LEAST_SHARE * (toxic[field] == 1).sum())
    state = ((bad >= least) & (ratio >= LEAST_RATIO))[cells[0]] & (toxic[rows] == 1)

    own = field[rows]
    x, p, y = cells[:, own], place[own], state[own].astype(float)
    inner = np.flatnonzero(p[1:] > 0)
    true_moves = np.bincount((2 * y[inner] + y[inner + 1]).astype(int), minlength=4).reshape(2, 2)
    weights, moves = np.zeros(size), np.zeros((2, 2))
    speed, total = np.full(size, 1e-8), max(len(p), 1)
    for _ in range(40):  # gradient steps scaled by each feature's own history
        found, expected = marginals(_weights(weights, x), p, moves)
        slope = sum(np.bincount(feature, weights=y - found, minlength=size) for feature in x) - 0.01 * weights
        speed += slope**2
        weights += slope / np.sqrt(speed)
        moves += 4 * (true_moves - expected) / total
        moves -= moves[0, 0]
    found, _ = marginals(_weights(weights, cells), place, moves)
    features, rest = _features(found, bounds), ~field
    balance = np.where(toxic == 1, share / max(toxic[rest].mean(), 1e-9), (1 - share) / max(1 - toxic[rest].mean(), 1e-9))
    return Model(weights.astype(np.float32), moves, _logistic(features[rest], toxic[rest], balance[rest]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic") -> Model:
    """Fit on at most 2,000 toxic and 2,000 clean texts of ``docs``, chosen by a hash of their ids.

    Null labels are left out.  Where ids repeat, any 4,000 of the rows with the chosen ids are taken.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    share = known.agg(F.avg("label")).first()[0] or 0.0
    some = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS) for label in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(some[0].union(some[1])), "id").limit(2 * TRAINING_TEXTS).toArrow().combine_chunks()
    rows = rows.sort_by("id")
    return fit(rows["text"], rows["label"].to_numpy(), share)


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` (0 to 1) and ``spans``, the toxic passages.

    A span runs from its first character to the one after its last.  Null texts and texts
    without words have no spans and a score as for a clean text.  Ids may be null or
    repeat; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for block in blocks(batches, "text"):
            words = split(block["text"], ALNUM_FOLDED)
            place = _chains(words)
            toxic, _ = marginals(_weights(fitted.words, _cells(words, place)), place, fitted.moves)
            values = 1 / (1 + np.exp(-np.clip(_features(toxic, words.bounds) @ fitted.document, -30, 30)))
            yield pa.record_batch({"id": block["id"], "score": values, "spans": _spans(block["text"], words, toxic >= 0.5)})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {kind}, score double, spans array<struct<start:int, end:int>>").withColumnRenamed("id", id_column)


def _spans(texts: pa.Array, words: Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words of one text, in characters."""
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    hit = np.flatnonzero(toxic)
    if len(hit):
        chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        rows = np.searchsorted(words.bounds, hit, side="right") - 1
        opens = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(rows) > 0))))
        for a, b in zip(opens, np.append(opens[1:], len(hit)) - 1, strict=True):
            row = rows[a]
            spans[row].append({"start": int(chars[words.starts[hit[a]]]), "end": int(chars[words.ends[hit[b]]])})
        sizes = chars[text_buffers(texts)[1]]
        for row in set(rows.tolist()):
            spans[row] = [{k: v - int(sizes[row]) for k, v in span.items()} for span in spans[row]]
    return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
