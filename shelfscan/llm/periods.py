"""Finds stretches of text that repeat one passage over and over, and collapses them.

A run is a stretch of words that equals itself shifted by its period, at least three
periods long.  To find all runs of all periods, blocks of growing length are laid over the
words, and each asks for its next occurrence in the neighbouring window.  Overlapping
occurrences of a block form an arithmetic progression, whose step is the candidate
period.  A block no shorter than a run's period and wholly inside it always meets exactly that
period, and the blocks are laid so densely that every run holds one.  The index is
a suffix array with a wavelet tree over it.

All texts of an Arrow block share one index.  Each text ends in a sign of its own, so
nothing matches across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import SPACED, Words, blocks, split

#: A run has at least so many words, and repeats its period at least so often.  The blocks' spacing relies on both.
SHORTEST_RUN, LEAST_REPEATS = 24, 3
#: Words of the shortest blocks, as a power of two.
FIRST_LEVEL = 3


class Suffixes:
    """Suffix array of a sequence whose last element is unique.

    ``levels[k][i]`` names the 2**k elements from i on: equal passages have equal names.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.order = np.argsort(codes, kind="stable").astype(np.int32)
        slots = np.arange(len(codes), dtype=np.int32)
        names = np.empty(len(codes), dtype=np.int32)
        keys, self.levels = codes[self.order], []
        while True:
            opens = np.ones(len(slots), dtype=bool)
            opens[1:] = keys[1:] != keys[:-1]
            names[self.order[slots]] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
            shared = ~opens
            shared[:-1] |= ~opens[1:]
            slots = slots[shared]
            if not len(slots):
                return
            # Passages that occur once keep their names; the others are told apart by what follows them.
            self.levels.append(names.copy())
            begins = self.order[slots]
            keys = names[begins].astype(np.int64) * len(codes) + names[begins + (1 << len(self.levels) - 1)]
            by_key = np.argsort(keys, kind="stable")
            self.order[slots], keys = begins[by_key], keys[by_key]

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements from a and from b on are equal."""
        total = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            total += (self.levels[k][a + total] == self.levels[k][b + total]).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements right before a and right before b are equal, for a < b."""
        total = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            start = a - total - (1 << k)
            same = self.levels[k][np.maximum(start, 0)] == self.levels[k][np.maximum(start + b - a, 0)]
            total += (same & (start >= 0)).astype(np.int64) << k
        return total


class WaveletTree:
    """Answers, for many ranges of an array at once, which is the smallest value above a bound."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = int(values.max(initial=0)).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            zero = values >> bit & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(zero))))
            values = np.concatenate((values[zero], values[~zero]))

    def successor(self, lows: np.ndarray, highs: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest value in values[low:high] that is greater than ``above``, or -1."""
        wanted = self._count_up_to(lows, highs, above)
        found = wanted < highs - lows
        result = np.full(len(lows), -1, dtype=np.int64)
        result[found] = self._nth(lows[found], highs[found], wanted[found])
        return result

    def _count_up_to(self, lows: np.ndarray, highs: np.ndarray, bound: np.ndarray) -> np.ndarray:
        bound, count, everything = bound + 1, np.zeros(len(lows), dtype=np.int64), highs - lows
        for zeros, bit in zip(self.zeros, reversed(range(self.bits)), strict=True):
            a, b = zeros[lows], zeros[highs]
            one = bound >> bit & 1 == 1
            count += np.where(one, b - a, 0)
            lows, highs = np.where(one, zeros[-1] + lows - a, a), np.where(one, zeros[-1] + highs - b, b)
        return np.where(bound >> self.bits > 0, everything, count)

    def _nth(self, lows: np.ndarray, highs: np.ndarray, n: np.ndarray) -> np.ndarray:
        value = np.zeros(len(lows), dtype=np.int64)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits)), strict=True):
            a, b = zeros[lows], zeros[highs]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value |= one.astype(np.int64) << bit
            lows, highs = np.where(one, zeros[-1] + lows - a, a), np.where(one, zeros[-1] + highs - b, b)
        return value


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence whose last element is unique, as rows of start, length and period, in that order."""
    none = np.empty((0, 3), dtype=np.int64)
    suffixes = Suffixes(codes)
    if len(suffixes.levels) <= FIRST_LEVEL:
        return none
    names = suffixes.levels[FIRST_LEVEL][suffixes.order]
    repeated = np.zeros(len(names), dtype=bool)
    repeated[1:] = names[1:] == names[:-1]
    repeated[:-1] |= repeated[1:]
    begins = suffixes.order[repeated].astype(np.int64)
    common = np.concatenate(([0], suffixes.common_after(begins[:-1], begins[1:]), [0]))
    tree = WaveletTree(begins)

    found, shorter, size, spacing = [none], 0, 1 << FIRST_LEVEL, 1 << FIRST_LEVEL
    while True:
        borders = np.flatnonzero(common < size)
        if len(borders) == len(common):
            break
        asking = np.flatnonzero((begins % spacing == 0) & ((common[:-1] >= size) | (common[1:] >= size)))
        group = np.searchsorted(borders, asking, side="right")
        a = begins[asking]
        b = tree.successor(borders[group - 1], borders[group], a)
        near = (b - a > shorter) & (b - a <= size)
        found.append(_extended(suffixes, a[near], b[near]))
        # Lengths go 8, 12, 16, 24, 32 ...: a half more, then a third more.
        shorter, size = size, size * 3 // 2 if size & (size - 1) == 0 else size * 4 // 3
        spacing = size // 2 if size & (size - 1) == 0 else size // 3
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _extended(suffixes: Suffixes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Start, period and length of the runs in which a passage recurs from a to b."""
    starts = a - suffixes.common_before(a, b)
    lengths = b + suffixes.common_after(a, b) - starts
    long = lengths >= np.maximum(SHORTEST_RUN, LEAST_REPEATS * (b - a))
    return np.stack([starts, b - a, lengths], axis=1)[long]


def _codes(words: Words) -> np.ndarray:
    """Numbers that tell different words apart, with a number of its own after each text."""
    spellings, own = np.unique(words.hashes, return_inverse=True)
    texts = len(words.bounds) - 1
    codes = np.empty(len(own) + texts, dtype=np.int64)
    ends = words.bounds[1:] + np.arange(texts)
    inner = np.ones(len(codes), dtype=bool)
    inner[ends] = False
    codes[inner], codes[ends] = own, len(spellings) + np.arange(texts)
    return codes


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of each text and keep only its first period.

    Words are runs of anything but ASCII white space, numbered from 0.  Returns one row per input row: the
    id, ``n_words``, ``runs`` (start, length and smallest period of each run, by start, then
    period), ``strongest`` (the run with the most repeats; ties: the first in that order;
    null without runs) and ``collapsed``, the words that no run contains after its first
    period, joined by one space.

    Null and empty texts have no words.  Rows without an id or with a repeated one are treated like any
    other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split(block["text"], SPACED)
            runs = find_runs(_codes(words))
            offsets = words.bounds[:-1] + np.arange(len(block))
            bounds = np.searchsorted(runs[:, 0], np.append(offsets, len(words.hashes) + len(block)))
            rows = np.repeat(np.arange(len(block)), np.diff(bounds))
            runs[:, 0] -= rows  # the signs between texts are no words
            depth = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words.hashes) + 1)
            depth -= np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words.hashes) + 1)
            dropped = np.cumsum(depth[:-1]) > 0
            runs[:, 0] -= words.bounds[rows]
            listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs[a:b].tolist()]
                      for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({
                "id": block["id"], "n_words": pa.array(words.counts, pa.int64()), "runs": pa.array(listed, pa.list_(run)),
                # Scaled by 2**64, different ratios of word counts never round to the same number.
                "strongest": pa.array([max(own, key=lambda r: (r["length"] << 64) // r["period"], default=None) for own in listed], run),
                "collapsed": pa.array([_kept(words, dropped, row) for row in range(len(block))], pa.binary()).cast(pa.string())})

    id_type, fields = texts.schema["id"].dataType.simpleString(), "struct<start:long,length:long,period:long>"
    schema = f"id {id_type}, n_words long, runs array<{fields}>, strongest {fields}, collapsed string"
    return texts.mapInArrow(collapse, schema).withColumnRenamed("id", id_column)


def _kept(words: Words, dropped: np.ndarray, row: int) -> bytes:
    a, b = words.bounds[row], words.bounds[row + 1]
    own = words.data[words.starts[a] : words.ends[b - 1]].tobytes().split() if b > a else []
    if dropped[a:b].any():
        own = [word for word, gone in zip(own, dropped[a:b].tolist(), strict=True) if not gone]
    return b" ".join(own)
