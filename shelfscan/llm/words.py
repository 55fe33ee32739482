"""Words of many texts at once, as numpy arrays.

Spark hands a task its rows in Arrow batches.  These helpers read the UTF-8 bytes
of a whole batch in place: word borders come from a table of the 256 byte values,
word fingerprints and rolling window fingerprints from prefix sums of a polynomial
modulo 2**64.  No Python object is made per word, so a core reads tens of
megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once.  A single longer text is still taken whole.
BLOCK_BYTES = 1 << 19

_RNG = np.random.Generator(np.random.PCG64(20240817))
BYTE_CODES = _RNG.integers(1, 2**64 - 1, 256, dtype=np.uint64)
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class WordRule:
    """Which bytes make up words, and which code each byte has in a fingerprint."""

    inside: np.ndarray
    codes: np.ndarray


def _rule(separators: set[int], fold_case: bool) -> WordRule:
    inside = np.array([b not in separators for b in range(256)])
    codes = BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return WordRule(inside, codes)


_SPACES = {0x20, *range(0x09, 0x0E)}
#: Runs of anything but ASCII white space, as written.
SPACED = _rule(_SPACES, fold_case=False)
#: The same, with A-Z read as a-z.
SPACED_FOLDED = _rule(_SPACES, fold_case=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, with A-Z read as a-z.
ALNUM_FOLDED = _rule({b for b in range(128) if not chr(b).isalnum()}, fold_case=True)
#: Lines; a line of nothing but line ends is no line.
LINES = _rule({0x0A, 0x0D}, fold_case=False)

_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of a base and of its inverse modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        known = (both[0], both[1])
        if size <= 4 * BLOCK_BYTES:  # a very long text's powers are not kept
            _POWERS[base] = known
    return known[0][:n], known[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial fingerprint of values[start:end] for every span."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: row r has the words bounds[r] to bounds[r + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int, whole_short: bool = False) -> Windows:
        """Every run of ``size`` consecutive words of one text.

        With ``whole_short`` a text of fewer words, but not none, is one window.
        """
        counts = self.counts
        per_row = np.maximum(counts - size + 1, 0)
        lengths = np.full(len(counts), size)
        if whole_short:
            short = (counts > 0) & (counts < size)
            per_row[short], lengths[short] = 1, counts[short]
        bounds = np.concatenate(([0], np.cumsum(per_row)))
        first = np.repeat(self.bounds[:-1] - bounds[:-1], per_row) + np.arange(bounds[-1])
        last = first + (np.repeat(lengths, per_row) if whole_short else size)
        return Windows(first, last, bounds, span_hashes(self.hashes, first, last, BASES[1]))


@dataclass
class Windows:
    """Word windows of consecutive texts: words firsts[w] to lasts[w] (exclusive)."""

    firsts: np.ndarray
    lasts: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and row offsets (from 0).  Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split(texts: pa.Array, rule: WordRule) -> Words:
    """The words of every text in an Arrow string array."""
    data, bounds = text_buffers(texts)
    inside = rule.inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    opens[row_starts] = inside[row_starts]
    row_ends = bounds[1:][bounds[1:] > 0] - 1
    closes[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(rule.codes[data], starts, ends, BASES[0])
    return Words(data, starts, ends, np.searchsorted(starts, bounds), hashes)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece has about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.diff(text_buffers(batch.column(column))[1])
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
