"""Removal of word sequences that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.repeats import rewrite_repeats
from shelfscan.llm.words import SPACED, Windows, Words, split

#: Consecutive words that must repeat before they are removed.
WINDOW = 13


def covered(words: Words, windows: Windows, hit: np.ndarray) -> np.ndarray:
    """Words inside at least one of the windows marked as hit: overlapping windows merge into one interval."""
    depth = np.bincount(windows.firsts[hit], minlength=len(words.starts) + 1)
    depth -= np.bincount(windows.lasts[hit], minlength=len(words.starts) + 1)
    return np.cumsum(depth[:-1]) > 0


def seen_hits(windows: Windows, seen: list[np.ndarray | None]) -> np.ndarray:
    """Which windows are among their own row's seen fingerprints."""
    hit = np.zeros(len(windows.hashes), dtype=bool)
    for row, hashes in enumerate(seen):
        if hashes is not None:
            a, b = windows.bounds[row], windows.bounds[row + 1]
            hit[a:b] = np.isin(windows.hashes[a:b], hashes)
    return hit


def remove_repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                               window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts in a smaller document.

    Words are runs of anything but ASCII white space.  Rabin-Karp fingerprints of all
    windows are counted over the whole corpus; those that a smaller id holds merge into
    maximal intervals, which are cut out.  Windows are judged on the input, not on what
    is left.  Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space.

    A null or empty text has no words.  A row without an id is kept whole and is no
    earlier copy for others.  Rows with the same id count as one document, so repeated
    rows don't remove each other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def cut(rows: pa.Table, seen: list[np.ndarray | None]) -> pa.Table:
        words = split(rows["text"], SPACED)
        windows = words.windows(window)
        gone = covered(words, windows, seen_hits(windows, seen))
        kept = []
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            own = words.data[words.starts[a] : words.ends[b - 1]].tobytes().split() if b > a else []
            if gone[a:b].any():
                own = [word for word, cut_out in zip(own, gone[a:b].tolist(), strict=True) if not cut_out]
            kept.append(b" ".join(own))
        removed = np.concatenate(([0], np.cumsum(gone)))
        return pa.table({
            "id": rows["id"], "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(removed[words.bounds]), pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    return rewrite_repeats(texts, lambda column: split(column, SPACED).windows(window), cut,
                           "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
