"""Removal of line sequences that occurred before."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscan.llm.repeats import rewrite_repeats
from shelfscan.llm.words import LINES, Windows, split

#: Consecutive lines that must repeat before they are removed.
WINDOW = 3


def _later_lines(windows: Windows, seen: list[np.ndarray | None], n_lines: int) -> np.ndarray:
    """Lines covered by the windows that occurred before, in a smaller document or further up in their own."""
    depth = np.zeros(n_lines + 1, dtype=np.int64)
    for row, hashes in enumerate(seen):
        a, b = windows.bounds[row], windows.bounds[row + 1]
        own = windows.hashes[a:b]
        _, first, group = np.unique(own, return_index=True, return_inverse=True)
        starts, ends = windows.firsts[a:b], windows.lasts[a:b]
        before = np.isin(own, hashes) if hashes is not None else np.zeros(len(own), dtype=bool)
        # Where a repeat overlaps the first occurrence, the lines of the first one stay.
        fresh = np.where(before, starts, np.maximum(starts, ends[first][group]))
        hit = before | (first[group] < np.arange(len(own)))
        np.add.at(depth, fresh[hit], 1)
        np.add.at(depth, ends[hit], -1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          window: int = WINDOW, carried: Sequence[str] = ()) -> DataFrame:
    """Remove each later occurrence of ``window`` consecutive lines, over the whole corpus.

    Lines end at line feeds or carriage returns; lines without any character don't
    count and go with the removed lines around them.  Documents are ordered by id, and
    within one the first occurrence stays.  Overlapping windows merge, so a longer
    repeated passage is cut out as one piece, and everything else stays as written.
    Returns one row per input row: the id, ``n_lines``, ``n_removed`` and ``kept`` (the
    remaining text).

    Null and empty texts have no lines and give an empty ``kept``; texts of fewer lines
    than a window stay whole.  A row without an id only loses its own repeats.  Rows
    with the same id count as one document.  The columns named in ``carried`` come along in
    a struct of that name; others are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        *([F.struct(*carried).alias("carried")] if carried else []))
    schema = StructType.fromDDL("id long, n_lines long, n_removed long, kept string")
    if carried:
        schema = schema.add(texts.schema["carried"])

    def cut(rows: pa.Table, seen: list[np.ndarray | None]) -> pa.Table:
        lines = split(rows["text"], LINES)
        gone = _later_lines(lines.windows(window), seen, len(lines.starts))
        kept = []
        for row, text in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
            a, b = lines.bounds[row], lines.bounds[row + 1]
            if text and gone[a:b].any():
                text = _without(lines.data, lines.starts[a:b], lines.ends[a:b], gone[a:b])
            kept.append(text or b"")
        removed = np.concatenate(([0], np.cumsum(gone)))
        return pa.table({
            "id": rows["id"], "n_lines": pa.array(lines.counts, pa.int64()),
            "n_removed": pa.array(np.diff(removed[lines.bounds]), pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            **({"carried": rows["carried"]} if carried else {}),
        })

    return rewrite_repeats(texts, lambda column: split(column, LINES).windows(window), cut, schema).withColumnRenamed("id", id_column)


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """One text's kept lines, each run of them with the line ends inside it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    runs = zip(edges[::2], edges[1::2] - 1, strict=True)
    return b"\n".join(data[starts[i] : ends[j]].tobytes() for i, j in runs)
