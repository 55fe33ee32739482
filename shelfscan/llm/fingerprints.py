"""Fingerprints that tell how much of one document's text another one has."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import BASES, BYTE_CODES, span_hashes, text_buffers

#: Bytes of a chunk: at least, the length from which cuts get easier, at most.  The mean is about 50.
LEAST, NORMAL, MOST = 16, 40, 160
#: One position in 64 is a cut before the normal length, one in 16 after it.
STRICT, LOOSE = np.uint32(0x3F << 20), np.uint32(0x0F << 20)
_ENTRY = np.dtype([("digest", ">u4"), ("length", "u1")])


def _gear(data: np.ndarray) -> np.ndarray:
    """Gear hash of the last 16 bytes at every position: the sum of each byte's code, shifted by its age."""
    rolled = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)[data]
    for span in (1, 2, 4, 8):
        older = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += older
    return rolled


def cut_points(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Where the chunks of consecutive texts end.  Cuts depend on the bytes near them alone, so they move with the text."""
    rolled = _gear(data)
    loose = np.flatnonzero((rolled & LOOSE) == 0) + 1
    strict = loose[(rolled[loose - 1] & STRICT) == 0]
    # Where a chunk that starts at a text's start or at a loose position ends; -1: at no such position.
    starts = np.union1d(bounds[:-1], loose)
    far = len(data) + MOST + 1
    early = np.append(strict, far)[np.searchsorted(strict, starts + LEAST)]
    late = np.append(loose, far)[np.searchsorted(loose, starts + NORMAL)]
    ends = np.where(early < starts + NORMAL, early, np.where(late <= starts + MOST, late, -1))
    follow, order = dict(zip(starts.tolist(), ends.tolist(), strict=True)), loose.tolist()
    strict_order, cuts = strict.tolist(), []
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        while at < end:
            cut = follow.get(at)
            if cut is None:  # after a chunk of the greatest length
                i, j = bisect_left(strict_order, at + LEAST), bisect_left(order, at + NORMAL)
                cut = strict_order[i] if i < len(strict_order) and strict_order[i] < at + NORMAL else order[j] if j < len(order) else -1
                cut = cut if cut <= at + MOST else -1
            at = min(cut if cut > 0 else at + MOST, end)
            cuts.append(at)
    return cuts


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """For each text the set of its chunks: digest and length - 1, ordered by digest."""
    data, bounds = text_buffers(texts)
    ends = np.array(cut_points(data, bounds), dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    digests = span_hashes(BYTE_CODES[data], starts, ends, BASES[0]) >> np.uint64(32)
    entries = np.empty(len(ends), dtype=_ENTRY)
    entries["digest"], entries["length"] = digests, ends - starts - 1
    keys = (np.searchsorted(bounds, starts, side="right").astype(np.uint64) << np.uint64(32)) | digests
    _, first = np.unique(keys, return_index=True)
    return np.split(entries[first], np.searchsorted(keys[first], np.arange(2, len(bounds), dtype=np.uint64) << np.uint64(32)))


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """How much of the first text's chunks, by length, the second has.  Empty texts only have each other."""
    if not len(own):
        return float(not len(other))
    lengths = own["length"].astype(np.int64) + 1
    return float(lengths[np.isin(own["digest"], other["digest"])].sum() / lengths.sum())


def with_next(docs: DataFrame, apply: Callable[[list[int | None], list[str]], pa.Table], schema: str,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Apply a function to runs of documents in id order, each with the document that follows it.

    ``apply`` gets ids and texts, the last of which only follows the others; after the
    last document comes the first.  Runs are ranges of ids, cut at quantiles, and a
    range's first document is also sent to the range before it, so the texts are
    shuffled once.  Rows without an id come first; null texts are empty.
    """
    smallest = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(smallest)).alias("id"), F.col(text_column).alias("text"))
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / runs for k in range(1, runs)]
    found = texts.agg(F.min("id"), F.percentile_approx("id", shares, 20 * runs)).first()
    firsts = np.unique([found[0] or 0, *(found[1] or [])]).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            run = np.searchsorted(firsts, ids, side="right") - 1
            opens = np.flatnonzero(firsts[run] == ids)
            for rows, runs_of, follows in ((batch, run, False), (batch.take(pa.array(opens)), (run[opens] - 1) % len(firsts), True)):
                yield pa.record_batch({"run": pa.array(runs_of, pa.int32()), "follows": pa.array([follows] * rows.num_rows, pa.bool_()),
                                       "id": rows["id"], "text": rows["text"]})

    def ordered(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.compute.sort_indices(rows, [("follows", "ascending"), ("id", "ascending"), ("text", "ascending")]))
        count = pa.compute.sum(pa.compute.invert(rows["follows"])).as_py() + 1  # repeated ids may send several followers
        ids = [None if i == smallest else i for i in rows["id"].to_pylist()]
        return apply(ids[:count], [t or "" for t in rows["text"].to_pylist()[:count]])

    return (texts.mapInArrow(deal, "run int, follows boolean, id long, text string")
            .groupBy("run").applyInArrow(ordered, schema))


def compare_with_edited(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, and measure how much of the text the copy and the next document have.

    The edited copy has the last quarter of the characters replaced by as many from the
    start of the next document, in id order.  A fingerprint is the hexadecimal form of
    the set of content-defined chunks, four bytes of digest and one of length each;
    equal texts have equal fingerprints.  A null text counts as empty.
    """

    def compare(ids: list[int | None], texts: list[str]) -> pa.Table:
        edited = [own[: len(own) - len(own) // 4] + after[: len(own) // 4] for own, after in zip(texts, texts[1:], strict=False)]
        prints = fingerprints(pa.array(texts, pa.large_string()))
        edited_prints = fingerprints(pa.array(edited, pa.large_string()))
        return pa.table({
            "id": pa.array(ids[:-1], pa.int64()), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [p.tobytes().hex() for p in prints[:-1]], "edited_fingerprint": [p.tobytes().hex() for p in edited_prints],
            "near_edited": [containment(a, b) for a, b in zip(prints, edited_prints, strict=False)],
            "near_next": [containment(a, b) for a, b in zip(prints, prints[1:], strict=False)],
        })

    return with_next(docs, compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double", id_column, text_column).withColumnRenamed("id", id_column)
