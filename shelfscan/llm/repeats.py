"""Token windows that also occur in a smaller document.

Every window of every document is counted, which for long texts means one
fingerprint a word.  To keep that exchange small:

- a task first combines its own windows, so a passage that fills a third of the
  corpus is sent once a task, not once an occurrence;
- fingerprints travel packed, many to a row, to the bucket that their value names.

A bucket returns, to each document, the fingerprints that a smaller document holds
too, again packed by groups of documents.  A fingerprint has 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscan.llm.words import Windows, blocks

#: Windows that a task combines and packs at once (about 24 bytes each, and as much to sort them).
PACKED_WINDOWS = 2_000_000

_PACKED = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("hashes", pa.binary()), ("found", pa.bool_())])
_PACKED_DDL = "bucket long, ids binary, hashes binary, found boolean"


def pack_steps(values: np.ndarray) -> bytes:
    """int64 values as steps from one to the next, byte plane by byte plane: ascending ones compress well."""
    return np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_steps(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _split_found(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by fingerprint, then id; and mark the pairs whose fingerprint a smaller id has, and plain repeats."""
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    same = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    group = same.copy()
    group[:-1] |= same[1:]
    few = np.flatnonzero(group)  # only the fingerprints that are here more than once
    few_ids = ids[few][np.lexsort((ids[few], hashes[few]))]
    ids[few] = few_ids
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    repeat = np.concatenate(([False], same[1:] & (ids[1:] == ids[:-1])))
    found = same & (ids > ids[first])
    return ids, hashes, np.where(repeat, 2, found.astype(np.int8))


def _by_key(ids: np.ndarray, hashes: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    order = np.lexsort((ids, keys))
    ids, hashes, keys = ids[order], hashes[order], keys[order]
    cuts = np.concatenate((np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)), [len(keys)])) if len(keys) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(keys[a]), ids[a:b], hashes[a:b]


def _packed_rows(ids: np.ndarray, hashes: np.ndarray, keys: np.ndarray, found: bool) -> pa.RecordBatch:
    rows = [(key, pack_steps(i), h.tobytes(), found) for key, i, h in _by_key(ids, hashes, keys)]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PACKED, strict=True)], schema=_PACKED)


def _prime_from(n: int) -> int:
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def rewrite_repeats(
    texts: DataFrame,
    windows: Callable[[pa.Array], Windows],
    rewrite: Callable[[pa.Table | pa.RecordBatch, list[np.ndarray | None]], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Rewrite each document knowing which of its windows a document with a smaller id also has.

    ``texts`` has the columns ``id`` (long) and ``text``, and any others that ``rewrite``
    needs, but none named ``bucket``.  ``rewrite`` gets some rows
    and, for each of them, the fingerprints of its windows that a smaller id holds
    (None: there are none), and returns rows of ``schema``.  Rows without an id have no
    such windows and are no earlier copy of others; rows with the same id count as one
    document.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * partitions  # of fingerprints
    homes = _prime_from(2 * partitions)  # of documents; a prime also spreads ids in regular steps

    def send(ids: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own, values, state = _split_found(np.concatenate(ids), np.concatenate(hashes))
        yield _packed_rows(own[state == 1], values[state == 1], own[state == 1] % homes, True)
        own, values = own[state == 0], values[state == 0]
        yield _packed_rows(own, values, (values >> np.uint64(1)).astype(np.int64) % buckets, False)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        for block in blocks(batches, "text"):
            found = windows(block["text"])
            ids.append(block["id"].to_numpy()[found.rows])
            hashes.append(found.hashes)
            held += len(found.hashes)
            if held >= PACKED_WINDOWS:
                yield from send(ids, hashes)
                ids, hashes, held = [], [], 0
        if held:
            yield from send(ids, hashes)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = [], []
        for batch in batches:
            found = batch["found"]
            yield batch.filter(found)
            for packed, values in zip(*(batch.filter(pc.invert(found))[c].to_pylist() for c in ("ids", "hashes")), strict=True):
                ids.append(unpack_steps(packed))
                hashes.append(np.frombuffer(values, dtype=np.uint64))
        if ids:
            own, values, state = _split_found(np.concatenate(ids), np.concatenate(hashes))
            yield _packed_rows(own[state == 1], values[state == 1], own[state == 1] % homes, True)

    def apply(rows: pa.Table, packed: pa.Table) -> pa.Table:
        ids = np.concatenate([np.empty(0, np.int64), *map(unpack_steps, packed["ids"].to_pylist())])
        hashes = np.frombuffer(b"".join(packed["hashes"].to_pylist()), dtype=np.uint64)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        own = rows["id"].fill_null(0).to_numpy()
        known = rows["id"].is_valid().to_pylist()
        spans = zip(np.searchsorted(ids, own), np.searchsorted(ids, own, side="right"), known, strict=True)
        seen, done, results = [hashes[a:b] if b > a and k else None for a, b, k in spans], 0, []
        for block in blocks(iter(rows.to_batches()), "text"):
            results.append(rewrite(block, seen[done : done + block.num_rows]))
            done += block.num_rows
        return pa.concat_tables(results) if results else rewrite(rows, [])

    packed = texts.where("id is not null").select("id", "text").mapInArrow(combine, _PACKED_DDL)
    seen = packed.repartition("bucket").mapInArrow(decide, _PACKED_DDL)
    home = F.coalesce(F.pmod("id", F.lit(homes)), F.pmod(F.octet_length("text"), F.lit(homes)), F.lit(0))
    return (texts.withColumn("bucket", home.cast("long")).groupBy("bucket")
            .cogroup(seen.groupBy("bucket")).applyInArrow(apply, schema))
