"""Groups of documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of shingles reaches a given
least value.  Every set is put in one global order, rare shingles first.  Two sets that link
then share a shingle within their first elements (the prefix), so only documents that
meet in a prefix shingle are compared, after bounds from their sizes, from the
position of the shared shingle, and from how their elements spread.

Documents with equal sets form a class, which its smallest id represents.  A class
first meets one document that shares prefix shingles with it, for a few rounds.  Only
pairs that are then still in different groups are compared further: all of them, so no
link between groups is missed, but a large group of near copies isn't compared pair by
pair.  No pair is compared twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.steps import saved
from shelfscan.llm.words import SPACED_FOLDED, blocks, mix, split

#: Words of a shingle, and the least similarity of a link in percent, unless a caller gives others.
SHINGLE, PERCENT = 4, 85
#: Shingle frequencies are counted in so many cells (a shingle's cell: its first bits), whatever the size of the corpus.
CELL_BITS, SLICES = 21, 64
#: Further rounds in which a document that isn't grouped with all it could link to meets one more of them.
ROUNDS = 3
#: 64-bit words of a set's outline: for each of as many ranges of fingerprints, whether the set has an odd number there.
OUTLINE = 16
#: Bits that mark the documents whose sets are compared.
MARKS = 1 << 23
#: Prefix entries that a task holds before it settles those of shared shingles.  It bounds memory and changes no group.
HELD_ENTRIES = 4_000_000

_ENTRY = np.dtype([("key", "<u8"), ("id", "<i8"), ("digest", "<u8"), ("size", "<i4"), ("place", "<i4")])


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of consecutive texts: fingerprints in ascending order within each text, and the texts' bounds."""
    windows = split(texts, SPACED_FOLDED).windows(shingle, whole_short=True)
    rows = windows.rows
    order = np.lexsort((windows.hashes, rows))
    hashes, rows = windows.hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([np.uint64(0)], np.cumsum(values, dtype=np.uint64)))[bounds])


def _frequencies(texts: DataFrame, shingle: int) -> bytes:
    """How often the shingles of each cell occur in the corpus, as a byte on a logarithmic scale; 2 MB in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.uint32)
        for block in blocks(batches, "text"):
            hashes = split(block["text"], SPACED_FOLDED).windows(shingle, whole_short=True).hashes
            np.add.at(cells, (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), np.uint32(1))
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                               "cells": [zlib.compress(part.tobytes(), 1) for part in np.split(cells, SLICES)]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(part), dtype=np.uint32).astype(np.float64) for part in rows["cells"].to_pylist())
        return pa.table({"slice": rows["slice"][:1], "levels": [np.round(4 * np.log2(1 + total)).astype(np.uint8).tobytes()]})

    counted = texts.select("text").mapInArrow(count, "slice int, cells binary")
    found = counted.groupBy("slice").applyInArrow(add, "slice int, levels binary").collect()
    return b"".join(bytes(r.levels) for r in sorted(found, key=lambda r: r["slice"])) or bytes(1 << CELL_BITS)


def _digests(texts: DataFrame, shingle: int) -> DataFrame:
    """Per document the size of its set, two digests that equal sets share, and its outline."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, bounds = shingle_sets(block["text"], shingle)
            odd = np.zeros(len(block) * OUTLINE, dtype=np.uint64)
            words = np.repeat(np.arange(len(block)), np.diff(bounds)) * OUTLINE + (hashes >> np.uint64(60)).astype(np.int64)
            np.bitwise_xor.at(odd, words, np.uint64(1) << (hashes >> np.uint64(54) & np.uint64(63)))
            starts = pa.array(np.arange(len(block) + 1) * OUTLINE, pa.int32())
            yield pa.record_batch({"id": block["id"], "size": pa.array(np.diff(bounds), pa.int64()),
                                   "digest": _sums(mix(hashes), bounds).view(np.int64),
                                   "digest2": _sums(mix(hashes ^ np.uint64(0x5DEECE66D)), bounds).view(np.int64),
                                   "outline": pa.ListArray.from_arrays(starts, odd.view(np.int64))})

    return texts.mapInArrow(digest, "id long, size long, digest long, digest2 long, outline array<long>")


def _least_overlap(total: np.ndarray, percent: int) -> np.ndarray:
    """Elements that two sets must share to link, from the sum of their sizes."""
    return -(-percent * total // (100 + percent))


def _prefix_entries(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, levels[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)], rows))
    place = np.arange(len(hashes)) - bounds[rows]
    first = place < (sizes + 1 - -(-percent * sizes // 100))[rows]
    entries = np.empty(int(first.sum()), dtype=_ENTRY)
    rows = rows[first]
    entries["key"], entries["id"], entries["size"], entries["place"] = hashes[order][first], ids[rows], sizes[rows], place[first]
    entries["digest"] = _sums(mix(hashes), bounds)[rows]
    return entries


def _settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per shingle: its smallest document; all documents of shingles with several different sets; and their smallest one's entry."""
    entries = entries[np.lexsort((entries["id"], entries["digest"], entries["key"]))]
    new = np.ones(len(entries), dtype=bool)  # one document of each class
    new[1:] = (entries["key"][1:] != entries["key"][:-1]) | (entries["digest"][1:] != entries["digest"][:-1])
    entries = entries[new]
    entries = entries[np.lexsort((entries["id"], entries["key"]))]
    opens = np.ones(len(entries), dtype=bool)
    opens[1:] = entries["key"][1:] != entries["key"][:-1]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(entries)), 0))
    shared = ~opens
    shared[:-1] |= ~opens[1:]
    return entries[opens], entries[shared], entries[first[shared]]


def _meetings(texts: DataFrame, levels: bytes, shingle: int, percent: int) -> DataFrame:
    """Documents that share a prefix shingle: ``key``, ``id``, ``size``, ``place``, and ``hub``, the smallest one if it could link."""
    shared_levels = texts.sparkSession.sparkContext.broadcast(levels)
    buckets = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared_levels.value, dtype=np.uint8)
        held: list[np.ndarray] = []
        for block in blocks(batches, "text"):
            hashes, bounds = shingle_sets(block["text"], shingle)
            held.append(_prefix_entries(block["id"].to_numpy(), hashes, bounds, table, percent))
            if sum(map(len, held)) >= HELD_ENTRIES // 8:
                yield _dealt(np.concatenate(held), buckets)
                held = []
        if held:
            yield _dealt(np.concatenate(held), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for packed in batch["entries"].to_pylist():
                held.append(_unpacked(packed))
                count += len(held[-1])
            if count >= HELD_ENTRIES:
                rest, shared, hubs = _settle(np.concatenate(held))
                yield _met(shared, hubs, percent)
                held, count = [rest], 0  # later documents of a shingle still meet its smallest one
        if held:
            yield _met(*_settle(np.concatenate(held))[1:], percent)

    return (texts.mapInArrow(send, "bucket int, entries binary").repartition("bucket")
            .mapInArrow(meet, "key long, id long, size int, place int, hub long"))


def _dealt(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = (entries["key"] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((entries["id"], bucket))
    entries, bucket = entries[order], bucket[order]
    numbers, starts = np.unique(bucket, return_index=True)
    return pa.record_batch({"bucket": pa.array(numbers, pa.int32()), "entries": [_packed(e) for e in np.split(entries, starts[1:])] if len(numbers) else pa.array([], pa.binary())})


def _packed(entries: np.ndarray) -> bytes:
    """Byte plane by byte plane, and ids as steps, which compress well."""
    entries = entries.copy()
    entries["id"] = np.diff(entries["id"], prepend=0)
    return entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(_ENTRY.itemsize, -1)
    entries = planes.T.copy().view(_ENTRY).ravel()
    entries["id"] = np.cumsum(entries["id"])
    return entries


def _could_link(size: np.ndarray, place: np.ndarray, size2: np.ndarray, place2: np.ndarray, percent: int) -> np.ndarray:
    """Length and positional filter: the most that two sets can share, given where one shared shingle stands in them."""
    most = np.minimum(place, place2) + 1 + np.minimum(size - place, size2 - place2) - 1
    return most >= _least_overlap(size.astype(np.int64) + size2, percent)


def _met(shared: np.ndarray, hubs: np.ndarray, percent: int) -> pa.RecordBatch:
    good = _could_link(shared["size"], shared["place"], hubs["size"], hubs["place"], percent) & (shared["id"] != hubs["id"])
    return pa.record_batch({"key": shared["key"].astype(np.int64), "id": shared["id"], "size": shared["size"], "place": shared["place"],
                            "hub": pa.array(hubs["id"], mask=~good)})


def _sets_of(texts: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """The sets of the documents in the column ``id`` of ``ids``, and of few others: ``id`` and ``elements``.

    A bitmap of fixed size marks the wanted ids, so that only their sets leave the scan.
    """
    slot = F.pmod("id", F.lit(MARKS)) + 1
    marked = np.zeros(MARKS, dtype=bool)
    for part in ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        bits = np.unpackbits(np.frombuffer(part.bits, dtype=np.uint8), bitorder="little")
        marked[(part.part - 1) * len(bits) : part.part * len(bits)] = bits
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(marked).tobytes())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(shared.value, dtype=np.uint8)).astype(bool)
        some = (batch.filter(pa.array(wanted[batch["id"].to_numpy() % MARKS])) for batch in batches)
        for block in blocks(some, "text"):
            hashes, bounds = shingle_sets(block["text"], shingle)
            yield pa.record_batch({"id": block["id"], "elements": [h.tobytes() for h in np.split(hashes, bounds[1:-1])]})

    return texts.mapInArrow(extract, "id long, elements binary")


def links(texts: DataFrame, pairs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Those of some distinct ``pairs`` of ids (columns ``a`` and ``b``) whose documents link."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, two in zip(batch["one"], batch["two"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (one, two))
                least = int(_least_overlap(np.int64(len(x) + len(y)), percent))
                good.append(len(np.intersect1d(x, y, assume_unique=True)) >= least)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    ones, twos = (_sets_of(texts, pairs.select(F.col(c).alias("id")), shingle).toDF(c, name) for c, name in (("a", "one"), ("b", "two")))
    return (pairs.join(ones, "a").join(twos, "b")
            .select("a", "b", "one", "two").mapInArrow(verify, "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest id (``label``) that each ``id`` of the edges ``a``-``b`` can reach."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).toDF("id", "other"))
    labels = saved(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy("id").agg(F.min("label").alias("near"))
        moved = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # A label is itself a document with a label, which is at least as small.
        ahead = moved.select(F.col("id").alias("label"), F.col("label").alias("ahead"))
        moved = saved(moved.join(ahead, "label").select("id", "old", F.least("label", "ahead").alias("label")))
        labels = moved.select("id", "label")
        if moved.where("old <> label").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents by links: one row per input row with its id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of shingles of ``shingle`` words have a Jaccard
    similarity of at least ``percent`` percent.  Words are runs of anything but ASCII
    white space, with A-Z as a-z; a text of fewer words, but not none, is one shingle.  ``component_id`` is the smallest id that links lead to.
    Null texts and texts without words link with nothing.  A row without an id is in no
    group (null).  Rows that repeat an id should repeat its text.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id is not null")
    digests = saved(_digests(texts, shingle))
    classes = digests.where("size > 0").groupBy("size", "digest", "digest2").agg(F.min("id").alias("class"))
    meetings = saved(_meetings(known, _frequencies(known, shingle), shingle, percent))
    outlines = digests.where("id is not null").dropDuplicates(["id"]).select("id", "size", "outline")
    outlines2 = outlines.toDF("id2", "size2", "outline2")

    near = meetings.where("hub is not null").select("id", F.col("hub").alias("id2"))
    # A task that settles its entries in parts may name several documents of a class.  Equal sets link.
    own_class = digests.where("id is not null").join(classes, ["size", "digest", "digest2"]).where("id <> class").select("id", "class")
    found = saved(meetings.select("id").distinct().join(own_class, "id").select(F.col("id").alias("a"), F.col("class").alias("b")).distinct())
    compared = None
    for number in range(ROUNDS + 1):
        # Each document meets one other: of the hubs of its shingles that it could link to, the one it shares most with.
        alike = near.groupBy("id", "id2").count().join(outlines, "id").join(outlines2, "id2").where(_alike(percent))
        alike = alike.select(F.greatest("id", "id2").alias("a"), F.least("id", "id2").alias("b"), "id", "id2", "count")
        if compared:
            alike = alike.join(compared, ["a", "b"], "left_anti")
        met = saved(alike.groupBy("id").agg(F.max_by(F.struct("a", "b"), F.struct("count", -F.col("id2"))).alias("pair")).select("pair.*").distinct())
        compared = compared.union(met) if compared else met
        found = saved(found.union(links(known, met, shingle, percent)))
        labels = components(found)
        grouped = saved(_ungrouped(meetings, labels))
        if grouped.isEmpty():
            break
        hubs = grouped.groupBy("key").agg(F.min_by(F.struct(
            F.col("id").alias("id2"), F.col("size").alias("size2"), F.col("place").alias("place2"), F.col("label").alias("label2"),
        ), F.xxhash64("id", F.lit(number))).alias("hub")).select("key", "hub.*")
        near = grouped.join(hubs, "key").where((F.col("label") != F.col("label2")) & _possible(percent)).select("id", "id2")
    grouped = grouped.join(outlines.select("id", "outline"), "id").select("key", "id", "size", "place", "label", "main", "outline")
    others = grouped.where("label <> main").toDF("key", "id2", "size2", "place2", "label2", "main2", "outline2")
    rest = saved(grouped.join(others, "key").where((F.col("label") < F.col("label2")) & _possible(percent) & _alike(percent)).select(
        F.greatest("id", "id2").alias("a"), F.least("id", "id2").alias("b")).distinct().join(compared, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        labels = components(found.union(links(known, rest, shingle, percent)))

    own = digests.join(classes, ["size", "digest", "digest2"], "left")
    return own.join(labels.withColumnRenamed("id", "class"), "class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("label", "class", "id")).alias("component_id"))


def _ungrouped(meetings: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of shingles whose documents are in several groups, with each one's group and the shingle's smallest group."""
    grouped = meetings.select("key", "id", "size", "place").join(labels, "id", "left").select(
        "key", "id", "size", "place", F.coalesce("label", "id").alias("label"))
    mixed = grouped.groupBy("key").agg(F.min("label").alias("main"), F.max("label").alias("last")).where("main < last")
    return grouped.join(mixed.select("key", "main"), "key")


def _possible(percent: int) -> Column:
    """The length and positional filter on joined rows."""
    most = F.least("place", "place2") + F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2"))
    return most * (100 + percent) >= percent * (F.col("size") + F.col("size2"))


def _alike(percent: int) -> Column:
    """Suffix filter on joined rows: in a range where only one set has an odd number, an element isn't shared."""
    differing = sum(F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("outline2")[i])) for i in range(OUTLINE))
    return differing * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("size2"))
