"""A positional inverted index of a corpus, and exact phrase and proximity search in it.

The index is a table of segments.  A segment holds some whole documents: for each of
their terms the ascending word positions at which it stands.  Every segment answers
for its own documents, so no term's list ever has to meet in one place, however common
the term is; the searched phrases travel to the segments, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.repeats import pack_steps, unpack_steps
from shelfscan.llm.words import ALNUM_FOLDED, blocks, split

#: Words a segment has before it is closed.
SEGMENT_WORDS = 1_000_000
#: Segments in one file of the index, about 3 MB each.
SEGMENTS_PER_FILE = 8
#: Words of phrases that are sent to the segments at once.
BLOCK_WORDS = 500_000
#: Consecutive words that count as a copied passage.
PASSAGE = 10


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the postings of every word of every text to ``path`` and return the table.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.
    Documents without words, with a null id or with an id that repeats are kept as rows
    of their own.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, hashes, held = [], [], [], 0
        for block in blocks(batches, "text"):
            words = split(block["text"], ALNUM_FOLDED)
            ids.append(block["id"])
            counts.append(words.counts)
            hashes.append(words.hashes)
            held += len(words.hashes)
            if held >= SEGMENT_WORDS:
                yield _segment(ids, counts, hashes)
                ids, counts, hashes, held = [], [], [], 0
        if ids:
            yield _segment(ids, counts, hashes)

    segments = texts.mapInArrow(index, f"segment string, ids array<{kind}>, counts binary, terms binary, sizes binary, postings binary")
    segments.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).parquet(path)
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def _segment(ids: list[pa.Array], counts: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    own, words = pa.concat_arrays(ids), np.concatenate(hashes)
    order = np.argsort(words, kind="stable")
    terms, sizes = np.unique(words[order], return_counts=True)
    return pa.record_batch({
        "segment": [uuid4().hex], "ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), "counts": [np.concatenate(counts).astype(np.int32).tobytes()], "terms": [terms.tobytes()],
        "sizes": [sizes.astype(np.int32).tobytes()], "postings": [pack_steps(order)],
    })


@dataclass
class Phrases:
    """Phrases of one length: the words of some items, and where in them each phrase begins and whose it is."""

    length: int
    words: np.ndarray
    firsts: np.ndarray
    items: np.ndarray


class Segment:
    """The postings of one segment, with keys of term number and position in ascending order."""

    def __init__(self, row: dict):
        self.name, self.ids = row["segment"], row["ids"]
        self.bounds = np.concatenate(([0], np.cumsum(np.frombuffer(row["counts"], dtype=np.int32), dtype=np.int64)))
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.sizes = np.frombuffer(row["sizes"], dtype=np.int32).astype(np.int64)
        self.firsts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.positions = unpack_steps(row["postings"])
        self.keys = (np.repeat(np.arange(len(self.terms)), self.sizes) << 32) | self.positions

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Term numbers of word fingerprints, -1 for words that the segment doesn't have."""
        if not len(self.terms):
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def _rarest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each phrase's columns from its rarest term on; and, for every posting of that term, its phrase and position."""
        order = np.argsort(self.sizes[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        sizes = self.sizes[rarest]
        phrase = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return order, phrase, self.positions[self.firsts[rarest][phrase] + within]

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that the segment has, and the positions where they start.

        The rarest term's postings, moved back by its offset, are intersected with those
        of the next rarest, and so on.
        """
        numbers, length = self.numbers(phrases.words), phrases.length  # every word once, however many phrases overlap in it
        missing = np.concatenate(([0], np.cumsum(numbers < 0)))
        possible = np.flatnonzero(missing[phrases.firsts + length] == missing[phrases.firsts])
        if not len(possible):
            return possible, possible
        terms = numbers[phrases.firsts[possible, None] + np.arange(length)]
        order, phrase, start = self._rarest(terms)
        start = start - order[phrase, 0]
        for column in range(1, length):
            offset = order[phrase, column]
            wanted = (terms[phrase, offset] << 32) | np.maximum(start + offset, 0)
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            same = (self.keys[at] == wanted) & (start >= 0)
            phrase, start = phrase[same], start[same]
        doc = np.searchsorted(self.bounds, start, side="right")
        inside = start + length <= self.bounds[doc]
        return possible[phrase[inside]], start[inside]

    def near(self, words: np.ndarray, within: int) -> np.ndarray:
        """Positions of the rarest of some words where all others stand at most ``within`` words away."""
        terms = self.numbers(np.unique(words))[None, :]
        if not terms.size or (terms < 0).any():
            return np.empty(0, dtype=np.int64)
        order, _, at = self._rarest(terms)
        doc = np.searchsorted(self.bounds, at, side="right")
        low, high = np.maximum(at - within, self.bounds[doc - 1]), np.minimum(at + within, self.bounds[doc] - 1)
        good = np.ones(len(at), dtype=bool)
        for term in terms[0, order[0, 1:]]:
            next_one = np.minimum(np.searchsorted(self.keys, (term << 32) | low), len(self.keys) - 1)
            good &= (self.keys[next_one] >= (term << 32) | low) & (self.keys[next_one] <= (term << 32) | high)
        return at[good]


def _phrase_blocks(items: DataFrame, passage: int) -> Iterator[list[Phrases]]:
    """Passages of the items, by length, in blocks of bounded size.  Tasks split the texts; only word fingerprints arrive here."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split(block["text"], ALNUM_FOLDED)
            own = [words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pa.record_batch({"id": block["id"], "words": pa.array(own, pa.binary())})

    found, held = [], 0
    for row in items.mapInArrow(fingerprints, "id string, words binary").where("octet_length(words) > 0").toLocalIterator(prefetchPartitions=True):
        found.append((np.frombuffer(row["words"], dtype=np.uint64), row["id"]))
        held += len(found[-1][0])
        if held >= BLOCK_WORDS:
            yield _by_length(found, passage)
            found, held = [], 0
    yield _by_length(found, passage)


def _by_length(found: list[tuple[np.ndarray, str | None]], passage: int) -> list[Phrases]:
    groups: dict[int, list] = {}
    for words, item in found:
        groups.setdefault(min(passage, len(words)), []).append((words, item))
    result = []
    for length, own in groups.items():
        sizes = np.array([len(words) for words, _ in own])
        firsts = [start + np.arange(size - length + 1) for start, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True)]
        items = np.repeat(np.array([item for _, item in own], dtype=object), sizes - length + 1)
        result.append(Phrases(length, np.concatenate([words for words, _ in own]), np.concatenate(firsts), items))
    return result


def find_near(index: DataFrame, text: str, within: int) -> DataFrame:
    """Where all words of ``text`` stand close together, in any order.

    Returns ``id`` and ``position`` (of the rarest of the words in the document's part of
    the index) wherever each other word stands at most ``within`` words away.
    """
    words = split(pa.array([text], pa.string()), ALNUM_FOLDED).hashes
    kind = index.schema["ids"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            at = segment.near(words, within)
            doc = np.searchsorted(segment.bounds, at, side="right") - 1
            yield pa.record_batch({"id": segment.ids.take(pa.array(doc)), "position": pa.array(at - segment.bounds[doc], pa.int64())})

    return index.mapInArrow(search, f"id {kind.simpleString()}, position long")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Segment({c: batch[c][row].values if c == "ids" else batch[c][row].as_py() for c in batch.schema.names})


def find_copied_passages(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                         passage: int = PASSAGE) -> DataFrame:
    """Which indexed documents hold passages of ``passage`` consecutive words of an item.

    An item of fewer words, but not none, counts as one passage.  Returns one row per
    document: ``id``, ``n_words``, ``hits`` (the ranges of words inside any found
    passage, as pairs of first and last + 1) and ``items`` (distinct item ids as
    strings, sorted).  Items without text find nothing; an item without an id marks its
    words but isn't listed; items with the same id count as one.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"segment string, doc int, id {kind}, n_words long, hits array<struct<first:int, last:int>>, items array<string>"

    def searched(phrases: list[Phrases]) -> DataFrame:
        shared = index.sparkSession.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _segments(batches):
                yield _found(segment, shared.value)

        return index.mapInArrow(search, schema)

    queries = items.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    parts = [searched(phrases) for phrases in _phrase_blocks(queries, passage)]
    found = parts[0]
    if len(parts) > 1:  # every block has looked at every document
        found = reduce(DataFrame.unionAll, parts).groupBy("segment", "doc").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.withColumn("hits", _merged("hits"))
    return found.select("id", "n_words", "hits", "items")


def _merged(ranges: str) -> Column:
    """Overlapping and touching ranges as one."""
    return F.aggregate(
        F.array_sort(ranges), F.slice(ranges, 1, 0),
        lambda done, new: F.when((F.size(done) > 0) & (F.element_at(done, -1)["last"] >= new["first"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], new["last"]).alias("last"))),
        )).otherwise(F.concat(done, F.array(new))))


def _found(segment: Segment, phrases: list[Phrases]) -> pa.RecordBatch:
    n_words, n_docs = segment.bounds[-1], len(segment.ids)
    depth, items = np.zeros(n_words + 1, dtype=np.int64), [set() for _ in range(n_docs)]
    for group in phrases:
        which, start = segment.exact(group)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + group.length, -1)
        for doc, name in zip(np.searchsorted(segment.bounds, start, side="right") - 1, group.items[which], strict=True):
            if name is not None:
                items[doc].add(name)
    inside = np.cumsum(depth[:-1]) > 0
    totals = np.concatenate(([0], np.cumsum(inside)))[segment.bounds]
    hits = [[] for _ in range(n_docs)]
    for doc in np.flatnonzero(np.diff(totals)):
        own = np.concatenate(([False], inside[segment.bounds[doc] : segment.bounds[doc + 1]], [False]))
        turns = np.flatnonzero(own[1:] != own[:-1])
        hits[doc] = [{"first": int(f), "last": int(t)} for f, t in zip(turns[::2], turns[1::2], strict=True)]
    return pa.record_batch({
        "segment": pa.array([segment.name] * n_docs, pa.string()), "doc": pa.array(range(n_docs), pa.int32()),
        "id": segment.ids, "n_words": pa.array(np.diff(segment.bounds), pa.int64()),
        "hits": pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
    })
