"""Byte-level BPE tokens of texts, and texts from tokens.

The merge ranks are compiled into a finite-state transducer.  A state stands for all
tokens that the bytes read so far may have begun, and lists the tokens that can end
there; states are worked out when a text first needs them.  Of the listed tokens
exactly one can follow what stands before it.  Tokens are emitted when a piece of text
ends or, in a long piece, as soon as all ways to go on agree on them.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import blocks

#: How texts are cut before merging: contractions, words, numbers, punctuation, white space.  It is the vocabulary's
#: own pattern, with White_Space for \s, which in Python also takes in the separators U+001C to U+001F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Different pieces of text, and pairs of tokens, that a worker remembers before it starts afresh.
KEPT_PIECES, KEPT_PAIRS = 300_000, 400_000
#: Bytes of a long piece that are read before its settled tokens are emitted.
LOOKAHEAD = 1 << 16

#: Above every rank.
NEVER = 1 << 40

class Transducer(dict):
    """Maps a piece of text to its tokens, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.lengths.values())
        self.edges: dict[int, dict[bytes, list[tuple[bytes, int]] | None]] = {0: {}, -1: {}}
        # A trie of the tokens: node and byte to next node, and the tokens that end at nodes.
        self.children: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.ends[node] = rank
        self.nodes: list[tuple[int, ...]] = [(0,)]  # per state, the nodes of the tokens begun, longest first
        self.outputs: list[tuple[tuple[tuple[int, int], ...], int]] = [((), -1)]  # longer tokens that may end there, and the shortest
        self.numbers: dict[tuple[int, ...], int] = {}
        self.steps: dict[int, int] = {}  # state and byte to next state
        self.adjacent: dict[int, bool] = {}

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes a token: what is left when all lower ranks have been merged."""
        parts, own = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == own:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """How the first (side 0) or last (side -1) part of a token grows: each part, and the rank at which it is merged on.

        None for a token that merging never makes.
        """
        known = self.edges[side].get(token, ())
        if known == ():
            if len(token) == 1:
                known = [(token, NEVER)]
            else:
                halves = self._halves(token)
                inner = self._edge(halves[side], side) if len(halves) == 2 and all(h in self.ranks and self._edge(h, side) for h in halves) else None
                known = inner and [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, NEVER)]
            self.edges[side][token] = known
        return known

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging can leave these two tokens side by side (or the right one at the start).

        It can't if, at some moment, the parts at their border merge before either is merged on inside its own token.
        """
        after = self._edge(self.tokens[right], 0)
        if left < 0 or not after:
            return bool(after)
        before, i, j = self._edge(self.tokens[left], -1), 0, 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until and across < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> int:
        reached = tuple([n for node in self.nodes[state] if (n := self.children.get(node << 8 | byte))])
        number = self.numbers.setdefault(reached, len(self.nodes))
        if number == len(self.nodes):
            self.nodes.append((*reached, 0))
            *longer, shortest = [self.ends[node] for node in reached if node in self.ends]
            self.outputs.append((tuple([(self.lengths[token], token) for token in longer]), shortest))
        self.steps[state << 8 | byte] = number
        return number

    def _fits(self, pair: int) -> bool:
        if len(self.adjacent) >= KEPT_PAIRS:
            self.adjacent.clear()
        fits = self.adjacent[pair] = self._adjacent(pair >> 32, pair & 0xFFFFFFFF)
        return fits

    def _emit(self, last: list[int], at: int) -> list[int]:
        """The tokens up to a place, given the last token before each place."""
        found = []
        while at:
            found.append(last[at])
            at -= self.lengths[last[at]]
        return found[::-1]

    def _agreed(self, last: list[int]) -> int:
        """The last place at which all ways to go on have a border."""
        borders = set(range(max(0, len(last) - self.longest), len(last)))
        while len(borders) > 1:
            at = max(borders)
            borders.remove(at)
            borders.add(at - self.lengths[last[at]])
        return borders.pop()

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        found: list[int] = []
        last = [-1]  # per place since the last emitted token, the token that ends there if the text does
        state, steps, outputs, adjacent = 0, self.steps, self.outputs, self.adjacent
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                settled = self._agreed(last)
                found += self._emit(last, settled)
                del last[:settled]
            for byte in piece[start : start + LOOKAHEAD]:
                state = steps.get(state << 8 | byte) or self._step(state, byte)
                longer, token = outputs[state]
                for length, longer_token in longer:
                    pair = last[-length] << 32 | longer_token
                    fits = adjacent.get(pair)
                    if fits or fits is None and self._fits(pair):
                        token = longer_token
                        break
                last.append(token)
        return found + self._emit(last, len(last) - 1)

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) < 100:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _splitter(text)))


_splitter = regex.compile(SPLIT_PATTERN).findall


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of tokens; a character may be split over tokens and chunks.

    An incremental UTF-8 state machine holds back unfinished characters.  Bytes that
    are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, chunk)))
    yield machine.decode(b"", final=True)


def _decoded(packed: bytes, tokens: dict[int, bytes]) -> str:
    ids = np.frombuffer(packed, dtype="<u4")
    return "".join(decode_stream((ids[i : i + 65536].tolist() for i in range(0, len(ids), 65536)), tokens))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _transducer(content: bytes) -> Transducer:
    return Transducer(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                 round_trip: bool = False) -> DataFrame:
    """Encode every whole text: the id, ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit integers).

    With ``round_trip`` the tokens are also decoded again, into ``decoded``, to check them against the texts.

    ``ranks`` is the content of a rank file, about a megabyte, which is sent to every
    worker once.  No special tokens are recognised.  Null and empty texts have no
    tokens.  Ids may be null or repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for block in blocks(batches, "text"):
            tokens = [transducer.encode(text.as_py() or "") for text in block["text"]]
            columns = {"id": block["id"], "n_tokens": pa.array([len(t) // 4 for t in tokens], pa.int64()), "tokens": pa.array(tokens, pa.binary())}
            if round_trip:
                columns["decoded"] = pa.array([_decoded(t, transducer.tokens) for t in tokens], pa.string())
            yield pa.record_batch(columns)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, tokens binary" + ", decoded string" * round_trip
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the column ``tokens`` of :func:`encode_texts` by ``decoded``, the text; null tokens give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c != "tokens"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            texts = [_decoded(packed.as_py() or b"", tokens) for packed in batch["tokens"]]
            yield pa.record_batch({c: batch[c] for c in kept} | {"decoded": pa.array(texts, pa.string())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name in kept)
    return encoded.mapInArrow(decode, f"{schema}, decoded string")
