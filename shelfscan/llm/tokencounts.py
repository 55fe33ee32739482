"""Token counts of texts without tokenising every word.

Most words of a text are single tokens.  Which vocabulary strings are is proved once, by
giving each of them to the merge rules alone.  Pre-tokens among them count as one;
only the others are merged.  Equal words are looked at once for many texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from shelfscan.llm.words import blocks

#: Words whose counts a task remembers, and the longest that it remembers, in characters.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
#: ASCII letters, then signs other than an apostrophe: such a word's pre-tokens are these two parts, in lower case.
PLAIN_WORD = re.compile(r"([A-Za-z]*)([!-&(-/:-@\[-`{-~]*)")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens that the tokenizer's merges turn into exactly one token."""
    suffix = tokenizer.model.end_of_word_suffix or ""
    pieces = (token.removesuffix(suffix) for token in tokenizer.get_vocab(with_added_tokens=False) if token.endswith(suffix))
    return frozenset(piece for piece in pieces if piece and len(tokenizer.model.tokenize(piece)) == 1)


class WordCounts(dict):
    """Tokens of each word (a run without ASCII white space), worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]) -> None:
        self.tokenizer, self.whole = tokenizer, whole
        normalizer = tokenizer.normalizer or Sequence([])
        self.normalize, self.split, self.merge = normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        if self.pre_tokens("Ab.,") != ["ab", ".,"] or self.pre_tokens("a b\tc") != ["a", "b", "c"]:
            raise ValueError("words can't be counted one by one: the tokenizer keeps white space or capitals, or joins letters with signs")

    def pre_tokens(self, text: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(text))]

    def __missing__(self, word: str) -> int:
        if any(token in word for token in self.added):
            count = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            plain = PLAIN_WORD.fullmatch(word)
            pieces = [part.lower() for part in plain.groups() if part] if plain else self.pre_tokens(word)
            count = sum(1 if piece in self.whole else len(self.merge(piece)) for piece in pieces)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


def text_lengths(texts: pa.Array, counts: WordCounts) -> np.ndarray:
    """How many tokens each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    encoded = words.dictionary_encode()
    each = np.array([counts[word] if word else 0 for word in encoded.dictionary.to_pylist()], dtype=np.int64)
    sums = np.concatenate(([0], np.cumsum(each[encoded.indices.to_numpy(zero_copy_only=False)])))
    return np.diff(sums[np.searchsorted(rows.to_numpy(zero_copy_only=False), np.arange(len(texts) + 1))])


def count_tokens(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``, as the tokenizer's own encoding gives them.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with a normaliser, a pre-tokeniser
    that drops white space, and byte-pair merges.  No tokens are put around a text;
    special tokens written out in a text count as the library counts them.  Null and
    empty texts have none.  Rows without an id or with a repeated one are counted like any other.
    Other columns are ignored.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    whole = WordCounts(tokenizer, whole_tokens(tokenizer)).whole
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(Tokenizer.from_str(tokenizer_json), whole)
        for block in blocks(batches, "text"):
            yield pa.record_batch({"id": block["id"], "n_bytes": pc.fill_null(pc.binary_length(block["text"]), 0).cast(pa.int64()),
                                   "n_tokens": pa.array(text_lengths(block["text"], counts), pa.int64())})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
