"""Token counts against the tokenizer library's own encoding."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfscan.llm.tokencounts import count_tokens, whole_tokens

CONTENT = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
SCHEMA = "doc_id long, text string, id string, n_tokens int"


def by_library(docs):
    tokenizer = Tokenizer.from_str(CONTENT)
    return sorted(((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in docs), key=str)


def counted(spark, docs):
    df = spark.createDataFrame([(i, t, "", 0) for i, t in docs], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in count_tokens(df, CONTENT).collect()), key=str)


def test_matches_the_library(spark):
    # Made-up texts that mix words with signs, marks, rare spaces and written-out special tokens.
    rng = random.Random(11)
    parts = ["the", "The", "it's", "'the", "DON'T", "x1y22", "Straße", "ΣΑΣ", "İ", "é", "é", "́", " ", " ", "  ", "\n", "\t", "\x0b", "\x1c",
             "\x85", " ", " ", "　", "日本語", "👩‍👩‍👧", "...", "-", "'", "s", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "\x00", "ﬁ", "Å",
             "unbelievabilities", "٣", "½", "_", "ẛ̣", "힣", "가"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 5, 60])))) for i in range(3000)]
    docs += [(None, "no id"), (4, "repeated id"), (9000, None), (9001, "ab" * 50_000), (9002, "word " * 100_000)]
    assert counted(spark, docs) == by_library(docs)


def test_whole_tokens_are_single_tokens_of_the_library():
    tokenizer = Tokenizer.from_str(CONTENT)
    whole = whole_tokens(tokenizer)
    words = [piece for piece in whole if piece.isascii() and piece.isalpha()]
    assert len(words) > 10_000 and {len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)} == {1}


def test_tokenizers_that_keep_white_space_are_refused(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], SCHEMA), content)


def test_empty_table(spark):
    assert counted(spark, []) == []
