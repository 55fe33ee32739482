"""Byte-level BPE against the tiktoken library and an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from shelfscan.llm import bpe
from shelfscan.llm.jobs import ranks_content

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  x", "it's we'll", "a" * 5000, "é" * 300 + "漢字かな 🙂🙂", "\x00\x1c\x85  x", "<|endoftext|> 12345",
       "the " * 20000, "!!??" * 50]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return ranks_content()


def test_random_strings_encode_as_the_library_does(ranks):
    table = bpe.parse_ranks(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    transducer, rng = bpe.Transducer(table), random.Random(1)
    letters = "etaoinshrdlu  étß'漢\n.0"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(60)))
        assert np.frombuffer(transducer.encode(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_long_pieces_encode_in_parts(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "LOOKAHEAD", 200)
    table, rng = bpe.parse_ranks(ranks), random.Random(2)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    for letters in ("a", "ab", "etaoin", "é漢"):
        text = "".join(rng.choices(letters, k=3000))
        assert np.frombuffer(bpe.Transducer(table).encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_tables_encode_and_decode(spark, ranks):
    table = bpe.parse_ranks(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    df = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, tokens string")
    encoded = bpe.encode_texts(df, ranks)
    assert sorted(bytes(r.tokens) for r in encoded.collect()) == sorted(
        np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in ODD)
    assert all(r.decoded == library.decode(np.frombuffer(r.tokens, "<u4").tolist()) for r in bpe.encode_texts(df, ranks, round_trip=True).collect())
    decoded = bpe.decode_tokens(encoded, ranks)
    assert decoded.columns == ["doc_id", "n_tokens", "decoded"]
    assert sorted(r.decoded for r in decoded.collect()) == sorted(t or "" for t in ODD)
    assert bpe.decode_tokens(bpe.encode_texts(df.limit(0), ranks), ranks).count() == 0


def test_decoding_holds_back_split_characters():
    tokens = {0: b"a\xe2", 1: b"\x82", 2: b"\xacb", 3: b"\xff"}
    assert list(bpe.decode_stream([[0], [1], [2, 3], [0]], tokens)) == ["a", "", "€b�", "a", "�"]
