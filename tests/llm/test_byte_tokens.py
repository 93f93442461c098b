"""Byte-level BPE against the library that the ranks were made for."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casepanel.llm.byte_tokens import ByteEncoder, EncodedText, decode_tokens, encode_texts

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "　", "a", "the", "ing", "é", "漢字", "🙂", "1", "23", "!", "...", "AAAA", "࢏"]


@pytest.fixture(scope="module")
def encoder():
    return ByteEncoder(RANKS.read_bytes())


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANKS.read_bytes().splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(st.lists(st.sampled_from(PARTS)).map("".join), st.text()))
def test_encodes_like_the_library_and_back(encoder, library, text):
    packed = encoder.encode(text)
    assert ids(packed) == library.encode_ordinary(text)
    assert encoder.decode(packed) == text.encode()


def test_every_prefix_of_a_word_is_in_its_table(encoder, library):
    word = "antidisestablishmentarianismus" * 3
    table = encoder.extend([-1], word.encode())
    assert all(encoder.read(table, word.encode(), n) == library.encode_ordinary(word[:n]) for n in range(1, len(word) + 1))


def test_edits_keep_the_tokens_right_without_a_new_start(encoder, library):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice(PARTS) for _ in range(rng.randrange(n)))
    for _ in range(400):
        text = EncodedText(encoder, some(100))
        for _ in range(5):
            start = rng.randrange(len(text.text) + 1)
            text.replace(start, min(len(text.text), start + rng.randrange(6)), some(4))
            text.append(some(3))
            assert ids(text.tokens) == library.encode_ordinary(text.text)
    long = EncodedText(encoder, "some words and more of them, " * 20_000)
    assert long.replace(300_000, 300_004, "new") < 40


def test_whole_texts_in_tables(spark, library):
    texts = [None, "", "x" * 50_000, "one two\n" * 30_000, "déjà vu"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (4, "déjà vu")], "doc_id int, text string").selectExpr("*", "text AS id", "text AS tokens")
    rows = decode_tokens(encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row["id"] is None else texts[row["id"]] or ""
        assert ids(row["tokens"]) == library.encode_ordinary(text) and bytes(row["data"]) == text.encode()
    assert decode_tokens(encode_texts(docs.limit(0), RANKS), RANKS).collect() == []
