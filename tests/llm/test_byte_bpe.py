"""Byte-level encoding against the tiktoken library. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from earlysignal.llm import byte_bpe
from earlysignal.llm.bpe import read_vocabulary
from tests.llm.small_docs import EXTRA, documents, empty, texts

VOCABULARY = "byte_bpe_50k.tiktoken"
ODD = [
    "a" * 3001, "ab" * 900, "xxxxy" * 300, " \n\t  x 　 \x1c a\x85b  ", "日本語 текст 123 ١٢ ﬁ 𝒜🙂🙂", "<|endoftext|> it's I'LL we've 'd", "\x00\x7f", "   ",
    "".join(random.Random(2).choices("abcdefghij", k=1500)), "=" * 200 + "-" * 77 + "\n" * 40,
]


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteCodec(read_vocabulary(VOCABULARY))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_odd_texts_encode_as_by_the_library(codec, library):
    for text, (ids, decoded) in zip(ODD, codec.encode(ODD), strict=True):
        assert ids == " ".join(map(str, library.encode_ordinary(text))) and decoded == text.encode()


def test_a_small_memory_changes_nothing(codec, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMORY_WORDS", 5)
    monkeypatch.setattr(byte_bpe, "NEW_WORDS", 3)
    rows = [t or "" for t in texts().values()] * 2
    assert [ids for ids, _ in codec.encode(rows)] == [" ".join(map(str, library.encode_ordinary(t))) for t in rows]


def test_documents_round_trip(spark, library):
    rows = texts()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    got = byte_bpe.encode_bytes(documents(spark), read_vocabulary(VOCABULARY), with_ids=True).collect()
    assert {r.doc_id for r in got} == set(rows)
    for r in got:
        text = rows[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.token_ids, r.ids_sha256, r.decoded_sha256) == (len(ids), ids, digest(" ".join(map(str, ids)).encode()), digest(text.encode()))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    spec = read_vocabulary(VOCABULARY, os.environ["TOKENIZER_DIR"])
    twice = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    got = byte_bpe.encode_bytes(twice, spec).collect()
    assert sorted((r.doc_id is None, r.n_tokens) for r in got) == [(False, 2), (False, 2), (True, 2)]
    assert byte_bpe.encode_bytes(empty(spark), spec).collect() == [] and EXTRA
