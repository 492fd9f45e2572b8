"""Token ids of whole texts against the encoder's own, and the way back."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import tiktoken

from tokomart.llm import bytepairs

from .conftest import ODD


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture
def texts(rng):
    signs = ["a", "Z", "é", "日", "7", "½", " ", " ", "\n", "\t", "\x1f", "\x85", "'", "'s", "'re", "'ll", "!", "<|endoftext|>", "\0", "🙂"]
    mixed = ["".join(rng.choices(signs, [rng.random() for _ in signs], k=rng.randrange(400))) for _ in range(60)]
    return [*ODD, *mixed, "a" * 700, " " * 500 + "b", "x" + "'" * 300 + "re'", "日本" * 200, "ab \n" * 90 + "c" * 200 + " d" * 90]


def test_texts_in_small_chunks_have_the_ids_of_whole_texts(spark, documents, texts, path, plain):
    encoded = bytepairs.encode(documents(texts), path, chunk=60, overlap=12).collect()
    assert len(encoded) > 10 * len(texts)
    for i, text in enumerate(texts):
        pieces = sorted((row.piece, row.ids) for row in encoded if row.doc_id == i)
        assert [n for n, _ in pieces] == list(range(len(pieces)))
        assert sum((ids for _, ids in pieces), []) == plain.encode_ordinary(text or "")


@pytest.mark.parametrize("chunk", [bytepairs.CHUNK, 90])
def test_digests_are_those_of_the_whole_text(spark, documents, texts, path, plain, chunk):
    encoded = bytepairs.encode(documents(texts), path, chunk=chunk, overlap=20)
    found = {row.doc_id: row for row in bytepairs.digests(encoded, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_decoding_gives_raw_bytes_even_inside_a_character(spark, path, plain):
    ids = plain.encode_ordinary("🙂")
    assert len(ids) > 1
    halves = spark.createDataFrame([(1, ids[:1]), (2, ids[1:])], "n int, ids array<int>")
    found = halves.select("n", bytepairs.decode("ids", path).alias("b")).orderBy("n").collect()
    assert b"".join(bytes(row.b) for row in found).decode() == "🙂"


def test_a_million_blanks_are_encoded(path, plain):
    encoder = bytepairs.encoder(path)
    for blanks in (" ", "\n", " \n"):
        text = "x" + blanks * 5_000 + "y" + blanks * 1_000
        assert encoder.encode(text).tolist() == plain.encode_ordinary(text)
        assert encoder.tokens.decode(encoder.encode(blanks * 1_000_000 + "é")) == blanks * 1_000_000 + "é"


def test_repeated_keys_and_no_rows(spark, path):
    rows = spark.createDataFrame([(1, "word " * 40), (1, "word " * 40), (1, "a")], "doc_id string, text string")
    encoded = bytepairs.encode(rows, path, chunk=50, overlap=10)
    assert sorted(row.n_tokens for row in bytepairs.digests(encoded, path).collect()) == [1, 41, 41]
    assert bytepairs.digests(bytepairs.encode(rows.limit(0), path), path).count() == 0
