"""Small made-up texts that the operators' tests share."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table; it has extra columns, some called like results."""
    def build(texts: list[str | None]):
        rows = [(i, text, "x", 0.5, "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, part string, score double, id string")

    return build


#: Texts that are null, blank, of one character, very long, without spaces, or hold signs of many kinds.
ODD = [None, "", " \n\t ", "a", "é" * 3000, "word " * 40_000, "日本語 テキスト", "x\0y <|endoftext|> 12½ İ ΣΑΣ", "a b", "a b"]
