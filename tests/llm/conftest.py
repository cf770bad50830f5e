"""A session whose tables and files go to the tests' own shared folder."""

from __future__ import annotations

import os

import pytest

from harvestlens.llm.tables import ready
from harvestlens.llm.tokens import read_definition

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    return ready(spark)


@pytest.fixture(scope="session")
def byte_tokens() -> str:
    return read_definition(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_tokens() -> str:
    return read_definition(os.path.join(TOKENIZERS, "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def docs_of(corpus):
    """Documents from texts, numbered from 0, with columns that operators must not trip over."""

    def make(texts):
        rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
        return corpus.createDataFrame(rows, "doc_id long, text string, label string, length int, shard int")

    return make
