from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriate.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import Document
from tests.support.compare import read_parquet_rows


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]


@pytest.fixture(scope="session")
def sample_items(sample_dir) -> list[Document]:
    return [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    ]


@pytest.fixture(scope="session")
def library_encoder() -> Callable[[str], Callable[[str], list[int]]]:
    """Return a loader that maps a tokenizer file to its native library's full-text encoder."""

    @cache
    def load_encoder(filename: str) -> Callable[[str], list[int]]:
        if filename.endswith(".model"):
            return SentencePieceProcessor(
                model_file=resolve_tokenizer_path(filename)
            ).encode
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(filename))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return load_encoder
