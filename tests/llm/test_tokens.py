"""Test that tokenizing texts in pieces matches the tokenizer library's output for whole texts."""

from __future__ import annotations

import random
from itertools import chain

import pyarrow as pa
import pytest

from seriate.llm import count_tokens, jobs
from seriate.llm.tables import resolve_tokenizer_path
from seriate.llm.tokens import PieceEncoder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

# Text fragments that tokenize specially next to a piece boundary.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0  　́aZΣ1'.à。",
    "▁",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_library_for_edge_case_and_random_texts(
    spark, library_encoder, name
):
    rng = random.Random(0)
    random_rows = [
        (i, "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=12))) for i in range(3_000)
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS + random_rows))
    docs_with_stale_counts = docs.withColumn("n_tokens", docs.doc_id)
    actual = count_tokens(
        docs_with_stale_counts, resolve_tokenizer_path(name), batch_bytes=1_000
    )
    encode = library_encoder(name)
    expected = [
        row | {"n_tokens": len(encode(row["text"] or ""))} for row in collect_rows(docs)
    ]
    assert_same_rows(actual, expected)


def test_splits_long_text_into_evenly_sized_batches(spark):
    encoder = PieceEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), batch_bytes=2_000
    )
    text = generate_prose(0, 5_000)
    batches = [
        b"".join(pieces.to_pylist())
        for _, pieces in encoder.split(pa.array(["", text]))
    ]
    assert b"".join(batches) == text.encode()
    assert all(abs(len(batch) - 2_000) < 30 for batch in batches[:-1])


def test_batched_sentencepiece_ids_match_library(spark, library_encoder):
    name = "piece_bpe_32k.model"
    text = " x;\r\n" + generate_prose(0, 5_000) + " "
    encoder = PieceEncoder(spark, resolve_tokenizer_path(name), batch_bytes=2_000)
    batches = [
        encoder.ids(pieces)[0].tolist()
        for _, pieces in encoder.split(pa.array(["", text]))
    ]
    assert len(batches) > 10
    assert [token for batch in batches for token in batch] == library_encoder(name)(
        text
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_does_not_merge_tokens_across_pieces(
    spark, library_encoder, name
):
    rng = random.Random(1)
    fragments = [*_EDGE_CASE_FRAGMENTS, "\x7f", "\x7f ", "\0", "<|endoftext", "|>"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5_000)]
    encoder = PieceEncoder(spark, resolve_tokenizer_path(name), 20_000)
    encode = library_encoder(name)
    batches = [
        encoder.ids(pieces)[0].tolist() for _, pieces in encoder.split(pa.array(texts))
    ]
    assert encoder.splits_texts
    assert list(chain(*batches)) == list(chain(*map(encode, texts)))


def test_job_counts_sample_tokens_without_shuffle(
    spark, sample_dir, sample, library_encoder
):
    counts = jobs.token_counts(spark, sample_dir)
    encode = library_encoder("word_bpe_49k.json")
    lengths = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample
    ]
    assert_same_rows(
        counts,
        [
            {"doc_id": k, "n_bytes": b, "n_tokens": n, "over_limit": n > 2048}
            for k, b, n in lengths
        ],
    )
    assert "Exchange" not in get_executed_plan(counts)


def test_empty_table(spark):
    assert not collect_rows(
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="ends in .json or .model"):
        count_tokens(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.tiktoken")
        )
