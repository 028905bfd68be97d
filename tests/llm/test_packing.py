"""Tests that sequence packing preserves all token IDs in order and chooses minimum-cost cuts."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriate.llm import CutPenalties, assemble_sequences, jobs, pack_documents
from seriate.llm.packing import choose_cuts
from seriate.llm.tables import read_corpus_table, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.plain import assert_packed
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import new_session_with_config

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def pack(docs, **options):
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=1, **options
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=10)
)
def test_choose_cuts_minimizes_cost(spans):
    penalties = dict(
        zip(
            accumulate(length for length, _ in spans), (penalty for _, penalty in spans)
        )
    )
    *inner_offsets, end = penalties

    def total_cost(cuts) -> float:
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *subset, end]
        for n in range(len(spans))
        for subset in combinations(inner_offsets, n)
    )
    cuts = choose_cuts(penalties.items(), window=10)
    assert (cuts[0], cuts[-1], total_cost(cuts)) == (
        0,
        end,
        min(map(total_cost, candidates)),
    )


@pytest.mark.parametrize(
    "window, run_docs, stretch_bytes", [(2048, 1024, 1 << 20), (50, 2, 700)]
)
def test_edge_case_documents_round_trip(
    spark, library_encoder, window, run_docs, stretch_bytes
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    pieces = pack(docs, window=window, run_docs=run_docs, stretch_bytes=stretch_bytes)
    assert_packed(
        collect_rows(pieces),
        EDGE_CASE_DOCUMENTS,
        library_encoder(TOKENIZER_FILENAME),
        window,
    )


def test_penalties_trade_off_padding_against_sentence_boundary_cuts(spark):
    docs = documents(
        spark, [(i, " ".join(["The cat sat down."] * 5)) for i in range(12)]
    )
    low_penalty_pieces = collect_rows(
        pack(docs, window=40, penalties=CutPenalties(between_sentences=1))
    )
    high_penalty_pieces = collect_rows(
        pack(docs, window=40, penalties=CutPenalties(between_sentences=100))
    )
    assert {piece["start"] % 5 for piece in low_penalty_pieces} == {0}
    assert len({piece["sequence_id"] for piece in low_penalty_pieces}) == 9
    assert [piece["length"] for piece in high_penalty_pieces] == [26] * 12


def test_output_is_independent_of_row_order_partitioning_and_batch_size(spark):
    rows = [(i * i * 1_000_003, generate_prose(i, 30 + i % 90)) for i in range(300)]
    other_session = new_session_with_config(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )
    options = {"window": 256, "run_docs": 32, "stretch_bytes": 9_000}
    pieces = collect_rows(pack(documents(spark, rows), **options))
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 4
    assert_same_rows(pack(documents(other_session, rows[::-1]), **options), pieces)


def test_duplicate_doc_ids_do_not_skew_runs(spark, library_encoder):
    rows = [([None, 500, i][i % 3], generate_prose(i, 12)) for i in range(1_200)]
    pieces = collect_rows(pack(documents(spark, rows), window=128, run_docs=32))
    docs_per_run = Counter(
        piece["sequence_id"] >> 32 for piece in pieces if piece["start"] == 0
    )
    assert max(docs_per_run.values()) < 100
    assert_packed(pieces, rows, library_encoder(TOKENIZER_FILENAME), 128)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, library_encoder):
    encode = library_encoder(TOKENIZER_FILENAME)
    pieces = pack(documents(spark, [(1, "a b"), (2, "c d"), (3, "e f g")]), window=8)
    first, second = collect_rows(
        assemble_sequences(pieces, pad_id=7, window=8).orderBy("sequence_id")
    )
    token_ids = [
        np.frombuffer(row["token_ids"], "<u4").tolist() for row in (first, second)
    ]
    assert token_ids == [
        [*encode("a b"), 1, *encode("c d"), 1, 7, 7],
        [*encode("e f g"), 1],
    ]
    assert (first["doc_ids"], first["offsets"], first["n_tokens"]) == (
        [1, 2],
        [0, 3],
        6,
    )


def test_job_has_low_padding_ratio_and_single_shuffle(
    spark, sample_dir, sample, library_encoder
):
    pieces = collect_rows(
        jobs.pack_with_checksums(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert (
        assert_packed(pieces, sample, library_encoder(TOKENIZER_FILENAME), 2048) < 0.02
    )
    assert all(
        zlib.crc32(piece.pop("token_ids")) == piece["ids_crc32"] for piece in pieces
    )
    manifest = jobs.packed_pieces(spark, sample_dir)
    assert get_executed_plan(manifest).count("Exchange") == 1
    assert_same_rows(manifest, pieces)


def test_empty_table(spark):
    assert not collect_rows(assemble_sequences(pack(documents(spark, [])), pad_id=0))
