"""Tests that PhraseIndex phrase and proximity matches agree with a brute-force scan."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriate.llm import PhraseIndex, contamination_report, drop_contaminated, jobs
from seriate.llm.batches import lengths_to_offsets
from seriate.llm.postings import decode_postings, encode_postings
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import SMALL_PARTITIONS_CONFIG, new_session_with_config

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ... "),
    (3, "ONE"),
    (9, "ha " * 12),
    (10, "Ha, ha!"),
    (10, "Ha, ha!"),
    (11, generate_prose(2, 80)[100:260].replace(" ", " - ")),
    (None, generate_prose(4, 60)[:150]),
    (12, "one two words"),
    (13, "İstanbul École"),
]


@given(st.lists(st.sets(st.integers(0, 2**31 - 1), min_size=1).map(sorted)))
def test_postings_round_trip(postings):
    positions = np.array(sum(postings, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, postings)))
    decoded, decoded_offsets = decode_postings(encode_postings(positions, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        positions.tolist(),
        offsets.tolist(),
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    items = with_conflicting_columns(documents(spark, EDGE_CASE_ITEMS, "item_id"))
    report = contamination_report(PhraseIndex.build(docs), items)
    assert_same_rows(
        report, plain.compute_overlap_report(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS)
    )

    rows = collect_rows(docs)
    overlaps = plain.compute_overlap_report(
        [(row["doc_id"], row["text"]) for row in rows], EDGE_CASE_ITEMS
    )
    clean_rows = [
        row for row, overlap in zip(rows, overlaps) if not overlap["contaminated"]
    ]
    assert len(clean_rows) == len(rows) - 6
    assert_same_rows(drop_contaminated(docs, items), clean_rows)


@pytest.mark.parametrize("window, slop", [(6, 0), (6, 1), (7, 3)])
def test_phrase_and_proximity_search_across_segments_and_blocks(
    spark, tmp_path, window, slop
):
    rng = random.Random(slop)
    docs = [
        (i, " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=i % 40)))
        for i in range(200)
    ]
    items = [(i, " ".join(rng.choices("abcdef", k=3 + i % 9))) for i in range(30)]
    PhraseIndex.build(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=4_000
    )
    index = PhraseIndex(spark, str(tmp_path / "index"))
    benchmark = documents(spark, items, "item_id")

    expected = plain.compute_overlap_report(docs, items, window, slop)
    assert 10 < sum(row["contaminated"] for row in expected) < 190
    assert_same_rows(contamination_report(index, benchmark, window, slop), expected)
    multi_block_matches = index.search(benchmark, window, slop, block_bytes=3_000)
    assert_same_rows(
        multi_block_matches, collect_rows(index.search(benchmark, window, slop))
    )


def test_multi_block_search_does_not_collect_items_to_driver(spark, monkeypatch):
    texts = [(doc_id, generate_prose(doc_id, 20)) for doc_id in range(12)]
    index = PhraseIndex.build(documents(spark, texts))
    items = documents(spark, texts, "item_id")
    with monkeypatch.context() as patch:
        for action in "toLocalIterator", "collect", "toArrow":
            patch.setattr(
                type(items), action, lambda *_: pytest.fail("rows were fetched")
            )
        results = [index.search(items, block_bytes=size) for size in (1, 1 << 30)]
    expected = [
        {"doc_id": doc_id, "item_id": str(doc_id), "start": 0, "end": 20}
        for doc_id, _ in texts
    ]
    for matches in results:
        assert_same_rows(matches.drop("segment", "doc_no"), expected)


def test_phrase_matches_do_not_cross_document_boundaries(spark):
    docs = spark.createDataFrame(
        [(1, "x a b"), (2, "c a b c")], "doc_id long, text string"
    )
    matches = PhraseIndex.build(docs.coalesce(1)).search(
        documents(spark, [(7, "a b c")], "item_id")
    )
    assert [
        (row["doc_id"], row["start"], row["end"]) for row in collect_rows(matches)
    ] == [(2, 1, 4)]


@pytest.mark.parametrize(
    "docs, items",
    [([], EDGE_CASE_ITEMS), (EDGE_CASE_DOCUMENTS, []), ([(1, "")], [(1, "")])],
)
def test_empty_tables(spark, docs, items):
    index = PhraseIndex.build(documents(spark, docs))
    report = contamination_report(index, documents(spark, items, "item_id"))
    assert_same_rows(report, plain.compute_overlap_report(docs, items))


def test_job_matches_duckdb_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = (
            connection.sql(jobs.BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir), expected)


def test_index_stores_one_row_per_segment_not_per_term(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(10)]
    ).coalesce(1)
    PhraseIndex.build(docs, str(tmp_path / "index"))
    assert spark.read.parquet(str(tmp_path / "index")).count() == 10 + 1


def test_rejects_row_per_term_index_format(spark, tmp_path):
    term_df = spark.sql(
        "SELECT 0L AS segment, binary('one') AS term, x'00' AS positions"
    )
    term_df.write.parquet(str(tmp_path / "index"))
    with pytest.raises(Exception, match="build it again"):
        PhraseIndex(spark, str(tmp_path / "index")).search(
            documents(spark, EDGE_CASE_ITEMS, "item_id")
        )


def test_drop_contaminated_avoids_shuffle_when_few_documents_match(spark):
    session = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG)
    docs = session.createDataFrame(
        [(1, "x a b"), (2, "b a")], "doc_id long, text string"
    )
    clean_df = drop_contaminated(docs, documents(session, [(7, "a b")], "item_id"))
    assert [row.doc_id for row in clean_df.collect()] == [2]
    assert (
        "hashpartitioning"
        not in clean_df._jdf.queryExecution().executedPlan().toString()
    )
