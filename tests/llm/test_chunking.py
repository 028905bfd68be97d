"""Tests for content-defined chunking and deduplicating long passages, keeping the first copy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from seriate.llm import jobs, remove_repeated_passages
from seriate.llm.batches import flatten_bytes
from seriate.llm.chunking import GEAR_TABLE, find_chunk_boundaries, gear_hashes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

_UNSPACED_TEXT = "".join(random.Random(0).choices("漢字仮名交じり文abc123", k=6_000))


def split_into_chunks(*texts: str | None) -> list[bytes]:
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    return [
        data[start:end].tobytes()
        for start, end in pairwise(find_chunk_boundaries(data, offsets, radius=20))
    ]


def find_long_runs(chunks: list[bytes], flags: list[bool]) -> list[dict]:
    runs, offset = [], 0
    for chunk, is_flagged in zip(chunks, flags):
        if is_flagged:
            start = (
                runs.pop()["start"] if runs and runs[-1]["end"] == offset else offset
            )
            runs.append({"start": start, "end": offset + len(chunk)})
        offset += len(chunk)
    return [run for run in runs if run["end"] - run["start"] >= 80]


def compute_reference_results(docs: list[tuple[int, str | None]]) -> list[dict]:
    doc_frequency = Counter(
        chunk for _, text in docs for chunk in set(split_into_chunks(text))
    )
    first_seen, results = {}, []
    for doc_id, text in sorted(docs):
        chunks = split_into_chunks(text)
        duplicate_flags = [
            first_seen.setdefault(c, (doc_id, i)) != (doc_id, i)
            for i, c in enumerate(chunks)
        ]
        shared_flags = [
            is_duplicate or doc_frequency[chunk] > 1
            for chunk, is_duplicate in zip(chunks, duplicate_flags)
        ]
        removed_spans, shared_spans = find_long_runs(
            chunks, duplicate_flags
        ), find_long_runs(chunks, shared_flags)
        remaining_bytes = bytearray().join(chunks)
        for span in reversed(removed_spans):
            del remaining_bytes[span["start"] : span["end"]]
        results.append(
            {
                "doc_id": doc_id,
                "text": text and remaining_bytes.decode(),
                "removed_bytes": sum(
                    span["end"] - span["start"] for span in removed_spans
                ),
                "removed_spans": removed_spans,
                "shared_bytes": sum(
                    span["end"] - span["start"] for span in shared_spans
                ),
            }
        )
    return results


def test_gear_hashes_match_rolling_hash():
    data = random.Random(0).randbytes(500)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**32)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@pytest.mark.parametrize(
    "text", [generate_prose(0, 3_000), _UNSPACED_TEXT], ids=["words", "no spaces"]
)
def test_insertion_changes_only_nearby_chunks(text):
    before = split_into_chunks(text)
    after = split_into_chunks(text[:1_000] + "new" + text[1_000:])
    assert "".join(chunk.decode() for chunk in before) == text
    assert len(before) > 200 and len(set(map(len, before))) > 10
    assert len(set(before) - set(after)) <= 4


def test_chunking_is_independent_of_adjacent_documents():
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [_UNSPACED_TEXT]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    def make_text(doc_id: int) -> str:
        return f"{generate_prose(1_000 + doc_id, 40 + doc_id % 7)} {generate_prose(doc_id % 100, 51)} {generate_prose(2_000 + doc_id, 30)}"

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    for row in collect_rows(remove_repeated_passages(docs_df)):
        assert (row["text"] == make_text(row["doc_id"])) == (row["doc_id"] < 100)
        assert row["text"].startswith(
            generate_prose(1_000 + row["doc_id"], 40 + row["doc_id"] % 7)
        )


@pytest.mark.parametrize("line", ["Of ", "der ", "click here to buy\n", "漢字 "])
def test_removes_short_line_repeated_for_over_fifty_words(spark, line):
    # The spam is synthetic test data.
    spam = line * (52 // len(line.split()))
    contexts = [
        (generate_prose(doc_id, 40), generate_prose(100 + doc_id, 40))
        for doc_id in range(20)
    ]
    docs = [
        (doc_id, f"{prefix} {spam}{suffix}")
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    rows = collect_rows(
        remove_repeated_passages(documents(spark, docs)).orderBy("doc_id")
    )
    assert len(rows) == len(docs) and line in rows[0]["text"]
    for row in rows:
        prefix, suffix = contexts[row["doc_id"]]
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        assert row["removed_bytes"] >= len(spam.encode()) - 32 - 3 * len(line.encode())


def test_edge_case_documents_match_reference(spark):
    unique_id_docs = list(
        {
            doc_id: text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id is not None
        }.items()
    )
    docs_df = with_conflicting_columns(documents(spark, unique_id_docs))
    assert_same_rows(
        remove_repeated_passages(docs_df), compute_reference_results(unique_id_docs)
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 100) for seed in range(3))
    rows = [(None, text_a), (5, text_a), (5, text_a), (5, text_b), (None, text_c)]
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    )
    assert_same_rows(
        actual,
        [{"doc_id": doc_id, "text": text} for doc_id, text in [(None, ""), *rows[1:]]],
    )


def test_job_matches_reference_on_sample(spark, sample_dir, sample):
    assert_same_rows(
        jobs.deduplicated_passages(spark, sample_dir), compute_reference_results(sample)
    )


def test_empty_table(spark):
    assert not collect_rows(remove_repeated_passages(documents(spark, [])))
