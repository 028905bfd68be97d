"""Tests that each corpus pipeline stage is applied to the full output of the previous stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from seriate.llm.tables import read_corpus_table
from seriate.sources.folders import materialize
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def run_stages_separately(spark, docs, data_dir: str) -> tuple[list[list], list[dict]]:
    """Return the (doc_id, text) pairs from each of the first four stages, and the packed pieces."""
    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            [(row["doc_id"], row["text"]) for row in collect_rows(docs)]
        )
    assert docs.where("n_chars != length(text)").isEmpty()
    return stage_outputs, collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    )


def test_stage_outputs_on_sample(
    spark, sample_dir, sample, sample_items, library_encoder
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    (filtered, deduplicated, decontaminated, redacted), pieces = run_stages_separately(
        spark, docs, sample_dir
    )

    assert set(sample) > set(filtered) > set(deduplicated) > set(
        decontaminated
    ) and len(decontaminated) > 0.7 * len(sample)
    assert dict(deduplicated).keys() == {
        row["component_id"] for row in plain.groups(filtered)
    }
    overlap = plain.compute_overlap_report(deduplicated, sample_items)
    assert dict(decontaminated).keys() == {
        row["doc_id"] for row in overlap if not row["contaminated"]
    }
    changed = set(redacted) - set(decontaminated)
    assert dict(redacted).keys() == dict(decontaminated).keys()
    assert changed and all("[SECRET]" in text for _, text in changed)
    assert (
        plain.assert_packed(
            pieces, redacted, library_encoder("byte_bpe_50k.json"), 2048
        )
        < 0.02
    )
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), pieces)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_tables(
    spark, tmp_path, library_encoder, rows
):
    documents(spark, [(1, generate_prose(5, 60))], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    (*_, redacted), pieces = run_stages_separately(spark, docs, str(tmp_path))
    expected_ids = [-(2**63), 11, 12, 12, None] if rows else []
    assert sorted((doc_id for doc_id, _ in redacted), key=str) == expected_ids
    plain.assert_packed(pieces, redacted, library_encoder("byte_bpe_50k.json"), 2048)
