"""Tests for quality ledger metrics, policies over the failure bitmask, and rule ablation."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from seriate.llm import Rule, ablate, apply_policy, build_ledger, drop_low_quality, jobs
from seriate.llm.quality import BASE_POLICY, PROSE_POLICY, RULES
from seriate.llm.tables import read_corpus_table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, read_parquet_rows

_CLEAN_TEXT = generate_prose(0, 120)

# A clean text and deliberately degraded ones, as (text, expected failed rules, expected kept flag).
_QUALITY_CASES = [
    (_CLEAN_TEXT, set(), True),
    (generate_prose(0, 19), {"too_short"}, False),
    (f"{_CLEAN_TEXT} {_CLEAN_TEXT}".replace("\n", " "), {"repetitive"}, False),
    (_CLEAN_TEXT.replace(" ", "# "), {"symbols"}, False),
    (_CLEAN_TEXT.upper(), {"shouting"}, False),
    (" ".join(map(str, range(1_000, 1_050))) + ".", {"few_letters"}, False),
    (_CLEAN_TEXT.replace(".", ""), {"loose_lines"}, True),
    (
        _CLEAN_TEXT.replace(".", "") + "\nhome" * 7,
        {"loose_lines", "copied_lines"},
        False,
    ),
]


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_rows = [
        (i, "".join(rng.choices(["a ", "b\n"], k=i % 60))) for i in range(300)
    ]
    rows = EDGE_CASE_DOCUMENTS + repetitive_rows
    ledger = build_ledger(with_conflicting_columns(documents(spark, rows)))
    expected = [
        {"doc_id": doc_id} | plain.compute_quality_metrics(text)
        for doc_id, text in rows
    ]
    assert_same_rows(ledger.select(*expected[0]), expected)


def test_each_failed_rule_sets_its_bit_in_saved_ledger(spark, tmp_path):
    docs = documents(spark, enumerate(text for text, _, _ in _QUALITY_CASES))
    build_ledger(docs, path=str(tmp_path / "ledger"))
    verdicts_df = apply_policy(spark.read.parquet(str(tmp_path / "ledger"))).orderBy(
        "doc_id"
    )
    assert [
        (
            {rule.name for rule in RULES if row["failure_bits"] >> rule.bit & 1},
            row["kept"],
        )
        for row in collect_rows(verdicts_df)
    ] == [(failed_rules, is_kept) for _, failed_rules, is_kept in _QUALITY_CASES]


def test_drop_low_quality_matches_ledger(spark):
    rows = list(
        enumerate(
            [
                *(text for _, text in EDGE_CASE_DOCUMENTS),
                *(case[0] for case in _QUALITY_CASES),
            ]
        )
    )
    docs = with_conflicting_columns(documents(spark, rows))
    kept_ids = {
        row["doc_id"]
        for row in collect_rows(apply_policy(build_ledger(docs)))
        if row["kept"]
    }
    assert_same_rows(
        drop_low_quality(docs),
        [r for r in collect_rows(docs) if r["doc_id"] in kept_ids],
    )


def test_ablation_matches_policy_with_each_rule_removed(spark, sample_dir):
    ledger = build_ledger(read_corpus_table(spark, sample_dir, "documents"))
    ablation_rows = collect_rows(ablate(ledger, [BASE_POLICY, PROSE_POLICY]))
    assert len(ablation_rows) == 2 * len(RULES) and any(
        row["n_regained"] for row in ablation_rows
    )
    for row in ablation_rows:
        policy = {1: BASE_POLICY, 2: PROSE_POLICY}[row["policy_version"]]
        ablated_policy = replace(
            policy,
            fatal=[rule for rule in policy.fatal if rule.name != row["rule"]],
            suspect=[rule for rule in policy.suspect if rule.name != row["rule"]],
        )
        n_kept = apply_policy(ledger, ablated_policy).where("kept").count()
        assert row["n_kept"] + row["n_regained"] == n_kept


def test_job_agrees_with_sample_labels(spark, sample_dir, sample):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_verdicts(spark, sample_dir))
    }
    for doc_id, text in sample:
        metrics = plain.compute_quality_metrics(text)
        metrics["base_failed"] = (
            metrics["n_words"] < 20
            or 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"]
        )
        assert metrics.items() <= verdicts[doc_id].items()
        assert not (metrics["base_failed"] and verdicts[doc_id]["kept"])
    labels = read_parquet_rows(sample_dir, "labels")
    labelled_rows = [(verdicts[row["doc_id"]], row["quality"]) for row in labels]
    label_matches = [
        row["kept"] == quality
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_filter_uses_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(
        drop_low_quality(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_handles_empty_table_and_rejects_duplicate_rule_bits(spark):
    assert not collect_rows(ablate(build_ledger(documents(spark, [])), [PROSE_POLICY]))
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(
            documents(spark, []), [*RULES, Rule(0, "again", lambda m: m.n_words > 0)]
        )
