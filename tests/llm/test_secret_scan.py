"""Tests for secret detection and false-positive filtering. All credentials here are synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import array, col, concat, floor, lit

from seriate.llm import SecretScanner, jobs, starter_findings
from seriate.llm.forest import Forest
from seriate.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


SECRETS = [
    ('token = "{}" follows', random_string(HEX, 40)),
    ("log in with password={} today", random_string(HEX, 18)),
    ("😀 key {} was leaked", "AKIA" + random_string(string.ascii_uppercase, 16)),
    ("{}", "ghp_" + random_string(BASE62, 36)),
    ("export SERVICE_API_KEY={}\n", random_string(BASE62, 32)),
    ("STORAGE_SECRET_ACCESS_KEY={}", random_string(BASE62, 40, seed=2)),
    ("continuous_integration_token: {}", random_string(HEX, 40, seed=3)),
    ("postgres://admin:{}@db.example.com/shop", random_string(BASE62, 14, seed=1)),
    (
        "{}\nend",
        f"-----BEGIN PRIVATE KEY-----\n{random_string(BASE62, 300)}\n-----END PRIVATE KEY-----",
    ),
]

NON_SECRETS = [
    f"fixed in commit {random_string(HEX, 40)}.",
    "request_id=3f2b8c1e-9a4d-4e6f-8b2a-7c5d1e0f9a3b",
    'api_key = "YOUR_API_KEY_HERE"',
    "password: ${DATABASE_PASSWORD}",
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "see AbstractRequestHandlerFactory in src/main/server/request_handler",
    "Die Donaudampfschifffahrtsgesellschaft, order 4271650964202739",
]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner.fit(starter_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    scanned = collect_rows(
        scanner.scan(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    redacted = [template.format("[SECRET]") for template, _ in SECRETS]
    assert [row["text"] for row in scanned] == redacted + NON_SECRETS
    assert all(row["findings"] for row in scanned)
    for (template, value), row in zip(SECRETS, scanned):
        [finding] = (finding for finding in row["findings"] if finding["is_secret"])
        assert (finding["start"], finding["length"]) == (
            template.index("{}"),
            len(value),
        )


def test_accuracy_on_held_out_findings(spark, scanner):
    findings = starter_findings(spark, rows=2_000, seed=1)
    docs = findings.select(
        col("is_secret").cast("long").alias("doc_id"),
        concat("before", "value", "after").alias("text"),
        "path",
    )
    rows = collect_rows(scanner.scan(docs, path="path"))
    assert sum(bool(row["n_secrets"]) == row["doc_id"] for row in rows) > 0.97 * len(
        rows
    )


def test_scanner_learns_to_ignore_path_from_custom_labels(spark):
    labelled_rows = [
        (random_string(HEX, 32, i), "token=", None, path, label)
        for i in range(100)
        for path, label in [("tests/a.py", False), ("src/a.py", True), (None, None)]
    ]
    schema = "value string, before string, after string, path string, is_secret boolean"
    scanner = SecretScanner.fit(
        spark.createDataFrame(labelled_rows, schema), max_examples=150
    )
    docs = documents(spark, [(1, f"token={random_string(HEX, 32, 999)}")])
    secret_counts = [
        scanner.scan(docs, lit(path)).first().n_secrets
        for path in ("tests/b.py", "b.py")
    ]
    assert secret_counts == [0, 1]


def test_forest_expression_learns_two_feature_rule(spark):
    points = spark.range(900).select(
        array(col("id") % 30 * 1.0, floor(col("id") / 30) * 1.0).alias("features")
    )
    points = points.withColumn(
        "label", (points.features[0] > 9) & (points.features[1] <= 19)
    )
    votes = Forest.fit(points, trees=15, depth=6, seed=0).votes(points.features)
    assert points.where((votes >= 0.5) != points.label).isEmpty()


def test_finding_offsets_with_many_candidates(spark, scanner):
    text = " é ".join(f"token={random_string(HEX, 20 + i % 9, i)}" for i in range(500))
    findings = scanner.scan(documents(spark, [(1, text)])).first().findings
    expected_spans = [
        (match.start(), len(match[0])) for match in re.finditer("[0-9a-f]{20,}", text)
    ]
    assert [(finding.start, finding.length) for finding in findings] == expected_spans


def test_edge_case_rows_pass_through_unchanged(spark, scanner):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert_same_rows(scanner.redact(docs, path="source"), collect_rows(docs))
    assert_same_rows(
        scanner.scan(docs, path=lit(None)).drop("findings"),
        [
            {"doc_id": doc_id, "text": text, "n_secrets": 0}
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    assert not collect_rows(scanner.scan(documents(spark, [])))


def test_job_redacts_only_credentials_in_sample(spark, sample_dir, sample):
    credential_pattern = (
        r'(?i:token = "[0-9a-f]{40}|password=[0-9a-f]{18})|AKIA[A-Z0-9]{16}'
    )
    texts = dict(sample)
    rows = collect_rows(jobs.secret_findings(spark, sample_dir))
    assert len(rows) == len(texts) and sum(row["n_secrets"] for row in rows) > 10
    for row in rows:
        original = texts[row["doc_id"]]
        assert not re.search(credential_pattern, row["text"])
        assert row["text"] == original or re.search(
            credential_pattern, original.replace(" | ", " ")
        )


def test_scan_uses_no_python_udfs_shuffles_or_json_parsing(spark, sample_dir, scanner):
    plan = get_executed_plan(
        scanner.scan(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange|from_json", plan)


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        SecretScanner.fit(starter_findings(spark, rows=50).where("is_secret"))
