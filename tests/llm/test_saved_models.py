"""Tests that models behave identically after a save/load round trip."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from seriate.llm import ClassModel, ModelSettings, SecretScanner, fit_and_score
from seriate.llm.forest import Forest
from tests.llm.corpora import documents, generate_prose
from tests.support.compare import assert_same_rows, collect_rows


def test_language_model_round_trip(spark, tmp_path):
    docs = documents(spark, [(i, generate_prose(i, 60)) for i in range(30)])
    model, scores = fit_and_score(
        docs, col("doc_id") < 5, ModelSettings(classes=4, min_count=2)
    )
    model.save(str(tmp_path))
    loaded = ClassModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded.score(docs.where("doc_id < 5")), collect_rows(scores.where("held_out"))
    )
    with pytest.raises(OSError, match="not empty"):
        model.save(str(tmp_path))


def test_secret_scanner_round_trip(spark, tmp_path):
    leaf = {"feature": 0, "threshold": 0.0, "low": 0, "high": 0, "vote": 1.0}
    scanner = SecretScanner(
        Forest([leaf], roots=[0], depth=1), threshold=0.7, replacement="***"
    )
    scanner.save(spark, str(tmp_path))
    assert SecretScanner.load(spark, str(tmp_path)) == scanner
    with pytest.raises(OSError, match="could not publish"):
        scanner.save(spark, str(tmp_path))
