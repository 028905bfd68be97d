"""Tests that the CLI writes a job's result and refuses to overwrite existing output."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from seriate.llm import cli, jobs
from tests.support.compare import assert_same_rows, collect_rows


def test_writes_result_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "counts")
    args = ["token_counts", "--data", sample_dir, "--result", output_path]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    assert_same_rows(
        spark.read.parquet(output_path),
        collect_rows(jobs.token_counts(spark, sample_dir)),
    )
