"""Tests that shards have exact sizes, contain every row once, and are uniformly shuffled."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seriate.llm import jobs, shuffle_into_shards, write_shards
from seriate.llm.sharding import sample_allocation_matrix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def assert_exact_slots(rows: list[dict], n_shards: int) -> None:
    round_robin_slots = [(i % n_shards, i // n_shards) for i in range(len(rows))]
    assert sorted((row.pop("shard"), row.pop("slot")) for row in rows) == sorted(
        round_robin_slots
    )


def test_allocation_matrices_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sizes = [3, 2, 1]
    quotas = [2, 2, 2]
    n_draws = 20_000
    counts = Counter(
        tuple(sample_allocation_matrix(sizes, quotas, rng).ravel())
        for _ in range(n_draws)
    )
    margin_factor = math.prod(map(math.factorial, sizes + quotas)) / math.factorial(6)
    probabilities = {
        cells: margin_factor / math.prod(map(math.factorial, cells)) for cells in counts
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert all(
        abs(counts[m] - n_draws * p) < 4 * math.sqrt(n_draws * p)
        for m, p in probabilities.items()
    )


def test_allocation_matrix_scales_to_tens_of_billions_of_rows():
    rng = np.random.default_rng(0)
    sizes = [10**10] * 3
    quotas = [10**6, 3 * 10**10 - 10**6]
    matrices = np.array(
        [sample_allocation_matrix(sizes, quotas[:1], rng) for _ in range(300)]
    )
    expected_std = math.sqrt(10**6 * 2 / 9)
    assert abs(matrices[:, 0].mean() - 10**6 / 3) < expected_std / 4
    assert matrices[:, 0].std() == pytest.approx(expected_std, rel=0.15)
    full_matrix = sample_allocation_matrix(sizes, quotas, rng)
    assert (full_matrix.sum(axis=1).tolist(), full_matrix.sum(axis=0).tolist()) == (
        sizes,
        quotas,
    )


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_all_edge_case_rows_to_shards(spark, shards):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    sharded_rows = collect_rows(
        shuffle_into_shards(docs.withColumn("slot", lit("stale")), shards)
    )
    assert_exact_slots(sharded_rows, shards)
    assert_same_rows(sharded_rows, collect_rows(docs))


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_assignments(partitions: int, seed: int) -> np.ndarray:
        df = spark.range(20_000, numPartitions=partitions).toDF("doc_id")
        return np.array(
            shuffle_into_shards(df, 8, seed=seed).toArrow().sort_by("doc_id")
        )

    baseline = get_assignments(1, seed=1)
    repartitioned = get_assignments(7, seed=1)
    reseeded = get_assignments(1, seed=2)
    assert (baseline == repartitioned).all()
    columns = np.column_stack(
        [baseline, reseeded[:, 1:], np.roll(baseline[:, 1:], 1, axis=0)]
    )
    assert np.abs(np.corrcoef(columns.T) - np.eye(7)).max() < 0.03


def test_null_ids_and_duplicate_rows_are_distributed_evenly(spark):
    def collect_sharded_rows(partitions: int) -> list[dict]:
        df = spark.range(36_000, numPartitions=partitions).selectExpr(
            "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
            "IF(id % 3 = 1, 'copy', string(id)) AS text",
        )
        return collect_rows(shuffle_into_shards(df, 6))

    rows = collect_sharded_rows(partitions=1)
    assert_same_rows(collect_sharded_rows(partitions=5), rows)
    for skewed_id in (None, -1):
        skewed_rows = (row for row in rows if row["doc_id"] == skewed_id)
        bucket_counts = Counter(
            (row["shard"], row["slot"] // 600) for row in skewed_rows
        )
        assert len(bucket_counts) == 60 and all(
            150 < n < 250 for n in bucket_counts.values()
        )
    assert_exact_slots(rows, 6)


def test_thousands_of_shards(spark):
    assert_exact_slots(
        collect_rows(shuffle_into_shards(spark.range(9_000), 4_000, ["id"])), 4_000
    )


def test_job_uses_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs.document_shards(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 1


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, EDGE_CASE_DOCUMENTS), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    loaded_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    assert_same_rows(loaded_df, collect_rows(sharded_df))


def test_job_shards_sample_without_python_udfs(spark, sample_dir, sample):
    manifest = jobs.document_shards(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(manifest)
    )
    rows = collect_rows(manifest)
    assert_exact_slots(rows, 16)
    checksum_rows = [
        {
            "doc_id": doc_id,
            "size": len(text.encode()) + 1,
            "text_crc32": zlib.crc32(text.encode()),
        }
        for doc_id, text in sample
    ]
    assert_same_rows(
        rows, [row | {"law": "rows", "grown_shard": None} for row in checksum_rows]
    )


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert not collect_rows(shuffle_into_shards(documents(spark, []), 4))
    with pytest.raises(ValueError, match="shards must"):
        shuffle_into_shards(documents(spark, []), 0)
