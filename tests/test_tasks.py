"""Tests that task count, not task size, scales with the input and that results are unchanged."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from seriate.operators.tasks import ROWS_PER_TASK_SETTING
from seriate.plans.catalog import discover_jobs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import new_session_with_config


@pytest.fixture(scope="module")
def many_messages(spark, tmp_path_factory) -> str:
    """Return a data directory with enough messages to estimate the row count by sampling."""
    data_dir = tmp_path_factory.mktemp("many")
    spark.range(20_000).selectExpr(
        "id AS delivery_id",
        "string(id % 50) AS msg_key",
        "id % 7 = 0 AS is_last_msg",
        "timestamp_millis(id * 300 + pmod(hash(id), 60000)) AS element_ts",
        "timestamp_millis(id * 300 + 60000) AS arrival_ts",
    ).write.parquet(str(data_dir / "messages.parquet"))
    return str(data_dir)


def assert_spread_over_many_tasks(
    spark: SparkSession, job_name: str, data_dir: str
) -> None:
    """Assert that the job scales up its partition count without changing its results.

    Limiting each task to 1/25 of the messages requires more than the session's eight partitions.
    """
    job = discover_jobs()[job_name]
    n_rows = spark.read.parquet(f"{data_dir}/messages.parquet").count()
    result_df = job(
        new_session_with_config(spark, {ROWS_PER_TASK_SETTING: str(n_rows // 25)}),
        data_dir,
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION", plan
    )
    assert partition_counts and min(map(int, partition_counts)) > 8
    assert_same_rows(result_df, collect_rows(job(spark, data_dir)))


def test_gap_sweep_limits_rows_per_task(spark, many_messages):
    assert_spread_over_many_tasks(spark, "gap_sweep", many_messages)


def test_arrival_disorder_limits_rows_per_task(spark, many_messages):
    assert_spread_over_many_tasks(spark, "arrival_disorder", many_messages)


def test_marker_anomalies_limits_rows_per_task(spark, many_messages):
    assert_spread_over_many_tasks(spark, "marker_anomalies", many_messages)


def test_marker_sessions_indexed_limits_rows_per_task(spark, many_messages):
    assert_spread_over_many_tasks(spark, "marker_sessions_indexed", many_messages)


def test_verify_sort_strategies_scales_task_count_with_requested_events(
    spark, tmp_path
):
    request_exprs = (
        "id AS request_id",
        "150 AS num_events",
        "'2025-03-03T00:00:00Z' AS epoch_text",
    )
    spark.range(8).selectExpr(*request_exprs).write.parquet(
        str(tmp_path / "series_requests.parquet")
    )
    settings = {ROWS_PER_TASK_SETTING: "100", "spark.sql.shuffle.partitions": "2"}
    session = new_session_with_config(spark, settings)
    report_df = discover_jobs()["verify_sort_strategies"](
        session, str(tmp_path), str(tmp_path / "out")
    )

    part_files = (tmp_path / "out" / "scrambled").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in part_files) < 150
    assert (
        report_df.where("n_events = 150 AND is_sorted AND same_events").count() == 8 * 4
    )
    assert report_df.sparkSession is session
    assert {key: session.conf.get(key) for key in settings} == settings
