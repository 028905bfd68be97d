"""Test that jobs recover from crashes at commit points without losing or duplicating data."""

from __future__ import annotations

import re

import pytest

from seriate import Folder
from seriate.journal import Journal
from seriate.plans.catalog import discover_jobs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expectations import assert_expected_result

JOBS_BY_NAME = discover_jobs()

RESUMABLE_JOBS = [
    "backfill_then_stream",
    "dedup_reorder_stream",
    "device_runs_stream",
    "fault_pattern_stream",
    "flush_on_marker_live_stream",
    "flush_on_marker_stream",
    "gap_sessions_late_stream",
    "gap_sessions_stream",
    "gap_sessions_upsert",
    "hot_keys_approx_stream",
    "latest_message_upsert_stream",
    "marker_sessions_daily",
    "marker_sessions_idle_stream",
    "marker_sessions_indexed_stream",
    "marker_sessions_late_stream",
    "marker_sessions_stream",
    "ordered_archive_merge",
    "quiet_feed_release_stream",
    "reorder_late_stream",
    "reorder_stream",
    "running_level_stream",
    "session_change_feed",
    "session_rollup_stream",
    "sessions_trailing_watermark_stream",
    "sort_lists_stream",
    "stream_then_repair",
    "wire_sessions_stream",
]

# Maps each job that updates a table in place to that table's folder.
UPSERTED_TABLES = {
    "gap_sessions_upsert": "sessions",
    "latest_message_upsert_stream": "latest",
    "stream_then_repair": "sessions",
}


@pytest.fixture(scope="module")
def doomed(tmp_path_factory):
    """Yield a fault-injection folder in which every rename fails on its first attempt.

    Renames are a job's only commit points, whether for input batches, journal records
    or output.
    """
    root = tmp_path_factory.mktemp("doomed")
    attempted_paths = set()
    original_publish_as = Folder.publish_as

    def fail_first_publish(source: Folder, target: Folder) -> None:
        normalized_path = re.sub("[0-9a-f-]{32,}", "", target.path)
        if target.path.startswith(str(root)) and normalized_path not in attempted_paths:
            attempted_paths.add(normalized_path)
            raise RuntimeError("killed for the test")
        original_publish_as(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", fail_first_publish)
        yield root


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_restarts_and_reruns_are_idempotent(
    spark, data_dirs, doomed, concurrently, name
):
    def run_with_retries(name: str):
        out_dir = str(doomed / name)
        for n_failures in range(50):
            try:
                recovered_rows = collect_rows(
                    JOBS_BY_NAME[name](spark, data_dirs["one night"], out_dir)
                )
            except Exception as error:
                assert "killed for the test" in str(error)
            else:
                rerun_rows = collect_rows(
                    JOBS_BY_NAME[name](spark, data_dirs["one night"], out_dir)
                )
                return n_failures, recovered_rows, rerun_rows
        pytest.fail("the job makes no progress")

    n_failures, recovered_rows, rerun_rows = concurrently(run_with_retries)
    assert n_failures > 0
    assert_expected_result(JOBS_BY_NAME[name], recovered_rows, data_dirs["one night"])
    assert_expected_result(JOBS_BY_NAME[name], rerun_rows, data_dirs["one night"])
    if name in UPSERTED_TABLES:
        stored_df = spark.read.parquet(str(doomed / name / UPSERTED_TABLES[name]))
        if "events" in stored_df.columns:
            stored_df = stored_df.withColumn(
                "delivery_ids", stored_df["events.delivery_id"]
            )
        assert_same_rows(stored_df.select(*recovered_rows[0]), recovered_rows)


def test_failed_step_is_rolled_back(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    journal = Journal(folder)
    with journal.step("step=1") as step:
        step.keep("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), journal.step("step=2") as step:
        step.keep("numbers", spark.range(2))
        step.append("output", spark.range(2))
        step.facts["half"] = "done"
        raise ZeroDivisionError
    for instance in journal, Journal(folder):
        assert instance.state("numbers").count() == 1
        assert not instance.has_table("output") and not instance.facts
    assert len((folder / "state").names()) == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with Journal(Folder(spark, tmp_path)).step("step=1") as step:
        step.append("output", spark.range(1))
    with pytest.raises(ValueError, match="other columns"):
        with Journal(Folder(spark, tmp_path)).step("step=2") as step:
            step.append("output", spark.range(1).toDF("renamed"))


def test_cleanup_only_removes_state_from_current_run(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for run_index in range(2):
        journal = Journal(folder)
        for step_index in range(3):
            with journal.step(f"step={run_index}-{step_index}") as step:
                step.keep("numbers", spark.range(step_index))
        assert len((folder / "state").names()) == run_index + 1


def test_cleanup_only_removes_partitions_from_current_run(spark, tmp_path):
    for run_index in range(2):
        journal = Journal(Folder(spark, tmp_path))
        for n_rows in range(1, 4):
            with journal.step("unused") as step:
                partition_df = spark.range(n_rows).selectExpr("id", "0 AS part")
                step.replace("table", ["part=0"], partition_df, "part")
        assert spark.read.parquet(f"{tmp_path}/table").count() == 3
        assert len(list(tmp_path.glob("_replaced/*"))) == run_index


def test_replay_rejects_resuming_with_different_input(spark, data_dirs, tmp_path):
    JOBS_BY_NAME["reorder_stream"](
        spark, data_dirs["one night"], str(tmp_path), deliveries=1
    )
    with pytest.raises(ValueError, match="the input now has"):
        JOBS_BY_NAME["reorder_stream"](
            spark, data_dirs["awkward"], str(tmp_path), deliveries=1
        )


def test_backfill_overwrites_existing_table(spark, data_dirs, tmp_path):
    job = JOBS_BY_NAME["gap_sessions"]
    job(spark, data_dirs["awkward"], str(tmp_path), gap_ms=1)
    job(spark, data_dirs["awkward"], str(tmp_path))
    stored_rows = collect_rows(spark.read.parquet(str(tmp_path / "sessions")))
    assert_expected_result(job, stored_rows, data_dirs["awkward"])
    assert len(list((tmp_path / "_replaced").iterdir())) == 1


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    table_dir = Folder(spark, tmp_path / "numbers")
    table_dir.write(spark.range(3))
    with pytest.raises(Exception, match="failed for the test"):
        table_dir.write(
            spark.range(5).where("id < 4 OR raise_error('failed for the test')")
        )
    assert spark.read.parquet(table_dir.path).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
