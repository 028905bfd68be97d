"""Tests that micro-batches are processed without redundant scans or shuffles."""

from __future__ import annotations

from seriate import Announced, CloseSessions, Folder, MarkerRule
from seriate.journal import Journal
from seriate.plans.inputs import END_MARKER, MESSAGE_ORDER
from seriate.streaming.watermarks import ANNOUNCED_WATERMARK, WATERMARK
from tests.support.sessions import SMALL_PARTITIONS_CONFIG, new_session_with_config


def test_watermark_assignment_scans_batch_twice_without_shuffle(spark):
    session = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG)
    n_rows_read = spark.sparkContext.accumulator(0)
    rows = [(5, None), (60, 7), (60, None), (70, 3), (80, None), (90, 9), (400, None)]
    counting_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: n_rows_read.add(1) or row
    )
    batch_df = session.createDataFrame(
        counting_rdd, f"second long, {ANNOUNCED_WATERMARK} long"
    )
    batch_df = batch_df.selectExpr("*", "timestamp_seconds(second) AS arrival_ts")

    watermarked_df = (
        Announced(batch_df)
        .stamp(batch_df, current_ms=1)
        .where(f"{ANNOUNCED_WATERMARK} IS NULL")
    )
    actual = {row.second: row[WATERMARK] for row in watermarked_df.collect()}
    assert actual == {5: 1, 60: 7, 80: 7, 400: 9}
    assert n_rows_read.value == 2 * len(rows)
    assert (
        "hashpartitioning"
        not in watermarked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_closed_session_rows_are_selected_without_sort_merge_join(
    spark, tmp_path, monkeypatch
):
    session = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG)
    writes = []
    columns = (
        "string(id) AS msg_key",
        "id AS delivery_id",
        "id AS t_ms",
        f"id < 3 AS {END_MARKER}",
    )

    def record_write(consumer, step, closed_df) -> None:
        plan = closed_df._jdf.queryExecution().executedPlan().toString()
        writes.append(
            (
                sorted(row.delivery_id for row in closed_df.collect()),
                "SortMergeJoin" in plan,
            )
        )

    monkeypatch.setattr(CloseSessions, "_write", record_write)
    consumer = CloseSessions(MESSAGE_ORDER, MarkerRule(END_MARKER))
    with Journal(Folder(session, str(tmp_path)), settings="").step("batch=0") as step:
        consumer.consume(
            step, session.range(6).selectExpr(*columns), watermark_ms=60_000
        )
    assert writes == [([0, 1, 2], False)]
