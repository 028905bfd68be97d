"""Tests that sliced windows match native window functions and that their plans handle skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, first, last

import seriate
from seriate import EventOrder, Folder, GapRule
from seriate.operators.timeline import (
    AFTER,
    BEFORE,
    SKEW_THRESHOLD_SETTING,
    KEY,
    OVERALL,
    Timeline,
)
from seriate.plans import backfills, devices, marker_audits, tuning, visits
from seriate.plans.inputs import with_sender_column
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import (
    HOT_KEY_CONFIG,
    SMALL_PARTITIONS_CONFIG,
    new_session_with_config,
)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("settings", [{}, HOT_KEY_CONFIG], ids=["calm", "crowded"])
@pytest.mark.parametrize("keys", [[], ["key"]], ids=["global", "keyed"])
def test_running_aggregates_match_native_window_functions(spark, keys, settings):
    df = new_session_with_config(spark, settings).range(600)
    df = df.selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 5) AS key",
        "if(id % 3 = 0, 7, hash(id) % 200000) AS t",
        "if(id % 7 < 3, NULL, hash(id, 1) % 50) AS x",
    )
    timeline = Timeline.balanced(df, keys, ["t", "id"]).running(
        seq=BEFORE.count(),
        previous=BEFORE.nearest("x"),
        following=AFTER.nearest("x"),
        least_later=AFTER.min("x"),
        total=OVERALL.sum("x"),
    )
    partition_window = Window.partitionBy(*keys)
    preceding_window = partition_window.orderBy("t", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = partition_window.orderBy("t", "id").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected_df = df.withColumns(
        {
            "seq": count("*").over(preceding_window),
            "previous": last("x", True).over(preceding_window),
            "following": first("x", True).over(following_window),
            "least_later": F.min("x").over(following_window),
            "total": F.sum("x").over(partition_window),
        }
    )
    assert_same_rows(
        timeline.rows().select(expected_df.columns), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    "hot_time, hot_id",
    [("id * 100", "id"), ("0", "id"), ("0", "0")],
    ids=["busy key", "stuck clock", "copies of one row"],
)
def test_hot_key_is_split_across_slices(spark, hot_time, hot_id):
    df = new_session_with_config(spark, {SKEW_THRESHOLD_SETTING: "1000"}).range(90_000)
    df = df.selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {hot_time}, id * 100) AS t",
        f"if(id % 3 = 0, {hot_id}, id) AS id",
    )
    timeline = Timeline.balanced(df, ["key"], ["t", "id"])
    assert timeline.summarize(n=count("*")).agg(F.max("n")).first()[0] < 3000
    hot_key_df = timeline.running(seq=BEFORE.count()).rows().where("key = -1")
    assert tuple(hot_key_df.agg(count_distinct("seq"), F.max("seq")).first()) == (
        30_000,
        29_999,
    )


def test_label_sessions_uses_aqe_skew_join_for_skewed_slice(spark):
    df = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG).range(
        0, 90_000, numPartitions=8
    )
    df = df.selectExpr("id", "if(id % 10 = 0, id, 0) AS key", "id % 2 AS t_ms")
    labelled_df = seriate.label_sessions(df, EventOrder("key"), GapRule())
    assert "skew=true" in get_executed_plan(
        labelled_df.groupBy("n_events").agg(F.sum("id"))
    )


def test_sender_lookup_uses_aqe_skew_join_for_hot_key(spark, data_dirs):
    df = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG).range(
        0, 90_000, numPartitions=8
    )
    df = df.selectExpr("id", "if(id % 10 = 0, string(id), 'relay-main') AS msg_key")
    joined_df = with_sender_column(df, data_dirs["sf0.001"], "firmware")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("firmware").agg(F.sum("id"))
    )


def test_small_gap_uses_coarse_slices_for_per_key_ordering(spark, monkeypatch):
    max_slices_per_key = []
    summarize = Timeline.summarize

    def summarize_spy(timeline: Timeline, **aggregates) -> DataFrame:
        summaries_df = summarize(timeline, **aggregates)
        max_slices_per_key.append(
            summaries_df.groupBy(KEY).count().agg(F.max("count")).first()[0]
        )
        return summaries_df

    monkeypatch.setattr(Timeline, "summarize", summarize_spy)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS t_ms"
    )
    sessions_df = seriate.summarize_sessions(df, EventOrder("key"), GapRule(gap_ms=1))
    assert sessions_df.where("key = -1 AND session_no * 3 = first_ms").count() == 30_000
    assert max_slices_per_key == [30_000, 3, 3, 3]


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (backfills.gap_sessions, 1, 4),
        (backfills.marker_sessions, 1, 4),
        (visits.user_visits, 1, 4),
        (backfills.reorder, 2, 4),
        (backfills.marker_sessions_indexed, 2, 4),
        (devices.state_history, 1, 3),
        (marker_audits.missing_counters, 2, 6),
        (tuning.gap_sweep, 1, 4),
    ],
)
def test_job_plans_have_expected_scan_and_shuffle_counts(
    spark, data_dirs, monkeypatch, job, scans, shuffles
):
    monkeypatch.setattr(Folder, "store", lambda _, df: df)
    plan = get_executed_plan(job(spark, data_dirs["sf0.001"]))
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (scans, shuffles)
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian|SinglePartition", plan
    )
    assert "PushedFilters: [IsNotNull(" in plan


@pytest.mark.parametrize("job", [devices.state_history, marker_audits.marker_anomalies])
def test_deduplication_and_windows_share_one_scan(spark, data_dirs, job):
    assert get_executed_plan(job(spark, data_dirs["sf0.001"])).count("FileScan") == 1


def test_session_summaries_prune_columns_and_avoid_joins(spark, data_dirs):
    plan = get_executed_plan(
        marker_audits.strategy_comparison(spark, data_dirs["sf0.001"])
    )
    assert "struct<msg_key:string,is_last_msg:boolean,element_ts:timestamp>" in plan
    assert "Join" not in plan
