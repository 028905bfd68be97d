"""Test every job end to end against reference SQL, a brute-force version or its invariants."""

from __future__ import annotations

import inspect
from functools import partial

import pytest

from seriate.plans.catalog import discover_jobs
from seriate.rules import STRATEGIES
from tests.support import sequential
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expectations import JOBS, assert_expected_result
from tests.support.sessions import HOT_KEY_CONFIG, new_session_with_config

JOBS_BY_NAME = discover_jobs()

ROW_ORDERING_JOBS = [
    "arrival_disorder",
    "clock_disagreement",
    "event_transitions",
    "fault_pattern_stream",
    "flush_on_marker_live_stream",
    "gap_sessions_late_stream",
    "gap_sessions_rows",
    "inversion_counts",
    "marker_sessions_indexed",
    "reorder_stream",
    "running_level_stream",
    "session_state_machine",
    "smooth_readings",
    "state_history",
    "top_session_paths",
    "watermark_delay_sweep",
]


def get_jobs_with_parameter(parameter: str) -> list[str]:
    return [
        name
        for name, job in JOBS_BY_NAME.items()
        if parameter in inspect.signature(job).parameters
    ]


def test_every_job_has_an_expectation():
    assert set(JOBS) == set(JOBS_BY_NAME.values())


@pytest.mark.parametrize("name", JOBS_BY_NAME)
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_job_returns_expected_result(spark, data_dirs, concurrently, tables, name):
    rows = concurrently(
        lambda tables, name: collect_rows(JOBS_BY_NAME[name](spark, data_dirs[tables]))
    )
    assert rows or tables == "empty"
    assert_expected_result(JOBS_BY_NAME[name], rows, data_dirs[tables])


@pytest.mark.parametrize("name", ROW_ORDERING_JOBS)
def test_job_handles_timestamp_data_skew(spark, data_dirs, concurrently, name):
    skewed_dir = data_dirs["crowded"]
    rows = concurrently(
        lambda name: collect_rows(
            JOBS_BY_NAME[name](
                new_session_with_config(spark, HOT_KEY_CONFIG), skewed_dir
            )
        )
    )
    assert_expected_result(JOBS_BY_NAME[name], rows, skewed_dir)


@pytest.mark.parametrize(
    "name",
    ["flush_on_marker_live_stream", "marker_sessions_stream", "reorder_stream"],
)
def test_job_handles_thirty_micro_batches(spark, data_dirs, concurrently, name):
    data_dir = data_dirs["sf0.001"]
    rows = concurrently(
        lambda name: collect_rows(JOBS_BY_NAME[name](spark, data_dir, deliveries=30))
    )
    assert_expected_result(JOBS_BY_NAME[name], rows, data_dir)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_trailing_watermark_sessions_match_reference(
    spark, data_dirs, concurrently, strategy
):
    data_dir = data_dirs["one night"]
    job = partial(
        JOBS_BY_NAME["sessions_trailing_watermark_stream"],
        spark,
        data_dir,
        deliveries=6,
    )
    rows = concurrently(lambda strategy: collect_rows(job(strategy=strategy)))
    assert rows
    assert_same_rows(
        rows, sequential.trailing_sessions(data_dir, strategy, deliveries=6)
    )


@pytest.mark.parametrize("name", get_jobs_with_parameter("gap_ms"))
def test_zero_gap_is_rejected_before_any_spark_job_runs(spark, data_dirs, name):
    spark.sparkContext.setJobGroup(name, "expected to stay empty")
    with pytest.raises(ValueError, match="at least 1 ms"):
        JOBS_BY_NAME[name](spark, data_dirs["sf0.001"], gap_ms=0)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)


@pytest.mark.parametrize(
    "name, parameter, value",
    [
        ("smooth_readings", "weight", 1),
        ("hot_keys_approx_stream", "share", 0),
        ("session_pages", "page_rows", 0),
        ("reorder_stream", "deliveries", 0),
    ],
)
def test_parameters_out_of_range_are_rejected(spark, data_dirs, name, parameter, value):
    with pytest.raises(ValueError, match=f"{parameter} must"):
        JOBS_BY_NAME[name](spark, data_dirs["sf0.001"], **{parameter: value})
