"""Generate load-test data and use it to verify that every strategy restores event order."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    size,
    try_element_at,
)

from seriate.forms import Lists
from seriate.functions.lists import is_sorted
from seriate.operators.audit import explode_members, require_no_violations, total
from seriate.operators.tasks import sized_spark_session
from seriate.order import EventOrder
from seriate.plans.inputs import END_MARKER
from seriate.rules import INDEXED, STRATEGIES, get_session_rule
from seriate.sources.folders import Folder, resolve_job_folder
from seriate.sources.replay import DEFAULT_DELIVERIES, TableReplayer
from seriate.sources.series import (
    validate_requests,
    generate_series,
    shuffle_rows,
    with_random_arrival,
)
from seriate.sources.tables import read_table
from seriate.streaming.runner import OrderedStream
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions

_SERIES_ORDER = EventOrder(keys=["request_id"], time="event_timestamp", ties=["value"])
_RECORD_COLUMNS = ("request_id", "value", "event_timestamp", "is_last_msg")
_REPORT = "report"


def generate_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a jittered series with an end marker for each request, for use as streaming input.

    Series are written to `series` as unpartitioned Parquet, and invalid requests to `rejected`.
    """
    requests = read_table(spark, data_dir, "series_requests")
    folder = resolve_job_folder(spark, out_dir, "generate_events")
    rejected = (
        validate_requests(requests).where(col("reason").isNotNull()).drop("epoch_ms")
    )
    (folder / "rejected").write(rejected)
    return (folder / "series").store(generate_series(requests, seed))


def verify_sort_strategies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Randomly reorder generated series, sort them with each strategy, and fail unless all pass.

    A series passes if it produces exactly one sorted session containing the same messages.
    The input, sessions and report are written before validation so failures can be debugged.
    """
    # A few requests can generate any number of events, so size by event count, not input size.
    valid_requests = validate_requests(
        read_table(spark, data_dir, "series_requests")
    ).where("reason IS NULL")
    sized_spark = sized_spark_session(
        spark, valid_requests.agg(total("num_events")).first()[0], len(STRATEGIES)
    )
    folder = resolve_job_folder(sized_spark, out_dir, "verify_sort_strategies")
    series = generate_series(read_table(sized_spark, data_dir, "series_requests"), seed)
    shuffled = (folder / "scrambled").store(
        shuffle_rows(series.select(*_RECORD_COLUMNS), seed)
    )
    sessions = (folder / "sessions").store(restore_each_way(shuffled))
    report = _validated_report(shuffled, sessions, folder)
    return (Folder(spark, folder.path) / _REPORT).read(report.schema)


def verify_stream_strategies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 0,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream generated series in random order through each strategy, and fail unless all pass.

    Every series spans all deliveries, and the watermark only advances when the input ends.
    """
    folder = resolve_job_folder(spark, out_dir, "verify_stream_strategies")
    series = generate_series(
        read_table(spark, data_dir, "series_requests"), seed
    ).select(*_RECORD_COLUMNS)
    replayer = TableReplayer(
        with_random_arrival(series, seed), folder / "replay", deliveries
    )
    stream = _SERIES_ORDER.timed(replayer.stream().select(*_RECORD_COLUMNS))
    payload_cols = _RECORD_COLUMNS[1:]
    jobs = {}
    for name in STRATEGIES:
        rule = get_session_rule(name, END_MARKER)
        consumer = CloseSessions(
            _SERIES_ORDER, rule, Lists(payload_cols, with_index=name == INDEXED)
        )
        jobs[name] = OrderedStream(folder / name, consumer)
    for is_last in replayer.deliver():
        for job in jobs.values():
            job.catch_up(stream, input_ended=is_last)
    sessions = _union_strategies(lambda name: jobs[name].journal.table(SESSIONS_TABLE))
    return _validated_report(series, sessions, folder)


def restore_each_way(series: DataFrame) -> DataFrame:
    """Return sessions from all four batch strategies as `request_id`, `strategy` and `events`."""

    def sessionize(name: str) -> DataFrame:
        rule = get_session_rule(name, END_MARKER)
        return Lists(with_index=name == INDEXED).of(series, _SERIES_ORDER, rule)

    return _union_strategies(sessionize)


def _union_strategies(get_sessions: Callable[[str], DataFrame]) -> DataFrame:
    strategy_dfs = (
        get_sessions(name).select("request_id", lit(name).alias("strategy"), "events")
        for name in STRATEGIES
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), strategy_dfs
    )


def _validated_report(
    series: DataFrame, sessions: DataFrame, folder: Folder
) -> DataFrame:
    report = (folder / _REPORT).store(_evaluate_strategies(series, sessions))
    passed = (col("n_sessions") == 1) & col("is_sorted") & col("same_events")
    require_no_violations(unrestored_series=report.where(~passed))
    return report


def _evaluate_strategies(series: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare each strategy's sessions with the input, including series that produced none."""
    events = explode_members(sessions, ["request_id", "strategy"]).select(
        *_RECORD_COLUMNS, "strategy"
    )
    # Input rows have a null strategy, so one aggregation reconciles them with all four outputs.
    strategy = col("strategy")
    n_input = count_if(strategy.isNull())
    count_checks = [
        (count_if(strategy == name) == n_input).alias(name) for name in STRATEGIES
    ]
    reconciliation = (
        events.unionByName(series, allowMissingColumns=True)
        .groupBy(*_RECORD_COLUMNS)
        .agg(*count_checks)
        .unpivot("request_id", list(STRATEGIES), "strategy", "same_events")
    )
    timestamps = col("events.event_timestamp")
    session_metrics = sessions.select(
        "request_id",
        "strategy",
        size(timestamps).alias("n_events"),
        is_sorted(timestamps).alias("is_sorted"),
        try_element_at(timestamps, lit(1)).alias("first_ms"),
        try_element_at(timestamps, lit(-1)).alias("last_ms"),
    )
    return (
        session_metrics.unionByName(reconciliation, allowMissingColumns=True)
        .groupBy("request_id", "strategy")
        .agg(
            count("n_events").alias("n_sessions"),
            total("n_events").alias("n_events"),
            bool_and("is_sorted").alias("is_sorted"),
            bool_and("same_events").alias("same_events"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )
