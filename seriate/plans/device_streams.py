"""Streaming jobs on device events that require event-time ordering for correct results.

Each job accepts `StreamOptions` fields as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriate.forms import Rows
from seriate.functions.lists import sorted_entries
from seriate.functions.times import MINUTE_MS
from seriate.journal import Journal
from seriate.operators.recurrences import SaturatingSum
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inflow import StreamOptions, StreamSource
from seriate.plans.inputs import (
    DEVICE_FIELDS,
    DEVICE_KEYS,
    DEVICE_ORDER,
    with_device_time,
)
from seriate.rules import DEFAULT_GAP_MS, MarkerRule
from seriate.sources.folders import Folder, resolve_job_folder
from seriate.streaming.rows import ROWS_TABLE, DetectWarningPattern, TrackLevel
from seriate.streaming.runner import Consumer
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions

TANK_LEVEL_SUM = SaturatingSum(low=0, high=100)


def device_runs_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write device runs, closed by a stop and an inactivity gap, as numbered full event rows.

    `tags` is stored as a map but returned as sorted entries so that results can be compared.
    """
    consumer = CloseSessions(
        DEVICE_ORDER,
        MarkerRule("kind = 'stop'", gap_ms=gap_ms),
        Rows(DEVICE_FIELDS),
        (*DEVICE_KEYS, "last_ms", "seq", *DEVICE_FIELDS),
    )
    folder = resolve_job_folder(spark, out_dir, "device_runs_stream")
    runs = _stream_device_events(consumer, data_dir, folder, DEVICE_FIELDS, feed).table(
        SESSIONS_TABLE
    )
    return runs.withColumn("tags", sorted_entries("tags"))


DEVICE_RUNS_SQL = f"""
    WITH bursts AS {sql.with_burst_no(sql.DEVICE_EVENTS, "site, device_id")}
    SELECT site, device_id, max(t_ms) OVER whole AS last_ms,
           row_number() OVER (whole ORDER BY t_ms, event_id) - 1 AS seq,
           event_id, event_ts, kind, reading, level_change, uptime_ns, geo,
           list_sort(map_entries(tags)) AS tags, note
    FROM {sql.with_closed_by("bursts", "site, device_id", "kind = 'stop'")}
    WHERE closed_by IS NOT NULL
    WINDOW whole AS (PARTITION BY site, device_id, closed_by)
"""


def running_level_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **feed,
) -> DataFrame:
    """Write each device's running tank level, clamped to its bounds after every event."""
    consumer = TrackLevel(DEVICE_ORDER, "level_change", TANK_LEVEL_SUM)
    folder = resolve_job_folder(spark, out_dir, "running_level_stream")
    journal = _stream_device_events(
        consumer, data_dir, folder, ["event_id", "level_change"], feed
    )
    tank_level = col("level").alias("tank_level")
    return journal.table(ROWS_TABLE).select(
        "event_id", *DEVICE_KEYS, TIME, tank_level, "clamped"
    )


def fault_pattern_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_ms: int = MINUTE_MS,
    least_warnings: int = 2,
    **feed,
) -> DataFrame:
    """Write an alert for each fault that follows repeated warnings within `within_ms`."""
    consumer = DetectWarningPattern(
        DEVICE_ORDER,
        warning="kind = 'warn'",
        trigger="kind = 'fault'",
        reset="kind = 'reset'",
        within_ms=within_ms,
        least=least_warnings,
    )
    folder = resolve_job_folder(spark, out_dir, "fault_pattern_stream")
    journal = _stream_device_events(
        consumer, data_dir, folder, ["event_id", "kind"], feed
    )
    alerts = journal.table(ROWS_TABLE)
    return alerts.select(
        "event_id", *DEVICE_KEYS, TIME, "n_warnings", "first_warning_ms"
    )


FAULT_ALERTS_SQL = f"""
    WITH episodes AS (
        SELECT *, count(*) FILTER (kind IN ('fault', 'reset')) OVER (
                      PARTITION BY site, device_id ORDER BY t_ms, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ) AS episode_no
        FROM {sql.DEVICE_KINDS}
    )
    SELECT event_id, site, device_id, t_ms,
           count(*) FILTER (kind = 'warn') OVER last_minute AS n_warnings,
           min(t_ms) FILTER (kind = 'warn') OVER last_minute AS first_warning_ms
    FROM episodes
    WINDOW last_minute AS (
        PARTITION BY site, device_id, episode_no ORDER BY t_ms RANGE 60000 PRECEDING
    )
    QUALIFY kind = 'fault' AND n_warnings >= 2
"""


def _stream_device_events(
    consumer: Consumer,
    data_dir: str,
    folder: Folder,
    payload_columns: Sequence[str],
    feed: dict,
) -> Journal:
    """Stream device events through a consumer, pruning the wide columns it doesn't need."""
    required_columns = dict.fromkeys(
        [*DEVICE_KEYS, "event_ts", "arrival_ts", *payload_columns]
    )
    prune_columns = methodcaller("select", *required_columns)
    source = StreamSource(
        folder,
        data_dir,
        "device_events",
        StreamOptions(**feed),
        "event_ts",
        narrow=prune_columns,
    )
    return source.through(
        consumer, with_device_time, [*DEVICE_KEYS, TIME, *payload_columns]
    )
