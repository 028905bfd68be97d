"""Sessionization and order-dependent state for device events, keyed by site and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from seriate.forms import Lists
from seriate.functions.lists import sorted_entries
from seriate.operators import strategies
from seriate.operators.recurrences import (
    ExponentialSmoothing,
    StateMachine,
    replay_states,
)
from seriate.operators.sessions import session_timeline
from seriate.operators.timeline import AFTER, BEFORE, KEY, OVERALL, SLICE, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import (
    DEVICE_FIELDS,
    DEVICE_KEYS,
    DEVICE_ORDER,
    read_device_events_with_kind,
    read_timed_device_events,
)
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import resolve_job_folder

DEVICE_STATE_MACHINE = StateMachine(
    states=("idle", "running", "paused", "failed"),
    moves={
        "start": {"idle": "running"},
        "pause": {"running": "paused"},
        "resume": {"paused": "running"},
        "stop": {"running": "idle", "paused": "idle"},
        "fault": {
            "idle": "failed",
            "running": "failed",
            "paused": "failed",
            "failed": "failed",
        },
        "reset": {"failed": "idle"},
    },
)


def device_sessions_nested(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Write gap-based device sessions, preserving their wide, nested payload.

    `tags` is stored as a map but returned as sorted entries so that results can be compared.
    """
    events = read_timed_device_events(spark, data_dir, *DEVICE_FIELDS)
    sessions = strategies.gap_sessions(
        events, DEVICE_ORDER, gap_ms, Lists(DEVICE_FIELDS)
    )
    folder = resolve_job_folder(spark, out_dir, "device_sessions_nested")
    stored_sessions = (folder / "sessions").store(sessions.drop("end_ms"))
    comparable_events = transform(
        "events", lambda event: event.withField("tags", sorted_entries(event.tags))
    )
    return stored_sessions.withColumn("events", comparable_events)


DEVICE_SESSIONS_SQL = f"""
    SELECT site, device_id, {sql.SESSION_STATS},
           list(
               struct_pack(event_id, event_ts, kind, reading, level_change, uptime_ns, geo,
                           tags := list_sort(map_entries(tags)), note := note)
               ORDER BY t_ms, event_id
           ) AS events
    FROM {sql.with_burst_no(sql.DEVICE_EVENTS, "site, device_id")} GROUP BY site, device_id, burst_no
"""


def session_state_machine(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Replay each device session through the state machine and count illegal transitions."""
    events = read_timed_device_events(spark, data_dir, "kind")
    timeline, labels = session_timeline(
        events, DEVICE_ORDER, GapRule(gap_ms=gap_ms), distinct=True
    )
    kind = col("kind")
    state_before = col("state_before")
    state_after = col("state_after")
    states = replay_states(
        timeline, DEVICE_STATE_MACHINE, DEVICE_STATE_MACHINE.change(kind), labels
    )
    # To total the time in 'running', add the remaining session time on entry and subtract on exit.
    running_delta = (state_after == "running").cast("int") - (
        state_before == "running"
    ).cast("int")
    return states.groupBy(*DEVICE_KEYS, "first_ms").agg(
        max_by(state_after, struct(*DEVICE_ORDER.sort_columns)).alias("final_state"),
        count_if(DEVICE_STATE_MACHINE.is_illegal(state_before, kind)).alias(
            "n_illegal"
        ),
        F.sum(running_delta * (col("last_ms") - col(TIME))).alias("running_ms"),
    )


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals (SCD Type 2) for the event kind each device last reported.

    Changes of kind are detected within each slice. Per-slice summaries then determine whether a
    slice's first row is also a change, and locate the first change after the slice.
    """
    events = read_device_events_with_kind(spark, data_dir)
    kind = col("kind")
    row_index = col("place")
    timeline = Timeline.balanced(
        events, DEVICE_KEYS, DEVICE_ORDER.sort_columns, distinct=True
    )
    slice_window = Window.partitionBy(*timeline.slice_id).orderBy(*timeline.order)
    across_slices = ([KEY], [SLICE])
    timeline = timeline.with_columns(
        place=row_number().over(slice_window) - 1,
        changes=kind != lag(kind).over(slice_window),
    )
    slice_summaries = timeline.summarize(
        n_rows=count("*"),
        first_kind=min_by(kind, row_index),
        last_kind=max_by(kind, row_index),
        first_ms=F.min(TIME),
        change_ms=F.min(when(col("changes"), col(TIME))),
        change_place=F.min(when(col("changes"), row_index)),
    )
    starts_run = col("opens_run")
    slice_offset = col("n_before")
    slice_summaries = slice_summaries.withColumns(
        {
            "opens_run": ~col("first_kind").eqNullSafe(
                BEFORE.nearest("last_kind").over(*across_slices)
            ),
            "n_before": BEFORE.sum("n_rows").over(*across_slices),
        }
    )
    next_change_ms = AFTER.min(
        when(starts_run, col("first_ms")).otherwise(col("change_ms"))
    )
    next_change_index = AFTER.min(
        slice_offset + when(starts_run, 0).otherwise(col("change_place"))
    )
    run_end = (
        coalesce(
            next_change_index.over(*across_slices),
            OVERALL.sum("n_rows").over(*across_slices),
        )
        - slice_offset
    )
    slice_summaries = slice_summaries.select(
        *timeline.slice_id,
        starts_run,
        next_change_ms.over(*across_slices).alias("next_ms"),
        run_end.alias("run_end"),
    )
    runs = timeline.attach(slice_summaries).where(coalesce("changes", starts_run))
    runs = runs.with_columns(
        valid_from_ms=col(TIME),
        valid_to_ms=coalesce(lead(TIME).over(slice_window), "next_ms"),
        n_events=coalesce(lead(row_index).over(slice_window), "run_end") - row_index,
    )
    interval_columns = ["valid_from_ms", "valid_to_ms", "n_events"]
    return runs.rows().select("event_id", *DEVICE_KEYS, "kind", *interval_columns)


STATE_HISTORY_SQL = f"""
    SELECT first(event_id ORDER BY seq) AS event_id, site, device_id, kind,
           min(t_ms) AS valid_from_ms,
           lead(min(t_ms)) OVER (PARTITION BY site, device_id ORDER BY min(seq)) AS valid_to_ms,
           count(*) AS n_events
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site, device_id ORDER BY t_ms, event_id) AS seq,
               row_number() OVER (PARTITION BY site, device_id, kind ORDER BY t_ms, event_id) AS nth
        FROM {sql.DEVICE_KINDS}
    )
    GROUP BY site, device_id, kind, seq - nth
"""


def smooth_readings(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    weight: float = 0.2,
) -> DataFrame:
    """Forward-fill valid readings and apply exponential smoothing within each session."""
    events = read_timed_device_events(spark, data_dir, "reading")
    timeline, labels = session_timeline(
        events, DEVICE_ORDER, GapRule(gap_ms=gap_ms), distinct=True
    )
    smoothing = ExponentialSmoothing(weight)
    return replay_states(
        timeline, smoothing, smoothing.change(col("reading")), labels
    ).select(
        "event_id",
        *DEVICE_KEYS,
        TIME,
        col("state_after.latest").alias("held"),
        col("state_after.average").alias("smoothed"),
    )
