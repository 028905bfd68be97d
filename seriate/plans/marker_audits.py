"""Data quality audits for end markers: missing rows, unclosed sessions and marker anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    unix_millis,
    when,
    zip_with,
)

from seriate.forms import Lists
from seriate.functions.times import floor_div
from seriate.operators import strategies
from seriate.operators.audit import reconcile, total
from seriate.operators.sessions import (
    EXTENT_COLUMNS,
    filter_closed_sessions,
    label_sessions,
    session_timeline,
    summarize_sessions,
)
from seriate.operators.timeline import BEFORE
from seriate.order import TIME, EventOrder
from seriate.plans import sql
from seriate.plans.inputs import END_MARKER, MESSAGE_ORDER, read_timed_messages
from seriate.rules import DEFAULT_GAP_MS, MarkerRule
from seriate.sources.folders import resolve_job_folder
from seriate.sources.tables import read_table

_COUNTERS_PER_BLOCK = 10_000


def reconcile_session_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Write marker-closed sessions of full rows, then read them back and reconcile per key."""
    messages = read_table(spark, data_dir, "messages")
    order = EventOrder(MESSAGE_ORDER.keys, "element_ts", MESSAGE_ORDER.ties)
    payload_columns = [TIME, *order.payload(messages)]
    sessions = strategies.marker_sessions(
        messages, order, END_MARKER, gap_ms, Lists(payload_columns)
    )
    stored_sessions = (
        resolve_job_folder(spark, out_dir, "reconcile_session_sink") / "sessions"
    ).store(sessions)
    input_rows = messages.withColumn(TIME, unix_millis("element_ts"))
    return reconcile(input_rows, stored_sessions, order.keys, sorted_by=TIME)


SESSION_SINK_AUDIT_SQL = f"""
    SELECT msg_key, count(*) AS n_input, count(closed_by) AS n_output,
           count(DISTINCT closed_by) AS n_sessions, count(*) - count(closed_by) AS n_missing,
           0::BIGINT AS n_extra, 0::BIGINT AS n_unsorted
    FROM (
        SELECT msg_key, closed_by FROM {sql.MESSAGE_SESSIONS}
        UNION ALL SELECT msg_key, NULL FROM messages WHERE element_ts IS NULL
    )
    GROUP BY msg_key
"""


def open_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Find sessions with no end marker, which marker-closed strategies would buffer forever."""
    messages = read_timed_messages(spark, data_dir)
    sessions = summarize_sessions(
        messages, MESSAGE_ORDER, MarkerRule(END_MARKER, gap_ms=gap_ms)
    )
    max_event_ms = messages.agg(F.max(TIME)).scalar()
    return sessions.where(col("n_markers") == 0).select(
        "msg_key",
        *EXTENT_COLUMNS,
        "n_bursts",
        (col("session_no") > 0).alias("ever_closed"),
        (max_event_ms - col("last_ms")).alias("idle_ms"),
    )


OPEN_SESSIONS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, count(DISTINCT burst_no) AS n_bursts,
           min(burst_no) > 0 AS ever_closed,
           (SELECT max(t_ms) FROM {sql.MESSAGES}) - max(t_ms) AS idle_ms
    FROM {sql.MESSAGE_SESSIONS} WHERE closed_by IS NULL GROUP BY msg_key
"""


def strategy_comparison(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Compare session and buffered row counts per key under the gap, flush and marker rules."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    sessions = summarize_sessions(
        read_timed_messages(spark, data_dir), MESSAGE_ORDER, rule
    )
    is_closed = col("n_markers") > 0
    has_marker = bool_or(is_closed)
    n_events = F.sum("n_events")
    return sessions.groupBy("msg_key").agg(
        n_events.alias("n_events"),
        F.sum("n_bursts").alias("n_gap_sessions"),
        has_marker.cast("bigint").alias("n_flush_sessions"),
        count_if(is_closed).alias("n_marker_sessions"),
        when(has_marker, 0).otherwise(n_events).alias("n_held_flush"),
        total(when(~is_closed, col("n_events"))).alias("n_held_marker"),
        (has_marker & (F.sum("n_bursts") == 1)).alias("all_agree"),
    )


STRATEGY_COMPARISON_SQL = f"""
    SELECT msg_key, count(*) AS n_events, count(DISTINCT burst_no) AS n_gap_sessions,
           least(count(closed_by), 1) AS n_flush_sessions,
           count(DISTINCT closed_by) AS n_marker_sessions,
           if(count(closed_by) > 0, 0, count(*)) AS n_held_flush,
           count(*) - count(closed_by) AS n_held_marker,
           n_gap_sessions = 1 AND n_marker_sessions = 1 AS all_agree
    FROM {sql.MESSAGE_SESSIONS} GROUP BY msg_key
"""


def marker_anomalies(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Find sessions whose end marker is repeated or is not last by event time or arrival time."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    columns = ["msg_key", TIME, "delivery_id", "arrival_ts", END_MARKER]
    timeline, labels = session_timeline(
        read_timed_messages(spark, data_dir).select(*columns),
        MESSAGE_ORDER,
        rule,
        distinct=True,
        marker_ms=(F.min, when(col(END_MARKER), col(TIME))),
        marker_arrival=(F.min, when(col(END_MARKER), col("arrival_ts"))),
    )
    labelled_rows = timeline.attach(filter_closed_sessions(labels, rule)).rows()
    sessions = labelled_rows.groupBy("msg_key", *EXTENT_COLUMNS, "n_markers")
    return sessions.agg(
        count_if(col(TIME) > col("marker_ms")).alias("n_later"),
        count_if(col("arrival_ts") > col("marker_arrival")).alias("n_arrived_later"),
    ).where("n_markers > 1 OR n_later > 0 OR n_arrived_later > 0")


MARKER_ANOMALIES_SQL = f"""
    WITH bursts AS {sql.with_burst_no(sql.DISTINCT_MESSAGES, "msg_key")}, compared AS (
        SELECT *, t_ms > min(t_ms) FILTER (is_last_msg) OVER whole AS is_later,
               arrival_ts > min(arrival_ts) FILTER (is_last_msg) OVER whole AS arrived_later
        FROM {sql.with_closed_by("bursts", "msg_key", "is_last_msg")}
        WINDOW whole AS (PARTITION BY msg_key, closed_by)
    )
    SELECT msg_key, {sql.SESSION_STATS}, count(*) FILTER (is_last_msg) AS n_markers,
           count(*) FILTER (is_later) AS n_later,
           count(*) FILTER (arrived_later) AS n_arrived_later
    FROM compared GROUP BY msg_key, closed_by
    HAVING n_markers > 1 OR n_later > 0 OR n_arrived_later > 0
"""


def missing_counters(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Detect missing messages in closed sessions from gaps in the senders' sequence counters.

    Missing ranges are found within each block of counters, then between each session's blocks.
    """

    def get_missing_range(previous: Column, value: Column) -> Column:
        from_value = (previous + lit(1).cast("bigint")).alias("from_value")
        return when(
            from_value < value, struct(from_value, (value - 1).alias("to_value"))
        )

    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    labelled_rows = label_sessions(
        read_timed_messages(spark, data_dir), MESSAGE_ORDER, rule
    )
    session_keys = ["msg_key", "first_ms"]
    counters = col("seen")
    missing_in_block = array_compact(
        zip_with(counters, F.slice(counters, 2, _COUNTERS_PER_BLOCK), get_missing_range)
    )
    blocks = (
        filter_closed_sessions(labelled_rows, rule)
        .where("value >= 0")
        .groupBy(
            "first_ms",
            floor_div("value", _COUNTERS_PER_BLOCK).alias("block"),
            "msg_key",
        )
        .agg(sort_array(collect_set("value")).alias("seen"))
        .withColumns(
            {
                "least": array_min(counters),
                "most": array_max(counters),
                "holes": missing_in_block,
            }
        )
        .withColumn("previous", BEFORE.max("most").over(session_keys, ["block"]))
    )
    missing_ranges = array_append(
        "holes", get_missing_range(coalesce("previous", lit(-1)), col("least"))
    )
    return blocks.select(
        *session_keys, inline(array_compact(missing_ranges))
    ).withColumns(
        {
            "from_value": col("from_value").cast("int"),
            "n_missing": col("to_value") - col("from_value") + 1,
        }
    )


MISSING_COUNTERS_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT msg_key, min(t_ms) OVER (PARTITION BY msg_key, closed_by) AS first_ms, value
        FROM {sql.CLOSED_MESSAGES}
    )
    SELECT msg_key, first_ms,
           lag(value, 1, -1) OVER (PARTITION BY msg_key, first_ms ORDER BY value) + 1 AS from_value,
           value - 1 AS to_value, value::BIGINT - from_value AS n_missing
    FROM seen WHERE value >= 0 QUALIFY n_missing > 0
"""
