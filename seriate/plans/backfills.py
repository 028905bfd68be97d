"""Batch jobs that sort and sessionize stored messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, size, struct, when

from seriate.forms import Lists, Pages, Rows
from seriate.functions.times import HOUR_MS, SECOND_MS
from seriate.operators import strategies
from seriate.operators.families import find_key_components
from seriate.operators.sessions import (
    label_sessions,
    list_sessions,
    session_timeline,
    with_positions_in_session,
)
from seriate.operators.timeline import BEFORE
from seriate.order import TIME, EventOrder
from seriate.plans import sql
from seriate.plans.inputs import (
    END_MARKER,
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    read_timed_messages,
    with_message_time,
    with_sender_column,
)
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import resolve_job_folder
from seriate.sources.tables import read_table

PAYLOAD_TIME_ORDER = ("event_timestamp", "delivery_id")
HISTORY_COLUMNS = ("msg_key", "seq", "last_ms", "n_events", *MESSAGE_FIELDS)
PAGE_COLUMNS = ("msg_key", "first_ms", "page_no", "n_events", "is_last_page", "events")


def gap_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Sessionize by inactivity gap and write each session as an array sorted by payload time."""
    form = Lists(order_by=PAYLOAD_TIME_ORDER)
    sessions = strategies.gap_sessions(
        _read_messages(spark, data_dir), MESSAGE_ORDER, gap_ms, form
    )
    return (resolve_job_folder(spark, out_dir, "gap_sessions") / "sessions").store(
        sessions
    )


GAP_SESSIONS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, max(t_ms) + 30000 AS end_ms,
           list(struct_pack({sql.MESSAGE_FIELDS}) ORDER BY event_timestamp, delivery_id) AS events
    FROM {sql.MESSAGE_BURSTS} GROUP BY msg_key, burst_no
"""


def flush_on_marker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full history of every key that has an end marker, as numbered rows."""
    messages = _read_messages(spark, data_dir)
    history = strategies.flush_on_marker(
        messages, MESSAGE_ORDER, END_MARKER, form=Rows()
    )
    folder = resolve_job_folder(spark, out_dir, "flush_on_marker")
    return (folder / "sessions").store(history.select(*HISTORY_COLUMNS))


FLUSH_ON_MARKER_SQL = f"""
    SELECT msg_key, row_number() OVER (whole ORDER BY t_ms, delivery_id) - 1 AS seq,
           max(t_ms) OVER whole AS last_ms, count(*) OVER whole AS n_events, {sql.MESSAGE_FIELDS}
    FROM {sql.MESSAGES}
    WINDOW whole AS (PARTITION BY msg_key)
    QUALIFY bool_or(is_last_msg) OVER whole
"""


def marker_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Write sorted sessions that close at the first inactivity gap after each end marker."""
    messages = _read_messages(spark, data_dir)
    sessions = strategies.marker_sessions(messages, MESSAGE_ORDER, END_MARKER, gap_ms)
    return (resolve_job_folder(spark, out_dir, "marker_sessions") / "sessions").store(
        sessions
    )


MARKER_SESSIONS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, max(t_ms) + 30000 AS end_ms,
           list(struct_pack({sql.MESSAGE_FIELDS}) ORDER BY t_ms, delivery_id) AS events
    FROM {sql.CLOSED_MESSAGES} GROUP BY msg_key, closed_by
"""


def marker_sessions_indexed(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Label each message with its marker-closed session and its position in that session."""
    messages = _read_messages(spark, data_dir)
    numbered = strategies.marker_sessions(
        messages, MESSAGE_ORDER, END_MARKER, gap_ms, Rows()
    )
    return numbered.select("msg_key", "last_ms", "seq", *MESSAGE_FIELDS)


MARKER_SESSIONS_INDEXED_SQL = f"""
    SELECT msg_key, max(t_ms) OVER whole AS last_ms,
           row_number() OVER (whole ORDER BY t_ms, delivery_id) - 1 AS seq, {sql.MESSAGE_FIELDS}
    FROM {sql.CLOSED_MESSAGES}
    WINDOW whole AS (PARTITION BY msg_key, closed_by)
"""


def reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-key sequence numbers in event-time order, even for heavily skewed keys."""
    numbered = strategies.reorder(_read_messages(spark, data_dir), MESSAGE_ORDER)
    return numbered.select("msg_key", "seq", *MESSAGE_FIELDS)


REORDER_SQL = f"""
    SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY t_ms, delivery_id) - 1 AS seq,
           {sql.MESSAGE_FIELDS}
    FROM {sql.MESSAGES}
"""


def gap_sessions_rows(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Label each message with its gap session, position and deltas from the previous message."""
    messages = _read_messages(spark, data_dir).select(
        "msg_key", "delivery_id", TIME, "value"
    )
    timeline, labels = session_timeline(messages, MESSAGE_ORDER, GapRule(gap_ms=gap_ms))
    lagged = timeline.running(
        previous_ms=BEFORE.max(TIME), previous_value=BEFORE.nearest("value")
    )
    has_previous = col("seq") > 0
    value_delta = col("value").cast("bigint") - col("previous_value")
    return with_positions_in_session(lagged, labels).select(
        "msg_key",
        "session_no",
        "seq",
        "delivery_id",
        TIME,
        when(has_previous, col(TIME) - col("previous_ms")).alias("pause_ms"),
        when(has_previous, value_delta).alias("value_step"),
    )


GAP_SESSIONS_ROWS_SQL = f"""
    SELECT msg_key, burst_no AS session_no, row_number() OVER along - 1 AS seq, delivery_id, t_ms,
           t_ms - lag(t_ms) OVER along AS pause_ms,
           value::BIGINT - lag(value) OVER along AS value_step
    FROM {sql.MESSAGE_BURSTS}
    WINDOW along AS (PARTITION BY msg_key, burst_no ORDER BY t_ms, delivery_id)
"""


def gap_sessions_own_gap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize with a per-sender gap and quarantine messages from senders with an invalid gap."""
    sender_gap = coalesce("gap_seconds", lit(DEFAULT_GAP_MS // SECOND_MS))
    messages = with_sender_column(
        read_table(spark, data_dir, "messages"), data_dir, "gap_seconds"
    )
    invalid_messages = messages.where(col("gap_seconds") <= 0)
    (resolve_job_folder(spark, out_dir, "gap_sessions_own_gap") / "invalid_gap").write(
        invalid_messages
    )

    valid_messages = with_message_time(messages.where(sender_gap > 0)).withColumns(
        {"gap_seconds": sender_gap, "gap_ms": sender_gap.cast("bigint") * SECOND_MS}
    )
    sessionized = label_sessions(
        valid_messages, MESSAGE_ORDER, GapRule(gap_ms="gap_ms")
    )
    return _aggregate_delivery_ids(sessionized, ["msg_key", "gap_seconds"])


_WITH_SENDER_GAP_SQL = f"""(
    SELECT msg_key, t_ms, delivery_id, coalesce(senders.gap_seconds, 30) AS own_gap
    FROM {sql.MESSAGES} LEFT JOIN senders USING (msg_key) WHERE own_gap > 0
)"""
GAP_SESSIONS_OWN_GAP_SQL = f"""
    SELECT msg_key, own_gap AS gap_seconds, {sql.SESSION_STATS}, {sql.DELIVERY_IDS}
    FROM {sql.with_burst_no(_WITH_SENDER_GAP_SQL, "msg_key", "own_gap::BIGINT * 1000")}
    GROUP BY msg_key, own_gap, burst_no
"""


def session_pages(
    spark: SparkSession, data_dir: str, gap_ms: int = 6 * HOUR_MS, page_rows: int = 100
) -> DataFrame:
    """Paginate sessions too large for one array into ordered pages of bounded size."""
    messages = _read_messages(spark, data_dir)
    pages = strategies.gap_sessions(messages, MESSAGE_ORDER, gap_ms, Pages(page_rows))
    return pages.select(*PAGE_COLUMNS)


SESSION_PAGES_SQL = f"""
    SELECT msg_key, first_ms, seq // 100 AS page_no, n_events,
           max(seq) = n_events - 1 AS is_last_page,
           list(struct_pack({sql.MESSAGE_FIELDS}) ORDER BY seq) AS events
    FROM (
        SELECT *, min(t_ms) OVER whole AS first_ms, count(*) OVER whole AS n_events,
               row_number() OVER (whole ORDER BY t_ms, delivery_id) - 1 AS seq
        FROM {sql.with_burst_no(sql.MESSAGES, "msg_key", 6 * HOUR_MS)}
        WINDOW whole AS (PARTITION BY msg_key, burst_no)
    )
    GROUP BY msg_key, first_ms, n_events, page_no
"""


def stitch_renamed_keys(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Stitch sessions split across keys by reconnects, resolving renames transitively."""
    rule = GapRule(gap_ms=gap_ms)
    components = find_key_components(
        read_table(spark, data_dir, "senders"), "msg_key", "previous_key"
    )
    messages = (
        _read_messages(spark, data_dir)
        .join(components, col("msg_key") == col("key"), "left")
        .withColumn("family_key", coalesce("family", "msg_key"))
    )
    sessionized = label_sessions(messages, EventOrder("family_key"), rule)
    n_keys = size(collect_set(struct("msg_key"))).cast("bigint").alias("n_keys")
    return _aggregate_delivery_ids(sessionized, ["family_key"], n_keys)


STITCH_RENAMED_KEYS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([msg_key, previous_key]) AS one_end,
               unnest([previous_key, msg_key]) AS other_end
        FROM senders WHERE previous_key IS NOT NULL
    ), reachable(msg_key, relative) AS (
        SELECT one_end, one_end FROM links
        UNION SELECT msg_key, other_end FROM reachable JOIN links ON relative = one_end
    ), families AS (
        SELECT msg_key, min(relative) AS least_key FROM reachable GROUP BY msg_key
    ), renamed AS (
        SELECT *, coalesce(least_key, msg_key) AS family_key
        FROM {sql.MESSAGES} LEFT JOIN families USING (msg_key)
    )
    SELECT family_key, {sql.SESSION_STATS}, count(DISTINCT [msg_key]) AS n_keys, {sql.DELIVERY_IDS}
    FROM {sql.with_burst_no("renamed", "family_key")} GROUP BY family_key, burst_no
"""


def _aggregate_delivery_ids(
    sessionized: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate messages into one row per session, with `delivery_ids` in event-time order."""
    delivery_ids = col("delivery_id").alias("delivery_ids")
    return list_sessions(
        sessionized, group_cols, MESSAGE_ORDER.sort_columns, delivery_ids, *aggregates
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timed_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
