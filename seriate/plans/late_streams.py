"""Streaming jobs that handle late data under a watermark announced by the source.

Late rows are stored in full in the `late` table. Their count is logged and recorded in the journal.
Each job accepts `StreamOptions` fields as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriate.forms import Lists
from seriate.journal import Journal
from seriate.loads.repair import (
    UNCLOSED_TABLE,
    repair_sessions,
    build_repairable_consumer,
)
from seriate.operators import audit
from seriate.operators.sessions import EXTENT_COLUMNS
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.backfills import PAYLOAD_TIME_ORDER
from seriate.plans.inputs import (
    END_MARKER,
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    with_message_time,
)
from seriate.plans.session_streams import (
    DELIVERY_ID_LISTS,
    ID_LIST_COLUMNS,
    create_message_source,
)
from seriate.rules import DEFAULT_GAP_MS, FlushRule, GapRule, MarkerRule
from seriate.sources.folders import Folder, resolve_job_folder
from seriate.streaming.arrival_order import GapWindowSessionizer, PerRowFlushSessionizer
from seriate.streaming.releases import ReleaseLogWriter
from seriate.streaming.rows import ROWS_TABLE, NumberRows
from seriate.streaming.runner import LATE_TABLE, Consumer
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions
from seriate.streaming.watermarks import WATERMARK

_WATERMARKED_MESSAGES = f"""(
    SELECT arrived.*, watermark_ms, coalesce(t_ms <= watermark_ms, false) AS is_late
    FROM {sql.MESSAGES} AS arrived ASOF LEFT JOIN {sql.WATERMARKS} ON arrival_ts >= announced_ts
)"""
_ON_TIME_BURSTS = sql.with_burst_no(
    f"(FROM {_WATERMARKED_MESSAGES} WHERE NOT is_late)", "msg_key"
)
_ON_TIME_CLOSED = f"""(
    FROM {sql.with_closed_by(_ON_TIME_BURSTS, "msg_key", "is_last_msg")}
    WHERE closed_by IS NOT NULL
)"""


def gap_sessions_late_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write gap sessions once and never reopen them, dropping rows whose window has closed."""
    delivery_ids = col("delivery_id").alias("delivery_ids")
    consumer = GapWindowSessionizer(
        MESSAGE_ORDER, GapRule(gap_ms=gap_ms), delivery_ids, PAYLOAD_TIME_ORDER
    )
    folder = resolve_job_folder(spark, out_dir, "gap_sessions_late_stream")
    journal = _stream_with_watermark_log(
        consumer, data_dir, folder, ["event_timestamp"], feed
    )
    return journal.table(SESSIONS_TABLE)


def flush_on_marker_live_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Flush a buffer with an end marker once the watermark passes it; late rows go to the next."""
    delivery_ids = col("delivery_id").alias("delivery_ids")
    consumer = PerRowFlushSessionizer(
        MESSAGE_ORDER, FlushRule(END_MARKER, gap_ms=gap_ms), delivery_ids
    )
    folder = resolve_job_folder(spark, out_dir, "flush_on_marker_live_stream")
    journal = _stream_with_watermark_log(
        consumer, data_dir, folder, [END_MARKER, "arrival_ts"], feed
    )
    return journal.table(SESSIONS_TABLE)


def marker_sessions_late_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write marker-closed sessions, dropping rows too late to process in event-time order."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule, DELIVERY_ID_LISTS, ID_LIST_COLUMNS)
    folder = resolve_job_folder(spark, out_dir, "marker_sessions_late_stream")
    journal = _stream_with_watermark_log(consumer, data_dir, folder, [END_MARKER], feed)
    return journal.table(SESSIONS_TABLE)


ON_TIME_MARKER_SESSIONS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, {sql.DELIVERY_IDS}
    FROM {_ON_TIME_CLOSED} GROUP BY msg_key, closed_by
"""


def quiet_feed_release_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write marker-closed sessions only on watermark announcements, and log what each emitted.

    End of input does not trigger a flush: rows ahead of the announced watermark stay buffered.
    """
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule, Lists(MESSAGE_FIELDS))
    folder = resolve_job_folder(spark, out_dir, "quiet_feed_release_stream")
    source = create_message_source(folder, data_dir, feed, announced=True)
    job = ReleaseLogWriter(folder, consumer, source.watermark, MESSAGE_COLUMNS)
    for _ in source.deliver():
        job.catch_up(with_message_time(source.stream))
    return job.releases()


RELEASE_LOG_SQL = f"""
    WITH log AS {sql.WATERMARKS}, arrivals AS (
        SELECT announced_ts, count(*) AS arrived, count(*) FILTER (is_late) AS dropped
        FROM {_WATERMARKED_MESSAGES} ASOF JOIN log ON arrival_ts < announced_ts GROUP BY announced_ts
    ), releases AS (
        SELECT announced_ts, count(*) AS closed, sum(n_events)::BIGINT AS emitted
        FROM ({ON_TIME_MARKER_SESSIONS_SQL}) ASOF JOIN (
            SELECT watermark_ms, min(announced_ts) AS announced_ts FROM log GROUP BY watermark_ms
        ) ON last_ms + 30000 <= watermark_ms
        GROUP BY announced_ts
    )
    SELECT announced_ts, watermark_ms, coalesce(arrived, 0) AS n_arrived,
           coalesce(dropped, 0) AS n_dropped, coalesce(closed, 0) AS n_sessions,
           coalesce(emitted, 0) AS n_emitted,
           (sum(n_arrived - n_dropped - n_emitted) OVER (ORDER BY announced_ts))::BIGINT
               AS n_buffered
    FROM log LEFT JOIN arrivals USING (announced_ts) LEFT JOIN releases USING (announced_ts)
"""


def stream_then_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Publish marker-closed sessions on time, then repair them with late rows at end of input.

    Other jobs can read the table at `<out_dir>/sessions` both before and after the repair.
    """
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = build_repairable_consumer(MESSAGE_ORDER, rule, MESSAGE_FIELDS)
    folder = resolve_job_folder(spark, out_dir, "stream_then_repair")
    source = create_message_source(folder, data_dir, feed, announced=True)
    journal = source.through(consumer, with_message_time, MESSAGE_COLUMNS)
    if source.ends:
        repair_sessions(journal, consumer)
        input_rows = with_message_time(source.arrived()).select(*MESSAGE_COLUMNS)
        session_rows = audit.explode_members(
            journal.table(SESSIONS_TABLE), MESSAGE_ORDER.keys
        )
        mismatched_rows = audit.find_mismatched_records(
            input_rows, session_rows, journal.table(UNCLOSED_TABLE)
        )
        audit.require_no_violations(lost_or_extra_rows=mismatched_rows)
    delivery_ids = col("events.delivery_id").alias("delivery_ids")
    return journal.table(SESSIONS_TABLE).select(
        "msg_key", *EXTENT_COLUMNS, "n_late", delivery_ids, "published_first_ms"
    )


REPAIRED_SESSIONS_SQL = f"""
    WITH published AS (
        SELECT DISTINCT delivery_id,
               min(t_ms) OVER (PARTITION BY msg_key, closed_by) AS published_ms
        FROM {_ON_TIME_CLOSED}
    ), bursts AS {sql.with_burst_no(_WATERMARKED_MESSAGES, "msg_key")}
    SELECT msg_key, {sql.SESSION_STATS}, count(*) FILTER (is_late) AS n_late, {sql.DELIVERY_IDS},
           list_sort(list_distinct(list(published_ms))) AS published_first_ms
    FROM {sql.with_closed_by("bursts", "msg_key", "is_last_msg")}
    LEFT JOIN published USING (delivery_id)
    WHERE closed_by IS NOT NULL GROUP BY msg_key, closed_by
"""


def reorder_late_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **feed,
) -> DataFrame:
    """Number on-time rows, route late rows to a separate table, and return the union of both."""
    folder = resolve_job_folder(spark, out_dir, "reorder_late_stream")
    payload_columns = ["value", "event_timestamp", END_MARKER]
    journal = _stream_with_watermark_log(
        NumberRows(MESSAGE_ORDER), data_dir, folder, payload_columns, feed
    )
    rows = journal.table(ROWS_TABLE).withColumn(WATERMARK, lit(None).cast("bigint"))
    if journal.has_table(LATE_TABLE):
        rows = rows.unionByName(journal.table(LATE_TABLE), allowMissingColumns=True)
    return rows.select(
        "msg_key",
        "delivery_id",
        TIME,
        col("seq").isNull().alias("is_late"),
        "seq",
        (col(WATERMARK) - col(TIME)).alias("late_by_ms"),
    )


ON_TIME_AND_LATE_ROWS_SQL = f"""
    SELECT msg_key, delivery_id, t_ms, is_late,
           if(is_late, NULL, row_number() OVER along - 1) AS seq,
           if(is_late, watermark_ms - t_ms, NULL) AS late_by_ms
    FROM {_WATERMARKED_MESSAGES}
    WINDOW along AS (PARTITION BY msg_key, is_late ORDER BY t_ms, delivery_id)
"""


def _stream_with_watermark_log(
    consumer: Consumer,
    data_dir: str,
    folder: Folder,
    payload_columns: Sequence[str],
    feed: dict,
) -> Journal:
    source = create_message_source(folder, data_dir, feed, announced=True)
    columns = ["msg_key", *MESSAGE_ORDER.sort_columns, *payload_columns]
    return source.through(consumer, with_message_time, columns)
