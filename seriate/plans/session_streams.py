"""Sessionize the out-of-order message stream into tables of sorted sessions.

Each job accepts `StreamOptions` fields as keyword arguments, and either streams from a user-supplied
folder or replays the stored messages. Full-table validation against the input runs after it ends.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
)

from seriate.forms import Extents, Lists, Pages, Rows
from seriate.functions.times import HOUR_MS, MINUTE_MS, day_start_ms
from seriate.journal import Journal
from seriate.operators import audit
from seriate.operators.sessions import EXTENT_COLUMNS
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.backfills import PAYLOAD_TIME_ORDER, HISTORY_COLUMNS, PAGE_COLUMNS
from seriate.plans.inflow import StreamOptions, StreamSource
from seriate.plans.inputs import (
    END_MARKER,
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    read_timed_messages,
    with_message_time,
)
from seriate.rules import (
    BY_GAP,
    DEFAULT_GAP_MS,
    INDEXED,
    FlushRule,
    GapRule,
    MarkerRule,
    get_session_rule,
)
from seriate.sources.folders import Folder, resolve_job_folder
from seriate.streaming.live import LiveSessions
from seriate.streaming.rows import ROWS_TABLE, AggregatePeriods
from seriate.streaming.runner import LATE_TABLE, OrderedStream
from seriate.streaming.sessions import DISCARDED_TABLE, SESSIONS_TABLE, CloseSessions
from seriate.streaming.watermarks import END_OF_INPUT_WATERMARK, Trailing

HANDOVER_MS = day_start_ms(date(2025, 3, 7))

DELIVERY_ID_LISTS = Lists(["delivery_id"])
ID_LIST_COLUMNS = ("msg_key", *EXTENT_COLUMNS, "events.delivery_id AS delivery_ids")
MARKER_INPUT_COLUMNS = ("msg_key", TIME, "delivery_id", END_MARKER)


def gap_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write each session once an inactivity gap closes it, and validate the output."""
    rule = GapRule(gap_ms=gap_ms)
    consumer = CloseSessions(
        MESSAGE_ORDER, rule, Lists(MESSAGE_FIELDS, PAYLOAD_TIME_ORDER)
    )
    source = create_message_source(
        resolve_job_folder(spark, out_dir, "gap_sessions_stream"), data_dir, feed
    )
    journal = source.through(consumer, with_message_time, MESSAGE_COLUMNS)
    sessions = journal.table(SESSIONS_TABLE)
    if source.ends:
        session_events = audit.explode_members(sessions, MESSAGE_ORDER.keys)
        audit.require_no_violations(
            unsorted_lists=audit.unsorted_lists(sessions, "event_timestamp"),
            lost_or_extra_rows=_find_lost_or_extra_messages(
                source, journal, session_events
            ),
        )
    return sessions


def flush_on_marker_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Buffer each key until end of input, flush those with an end marker in order, and validate."""
    rule = FlushRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule, Rows(), HISTORY_COLUMNS)
    folder = resolve_job_folder(spark, out_dir, "flush_on_marker_stream")
    source = StreamSource(folder, data_dir, "messages", StreamOptions(**feed))
    journal = source.through(consumer, with_message_time, MESSAGE_COLUMNS)
    flushed = journal.table(SESSIONS_TABLE)
    buffered = consumer.open_rows(journal)
    if source.ends:
        flush_at_end = source.watermark == END_OF_INPUT_WATERMARK
        # A key is flushed at most once per micro-batch, and each batch writes to its own folder.
        flushed_with_batch = flushed.withColumn(
            "batch", regexp_extract("_metadata.file_path", "^.*/", 0)
        )
        audit.require_no_violations(
            misnumbered_rows=audit.find_misnumbered_rows(
                flushed_with_batch, ["msg_key", "batch"], TIME
            ),
            lost_or_extra_rows=_find_lost_or_extra_messages(
                source, journal, flushed, buffered
            ),
            wrongly_flushed_keys=(
                _find_invalid_flushes(flushed, buffered)
                if flush_at_end
                else buffered.where(END_MARKER)
            ),
        )
    return flushed


def marker_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write a sorted session at the first inactivity gap after each end marker, and validate."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule, Lists(MESSAGE_FIELDS))
    folder = resolve_job_folder(spark, out_dir, "marker_sessions_stream")
    return _run_and_validate_sessions(
        consumer, create_message_source(folder, data_dir, feed)
    )


def marker_sessions_indexed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Write marker-closed sessions with an index on each message, and validate the output."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(
        MESSAGE_ORDER, rule, Lists(MESSAGE_FIELDS, with_index=True)
    )
    folder = resolve_job_folder(spark, out_dir, "marker_sessions_indexed_stream")
    return _run_and_validate_sessions(
        consumer, create_message_source(folder, data_dir, feed)
    )


INDEXED_SESSION_LISTS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, max(t_ms) + 30000 AS end_ms,
           list(struct_pack(seq, {sql.MESSAGE_FIELDS}) ORDER BY seq) AS events
    FROM (
        SELECT *, (row_number() OVER along - 1)::INT AS seq FROM {sql.CLOSED_MESSAGES}
        WINDOW along AS (PARTITION BY msg_key, closed_by ORDER BY t_ms, delivery_id)
    )
    GROUP BY msg_key, closed_by
"""


def marker_sessions_idle_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    idle_ms: int = 10 * MINUTE_MS,
    **feed,
) -> DataFrame:
    """Write marker-closed sessions, and discard and log buffers that time out without a marker."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms, idle_ms=idle_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule, DELIVERY_ID_LISTS, ID_LIST_COLUMNS)
    folder = resolve_job_folder(spark, out_dir, "marker_sessions_idle_stream")
    source = create_message_source(folder, data_dir, feed)
    journal = source.through(consumer, with_message_time, MARKER_INPUT_COLUMNS)
    emitted = journal.table(SESSIONS_TABLE).withColumn("outcome", lit("emitted"))
    discarded = journal.table(DISCARDED_TABLE).withColumn("outcome", lit("discarded"))
    combined = emitted.unionByName(discarded, allowMissingColumns=True)
    return combined.select("msg_key", "outcome", *EXTENT_COLUMNS, "delivery_ids")


IDLE_MARKER_SESSIONS_SQL = f"""
    WITH spells AS (
        SELECT * RENAME (burst_no AS spell_no)
        FROM {sql.with_burst_no(sql.MESSAGES, "msg_key", 10 * MINUTE_MS)}
    ), bursts AS {sql.with_burst_no("spells", "msg_key")}
    SELECT msg_key, if(closed_by IS NULL, 'discarded', 'emitted') AS outcome, {sql.SESSION_STATS},
           list(delivery_id ORDER BY t_ms, delivery_id) FILTER (closed_by IS NOT NULL)
               AS delivery_ids
    FROM {sql.with_closed_by("bursts", "msg_key, spell_no", "is_last_msg")}
    GROUP BY msg_key, spell_no, closed_by
"""


def session_pages_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = 6 * HOUR_MS,
    page_rows: int = 100,
    **feed,
) -> DataFrame:
    """Write each closed gap session as pages of bounded size to avoid oversized rows."""
    consumer = CloseSessions(
        MESSAGE_ORDER, GapRule(gap_ms=gap_ms), Pages(page_rows), PAGE_COLUMNS
    )
    source = create_message_source(
        resolve_job_folder(spark, out_dir, "session_pages_stream"), data_dir, feed
    )
    return source.through(consumer, with_message_time, MESSAGE_COLUMNS).table(
        SESSIONS_TABLE
    )


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    cut_ms: int = HANDOVER_MS,
    **feed,
) -> DataFrame:
    """Backfill events before `cut_ms`, then stream the rest into the same session table."""
    columns = (
        *ID_LIST_COLUMNS,
        f"bigint(size(filter(events, event -> event.t_ms < {cut_ms}))) AS n_history",
        f"if(end_ms <= {cut_ms}, 'batch', 'stream') AS closed_by",
    )
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(
        MESSAGE_ORDER, rule, Lists(MESSAGE_ORDER.sort_columns), columns
    )
    folder = resolve_job_folder(spark, out_dir, "backfill_then_stream")
    is_history = col("element_ts") < timestamp_millis(lit(cut_ms))
    source = create_message_source(
        folder, data_dir, feed, narrow=lambda df: df.where(~is_history)
    )

    job = OrderedStream(folder, consumer, source.watermark, MARKER_INPUT_COLUMNS)
    job.backfill(read_timed_messages(spark, data_dir).where(is_history), cut_ms)
    for is_last in source.deliver():
        job.catch_up(with_message_time(source.stream), input_ended=is_last)
    return job.journal.table(SESSIONS_TABLE)


HANDED_OVER_SESSIONS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, {sql.DELIVERY_IDS},
           count(*) FILTER (t_ms < {HANDOVER_MS}) AS n_history,
           if(max(t_ms) + 30000 <= {HANDOVER_MS}, 'batch', 'stream') AS closed_by
    FROM {sql.CLOSED_MESSAGES} AS closed GROUP BY msg_key, closed.closed_by
"""


def session_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Stream closed sessions into a downstream query that writes final hourly totals.

    A session's timestamp is its maximum event time. Sessions close in timestamp order, so the
    downstream query can use a zero-delay watermark without treating any session as late.
    """
    sessionizer = CloseSessions(
        MESSAGE_ORDER, MarkerRule(END_MARKER, gap_ms=gap_ms), Extents()
    )
    aggregator = AggregatePeriods(
        HOUR_MS, ["n_sessions", "n_events", "duration_ms"], ["max_events"]
    )
    folder = resolve_job_folder(spark, out_dir, "session_rollup_stream")
    source = create_message_source(folder, data_dir, feed)
    session_job = OrderedStream(
        folder / "closing", sessionizer, source.watermark, MARKER_INPUT_COLUMNS
    )
    rollup_job = OrderedStream(folder / "totalling", aggregator, Trailing(0))

    closed_sessions = (folder / "closing" / SESSIONS_TABLE).follow(
        "first_ms long, last_ms long, n_events long"
    )
    sessions = closed_sessions.select(
        col("last_ms").alias(TIME),
        lit(1).cast("bigint").alias("n_sessions"),
        "n_events",
        (col("last_ms") - col("first_ms")).alias("duration_ms"),
        col("n_events").alias("max_events"),
    )
    for is_last in source.deliver():
        session_job.catch_up(with_message_time(source.stream), input_ended=is_last)
        rollup_job.catch_up(sessions, input_ended=is_last)
    rollup_job.create_tables(sessions)
    hourly_totals = rollup_job.journal.table(ROWS_TABLE).withColumnRenamed(
        "period_ms", "hour_ms"
    )
    return hourly_totals.select(
        "hour_ms", "n_sessions", "n_events", "max_events", "duration_ms"
    )


HOURLY_SESSION_TOTALS_SQL = f"""
    SELECT {sql.hour_ms("last_ms")} AS hour_ms, count(*) AS n_sessions,
           sum(n_events)::BIGINT AS n_events, max(n_events) AS max_events,
           sum(last_ms - first_ms)::BIGINT AS duration_ms
    FROM (SELECT {sql.SESSION_STATS} FROM {sql.CLOSED_MESSAGES} GROUP BY msg_key, closed_by)
    GROUP BY hour_ms
"""


def sessions_trailing_watermark_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: str = BY_GAP,
    gap_ms: int = DEFAULT_GAP_MS,
    delay_ms: int = MINUTE_MS,
    **feed,
) -> DataFrame:
    """Sessionize with any strategy and a watermark delay of `delay_ms`, dropping late events.

    Returns the sessions closed so far. Those that the watermark hasn't passed stay in the state
    store, and a later run with the same `out_dir` resumes them.
    """
    rule = get_session_rule(strategy, END_MARKER, gap_ms)
    folder = resolve_job_folder(spark, out_dir, "sessions_trailing_watermark_stream")
    source = create_message_source(folder, data_dir, feed | {"delay_ms": delay_ms})
    output_format = Lists(MESSAGE_FIELDS, with_index=strategy == INDEXED)
    messages = with_message_time(source.stream)
    job = LiveSessions(messages, folder, MESSAGE_ORDER, rule, delay_ms, output_format)
    for _ in source.deliver():
        job.catch_up()
    return job.sessions()


def create_message_source(
    folder: Folder, data_dir: str, feed: dict, **options
) -> StreamSource:
    """Create a streaming source of messages, watermarked on `element_ts`."""
    return StreamSource(
        folder, data_dir, "messages", StreamOptions(**feed), "element_ts", **options
    )


def _run_and_validate_sessions(
    consumer: CloseSessions, source: StreamSource
) -> DataFrame:
    journal = source.through(consumer, with_message_time, MESSAGE_COLUMNS)
    sessions = journal.table(SESSIONS_TABLE)
    if source.ends:
        session_events = audit.explode_members(sessions, MESSAGE_ORDER.keys)
        buffered = consumer.open_rows(journal)
        audit.require_no_violations(
            unsorted_lists=audit.unsorted_lists(sessions, TIME),
            lost_or_extra_rows=_find_lost_or_extra_messages(
                source, journal, session_events, buffered
            ),
            wrongly_held_keys=_find_invalid_buffers(
                buffered, sessions, consumer.rule.gap_ms
            ),
        )
    return sessions


def _find_lost_or_extra_messages(
    source: StreamSource, journal: Journal, *outputs: DataFrame
) -> DataFrame:
    """Return messages that don't appear exactly once across the outputs and the late table."""
    input_messages = with_message_time(source.arrived()).select(*MESSAGE_COLUMNS)
    return audit.find_mismatched_records(
        input_messages, *outputs, journal.table(LATE_TABLE, like=input_messages)
    )


def _find_invalid_buffers(
    buffered: DataFrame, sessions: DataFrame, gap_ms: int
) -> DataFrame:
    """Return keys that still buffer an end marker or rows that belong to their last session."""
    combined = buffered.select("msg_key", TIME, END_MARKER).unionByName(
        sessions.select("msg_key", "last_ms"), allowMissingColumns=True
    )
    key_stats = combined.groupBy("msg_key").agg(
        bool_or(END_MARKER).alias("holds_marker"),
        (F.min(TIME) - F.max("last_ms")).alias("pause_ms"),
    )
    return key_stats.where(col("holds_marker") | (col("pause_ms") < gap_ms))


def _find_invalid_flushes(flushed: DataFrame, buffered: DataFrame) -> DataFrame:
    """Return keys that have an end marker but weren't fully flushed, or were flushed without one."""
    combined = flushed.select("msg_key", END_MARKER, "seq").unionByName(
        buffered.select("msg_key", END_MARKER), allowMissingColumns=True
    )
    n_expected = when(bool_or(END_MARKER), count("*")).otherwise(0)
    key_stats = combined.groupBy("msg_key").agg(
        n_expected.alias("n_due"), count("seq").alias("n_flushed")
    )
    return key_stats.where(col("n_flushed") != col("n_due"))
