"""Incremental daily loads for archives and session tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_millis

from seriate.functions.times import DAY_MS, utc_date
from seriate.loads.archive import EVENT_DAY, OrderedArchive
from seriate.loads.daily_runs import DailyRuns
from seriate.loads.days import split_by_day
from seriate.loads.session_store import SessionStore
from seriate.operators.sessions import EXTENT_COLUMNS
from seriate.order import TIME, EventOrder
from seriate.plans import sql
from seriate.plans.inputs import (
    END_MARKER,
    MESSAGE_COLUMNS,
    MESSAGE_ORDER,
    read_timed_messages,
)
from seriate.rules import DEFAULT_GAP_MS, MarkerRule
from seriate.sources.folders import resolve_job_folder
from seriate.sources.tables import read_table
from seriate.streaming.sessions import CloseSessions

_ARRIVAL_DAY = sql.utc_date(sql.epoch_ms("arrival_ts"))


def ordered_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge daily arrivals into an archive partitioned by event day and summarize its contents."""
    messages = read_table(spark, data_dir, "messages")
    order = EventOrder(MESSAGE_ORDER.keys, "element_ts", MESSAGE_ORDER.ties)
    folder = resolve_job_folder(spark, out_dir, "ordered_archive_merge")
    archive = OrderedArchive(folder, order, row_id="delivery_id")
    for batch in _split_by_arrival_day(messages).values():
        archive.load(batch)

    sort_key = struct(TIME, "delivery_id")
    is_backfilled = utc_date(unix_millis("arrival_ts")) > col(EVENT_DAY)
    return (
        archive.rows(like=messages)
        .groupBy(EVENT_DAY, "msg_key")
        .agg(
            count("*").alias("n_events"),
            count_if(is_backfilled).alias("n_backfilled"),
            F.min(sort_key)["delivery_id"].alias("first_delivery_id"),
            F.max(sort_key)["delivery_id"].alias("last_delivery_id"),
        )
    )


ORDERED_ARCHIVE_SQL = f"""
    SELECT {sql.utc_date("t_ms")} AS event_day, msg_key, count(*) AS n_events,
           count(*) FILTER ({_ARRIVAL_DAY} > {sql.utc_date("t_ms")}) AS n_backfilled,
           first(delivery_id ORDER BY t_ms, delivery_id) AS first_delivery_id,
           last(delivery_id ORDER BY t_ms, delivery_id) AS last_delivery_id
    FROM {sql.DISTINCT_MESSAGES} GROUP BY event_day, msg_key
"""


def gap_sessions_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Upsert daily loads into a session table, handling late-arriving rows.

    Other jobs can read the table at `<out_dir>/sessions`.
    """
    store = SessionStore(
        resolve_job_folder(spark, out_dir, "gap_sessions_upsert"), MESSAGE_ORDER, gap_ms
    )
    messages = read_timed_messages(spark, data_dir).select(
        "msg_key", TIME, "delivery_id", "arrival_ts"
    )
    for day, batch in _split_by_arrival_day(messages).items():
        store.load(day, batch)
    sessions = store.sessions(like=messages)
    return sessions.select(
        "msg_key", *EXTENT_COLUMNS, "delivery_ids", "first_load", "last_load"
    )


SESSIONS_WITH_LOAD_DAYS_SQL = f"""
    SELECT msg_key, {sql.SESSION_STATS}, {sql.DELIVERY_IDS},
           min({_ARRIVAL_DAY}) AS first_load, max({_ARRIVAL_DAY}) AS last_load
    FROM {sql.MESSAGE_BURSTS} GROUP BY msg_key, burst_no
"""


def session_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Build a change data feed of the sessions added and retracted by each daily load."""
    folder = resolve_job_folder(spark, out_dir, "session_change_feed")
    store = SessionStore(
        folder, EventOrder("msg_key"), gap_ms, members=False, changes=True
    )
    messages = read_timed_messages(spark, data_dir).select(
        "msg_key", TIME, "arrival_ts"
    )
    for day, batch in _split_by_arrival_day(messages).items():
        store.load(day, batch)
    return store.changes(like=messages)


SESSION_CHANGE_FEED_SQL = f"""
    WITH arrivals AS (
        SELECT msg_key, t_ms, {_ARRIVAL_DAY} AS arrival_day FROM {sql.MESSAGES}
    ), loads AS (
        SELECT arrival_day AS load_day, lead(arrival_day) OVER (ORDER BY arrival_day) AS next_day
        FROM arrivals GROUP BY arrival_day
    ), known AS (
        SELECT * FROM loads JOIN arrivals ON arrival_day <= load_day
    ), sessions AS (
        SELECT load_day, next_day, msg_key, {sql.SESSION_STATS}
        FROM {sql.with_burst_no("known", "load_day, msg_key")}
        GROUP BY load_day, next_day, msg_key, burst_no
    ), sides AS (
        SELECT unnest([load_day, next_day]) AS load_day, unnest(['add', 'retract']) AS change_type,
               msg_key, first_ms, last_ms, n_events
        FROM sessions
    )
    SELECT load_day, min(change_type) AS change_type, msg_key, first_ms, last_ms, n_events
    FROM sides WHERE load_day IS NOT NULL GROUP BY ALL HAVING count(*) = 1
"""


def marker_sessions_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Write marker-closed sessions daily, carry open ones forward, and return per-run counts."""
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    consumer = CloseSessions(MESSAGE_ORDER, rule)
    runs = DailyRuns(
        resolve_job_folder(spark, out_dir, "marker_sessions_daily"), consumer
    )
    messages = read_timed_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    batches_by_day = split_by_day(messages, col(TIME))
    # A session closes `gap_ms` after its last row, which may fall on a day with no input.
    offsets = {0, gap_ms // DAY_MS, (gap_ms + DAY_MS - 1) // DAY_MS}
    for day in sorted(
        {day + timedelta(days=offset) for day in batches_by_day for offset in offsets}
    ):
        runs.run(
            day, batches_by_day[day] if day in batches_by_day else messages.limit(0)
        )
    return runs.runs().where((col("n_new") > 0) | (col("n_sessions") > 0))


DAILY_RUN_ACCOUNTS_SQL = f"""
    WITH movements AS (
        SELECT {sql.utc_date("t_ms")} AS run_day, count(*) AS arrived, 0 AS closed, 0 AS emitted
        FROM {sql.MESSAGES} GROUP BY run_day
        UNION ALL
        SELECT {sql.utc_date("max(t_ms) + 30000")}, 0, 1, count(*)
        FROM {sql.CLOSED_MESSAGES} GROUP BY msg_key, closed_by
    )
    SELECT run_day, sum(arrived)::BIGINT AS n_new, sum(closed)::BIGINT AS n_sessions,
           sum(emitted)::BIGINT AS n_emitted,
           (sum(sum(arrived - emitted)) OVER (ORDER BY run_day))::BIGINT AS n_carried
    FROM movements GROUP BY run_day
"""


def _split_by_arrival_day(df: DataFrame) -> dict[date, DataFrame]:
    return split_by_day(df, unix_millis("arrival_ts"))
