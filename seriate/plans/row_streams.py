"""Streaming jobs that emit individual messages or maintain per-key state, without sessionizing.

Each job accepts `StreamOptions` fields as keyword arguments.
"""

from __future__ import annotations

from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession

from seriate.journal import Journal
from seriate.plans import sql
from seriate.plans.inflow import StreamOptions, StreamSource
from seriate.plans.inputs import (
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    with_message_time,
)
from seriate.plans.session_streams import create_message_source
from seriate.sources.folders import resolve_job_folder
from seriate.streaming.rows import ROWS_TABLE, DeduplicateAndNumber, NumberRows
from seriate.streaming.runner import start_journaled_query
from seriate.streaming.summaries import HeavyHitters, UpsertLatestRows


def reorder_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **feed,
) -> DataFrame:
    """Append each message, numbered within its key, once the watermark reaches its event time."""
    source = create_message_source(
        resolve_job_folder(spark, out_dir, "reorder_stream"), data_dir, feed
    )
    return source.through(
        NumberRows(MESSAGE_ORDER), with_message_time, MESSAGE_COLUMNS
    ).table(ROWS_TABLE)


def dedup_reorder_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **feed,
) -> DataFrame:
    """Deduplicate retried and redelivered messages and write each once, in event-time order."""
    consumer = DeduplicateAndNumber(
        MESSAGE_ORDER,
        identity=["value", "event_timestamp"],
        first_by=["arrival_ts", "delivery_id"],
    )
    source = create_message_source(
        resolve_job_folder(spark, out_dir, "dedup_reorder_stream"), data_dir, feed
    )
    journal = source.through(
        consumer, with_message_time, [*MESSAGE_COLUMNS, "arrival_ts"]
    )
    return journal.table(ROWS_TABLE).select(
        "msg_key", "seq", *MESSAGE_FIELDS, "n_copies"
    )


DEDUP_REORDER_SQL = f"""
    SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY t_ms, delivery_id) - 1 AS seq,
           {sql.MESSAGE_FIELDS}, n_copies
    FROM (
        SELECT *, count(*) OVER copies AS n_copies FROM {sql.MESSAGES}
        WINDOW copies AS (PARTITION BY msg_key, t_ms, value, event_timestamp)
        QUALIFY row_number() OVER (copies ORDER BY arrival_ts, delivery_id) = 1
    )
"""


def latest_message_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = 16,
    **feed,
) -> DataFrame:
    """Upsert the latest message per key; a late-arriving older message never overwrites it.

    Other jobs can read the table at `<out_dir>/latest`.
    """
    upsert = UpsertLatestRows(MESSAGE_ORDER, buckets)
    journal = Journal(
        resolve_job_folder(spark, out_dir, "latest_message_upsert_stream"), repr(upsert)
    )
    source = StreamSource(journal.folder, data_dir, "messages", StreamOptions(**feed))
    stream = with_message_time(source.stream).select(*MESSAGE_COLUMNS)
    for _ in source.deliver():
        start_journaled_query(
            stream, journal, upsert.apply, availableNow=True
        ).awaitTermination()
    return upsert.table(
        journal, like=with_message_time(source.arrived()).select(*MESSAGE_COLUMNS)
    )


LATEST_MESSAGES_SQL = f"""
    SELECT msg_key, {sql.MESSAGE_FIELDS}, count(*) OVER whole AS n_events FROM {sql.MESSAGES}
    WINDOW whole AS (PARTITION BY msg_key)
    QUALIFY row_number() OVER (whole ORDER BY t_ms DESC, delivery_id DESC) = 1
"""


def hot_keys_approx_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.01,
    **feed,
) -> DataFrame:
    """Detect hot keys that account for at least `share` of all rows, using bounded state.

    Counts are underestimated by at most a tenth of that share, so no much rarer key is reported.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    sketch = HeavyHitters(["msg_key"], counters=round(10 / share))
    journal = Journal(
        resolve_job_folder(spark, out_dir, "hot_keys_approx_stream"), repr(sketch)
    )
    select_keys = methodcaller("select", "msg_key", "arrival_ts")
    source = StreamSource(
        journal.folder, data_dir, "messages", StreamOptions(**feed), narrow=select_keys
    )
    for _ in source.deliver():
        start_journaled_query(
            source.stream, journal, sketch.apply, availableNow=True
        ).awaitTermination()
    return sketch.report(journal, source.arrived(), share)
