"""Validate, repair, merge and reconcile the message lists uploaded by senders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
)

from seriate.functions import lists
from seriate.operators import audit
from seriate.operators.sessions import label_sessions
from seriate.order import EventOrder
from seriate.plans import sql
from seriate.plans.inflow import StreamOptions, StreamSource
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import resolve_job_folder
from seriate.sources.tables import read_table

_ENTRIES = """(
    SELECT list_id, msg_key, entry.*
    FROM (SELECT list_id, msg_key, unnest(entries) AS entry FROM message_lists)
    WHERE entry IS NOT NULL
)"""
_OCCURRENCE_COUNTS = f"""(
    SELECT msg_key, value, event_timestamp, coalesce(is_last_msg, false) AS is_last_msg,
           count(delivery_id) AS n_delivered, count(list_id) AS n_listed
    FROM (SELECT * FROM messages UNION ALL BY NAME SELECT * FROM {_ENTRIES})
    GROUP BY 1, 2, 3, 4
)"""


def is_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded list is sorted by event time, and where order first breaks."""
    timestamps = col("entries.event_timestamp")
    return read_table(spark, data_dir, "message_lists").select(
        "list_id",
        "msg_key",
        array_size(timestamps).alias("n_entries"),
        lists.is_sorted(timestamps).alias("is_sorted"),
        lists.first_break(timestamps).alias("first_break"),
    )


IS_SORTED_SQL = """
    SELECT list_id, msg_key, len(entries)::INT AS n_entries,
           CASE WHEN true IN falls THEN false WHEN list_count(falls) = len(falls) THEN true END
               AS is_sorted,
           list_position(falls, true)::INT AS first_break
    FROM (
        SELECT *, [entries[i + 1].event_timestamp < entries[i].event_timestamp
                   FOR i IN range(1, len(entries))] AS falls
        FROM message_lists
    )
"""


def sort_lists_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **feed,
) -> DataFrame:
    """Repair a stream of uploaded lists, so that only sorted lists are written to the sink."""
    folder = resolve_job_folder(spark, out_dir, "sort_lists_stream")
    source = StreamSource(folder, data_dir, "message_lists", StreamOptions(**feed))
    repaired = repair_lists(source.stream)
    writer = repaired.writeStream.format("parquet").trigger(availableNow=True)
    writer = writer.option("checkpointLocation", (folder / "checkpoint").path)
    for _ in source.deliver():
        writer.start((folder / "lists").path).awaitTermination()
    return (folder / "lists").read(repaired.schema)


def repair_lists(uploads: DataFrame) -> DataFrame:
    """Drop entries with a null timestamp and sort the rest; ties keep their stored order."""
    valid_entries = F.filter(
        "entries", lambda entry: entry["event_timestamp"].isNotNull()
    )
    return uploads.withColumn("timed", valid_entries).select(
        "list_id",
        "msg_key",
        (array_size("entries") - array_size("timed")).alias("n_removed"),
        lists.is_sorted("timed.event_timestamp").alias("was_sorted"),
        lists.sort_by_field("timed", "event_timestamp").alias("entries"),
    )


REPAIRED_LISTS_SQL = """
    SELECT list_id, msg_key, (len(entries) - len(timed))::INT AS n_removed,
           times = list_sort(times) AS was_sorted,
           list_select(timed, list_grade_up([(t, i) FOR t, i IN times])) AS entries
    FROM (
        SELECT *, [e FOR e IN entries IF e.event_timestamp IS NOT NULL] AS timed,
               [e.event_timestamp FOR e IN timed] AS times
        FROM message_lists
    )
"""


def merge_lists(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Merge each sender's overlapping uploads into sorted, deduplicated sessions."""
    uploads = read_table(spark, data_dir, "message_lists")
    entries = audit.explode_members(uploads, ["msg_key", "list_id"], "entries")
    labelled = label_sessions(
        entries.where(col("event_timestamp") > 0),
        EventOrder("msg_key", "event_timestamp"),
        GapRule(gap_ms=gap_ms),
    )
    session_keys = ["msg_key", "first_ms", "last_ms"]
    # A single pass yields one row per distinct message and one per distinct list in each session.
    messages_and_lists = labelled.groupingSets(
        [[*session_keys, "event_timestamp", "value"], [*session_keys, "list_id"]],
        *session_keys,
        "event_timestamp",
        "value",
        "list_id",
    ).agg(bool_or(_is_marker(col("is_last_msg"))).alias("is_last_msg"))
    is_message = col("list_id").isNull()
    message = when(is_message, struct("value", "event_timestamp", "is_last_msg"))
    events = array_compact(lists.collect_sorted(message, ["event_timestamp", "value"]))
    return messages_and_lists.groupBy(*session_keys).agg(
        count_if(is_message).alias("n_events"),
        count("list_id").alias("n_lists"),
        events.alias("events"),
    )


MERGE_LISTS_SQL = f"""
    WITH merged AS (
        SELECT msg_key, value, event_timestamp, event_timestamp AS t_ms, list(list_id) AS list_ids,
               coalesce(bool_or(is_last_msg), false) AS is_last_msg
        FROM {_ENTRIES} WHERE event_timestamp > 0 GROUP BY msg_key, value, event_timestamp
    )
    SELECT msg_key, {sql.SESSION_STATS}, list_unique(flatten(list(list_ids)))::BIGINT AS n_lists,
           list(struct_pack(value, event_timestamp, is_last_msg) ORDER BY t_ms, value NULLS FIRST)
               AS events
    FROM {sql.with_burst_no("merged", "msg_key")} GROUP BY msg_key, burst_no
"""


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per key whether the uploaded lists contain exactly the delivered messages."""
    messages, uploads = _read_reconciliation_inputs(spark, data_dir)
    return audit.reconcile(messages, uploads, ["msg_key"], "entries")


RECONCILE_SQL = f"""
    SELECT msg_key, sum(n_delivered)::BIGINT AS n_input, sum(n_listed)::BIGINT AS n_output,
           sum(n_lists)::BIGINT AS n_sessions,
           sum(greatest(n_delivered - n_listed, 0))::BIGINT AS n_missing,
           sum(greatest(n_listed - n_delivered, 0))::BIGINT AS n_extra
    FROM (
        SELECT msg_key, n_delivered, n_listed, 0 AS n_lists FROM {_OCCURRENCE_COUNTS}
        UNION ALL SELECT msg_key, 0, 0, 1 FROM message_lists
    )
    GROUP BY msg_key
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose delivered and uploaded counts differ, for keys that have uploads."""
    messages, uploads = _read_reconciliation_inputs(spark, data_dir)
    uploaders = uploads.select(col("msg_key").alias("uploader")).distinct()
    audited = messages.join(
        uploaders, col("msg_key").eqNullSafe(col("uploader")), "left_semi"
    )
    counts = audit.count_copies(
        audited, audit.explode_members(uploads, ["msg_key"], "entries")
    )
    mismatches = counts.where(col("n_input") != col("n_output"))
    return mismatches.withColumnsRenamed(
        {"n_input": "n_delivered", "n_output": "n_listed"}
    )


RECONCILE_ROWS_SQL = f"""
    SELECT copies.* FROM {_OCCURRENCE_COUNTS} AS copies
    SEMI JOIN message_lists ON copies.msg_key IS NOT DISTINCT FROM message_lists.msg_key
    WHERE n_delivered <> n_listed
"""


def _read_reconciliation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read delivered messages and uploads, coalescing a null `is_last_msg` to false in both."""
    messages = read_table(spark, data_dir, "messages")
    uploads = read_table(spark, data_dir, "message_lists")
    entries = transform(
        "entries",
        lambda entry: entry.withField("is_last_msg", _is_marker(entry["is_last_msg"])),
    )
    return (
        messages.withColumn("is_last_msg", _is_marker(col("is_last_msg"))),
        uploads.withColumn("entries", entries),
    )


def _is_marker(flag: Column) -> Column:
    return coalesce(flag, lit(False))
