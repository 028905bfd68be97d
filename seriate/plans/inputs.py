"""Shared readers and event orderings for the declared input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriate.order import TIME, EventOrder
from seriate.sources.tables import read_table

MESSAGE_ORDER = EventOrder(keys=["msg_key"], ties=["delivery_id"])
MESSAGE_FIELDS = ("delivery_id", TIME, "value", "event_timestamp", "is_last_msg")
MESSAGE_COLUMNS = ("msg_key", *MESSAGE_FIELDS)
END_MARKER = "is_last_msg"

DEVICE_KEYS = ("site", "device_id")
DEVICE_ORDER = EventOrder(keys=DEVICE_KEYS, ties=["event_id"])
DEVICE_FIELDS = (
    "event_id",
    "event_ts",
    "kind",
    "reading",
    "level_change",
    "uptime_ns",
    "geo",
    "tags",
    "note",
)


def with_message_time(messages: DataFrame) -> DataFrame:
    """Add `t_ms` from `element_ts`, dropping messages with a null timestamp."""
    return EventOrder(MESSAGE_ORDER.keys, "element_ts").timed(messages)


def with_device_time(events: DataFrame) -> DataFrame:
    """Add `t_ms` from `event_ts`, dropping device events with a null timestamp."""
    return EventOrder(DEVICE_KEYS, "event_ts").timed(events)


def read_timed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_message_time(read_table(spark, data_dir, "messages"))


def read_timed_device_events(
    spark: SparkSession, data_dir: str, *payload: str
) -> DataFrame:
    """Read timestamped device events, pruning the wide table to key, sort and `payload` columns."""
    events = with_device_time(read_table(spark, data_dir, "device_events"))
    return events.select(
        *dict.fromkeys([*DEVICE_KEYS, *DEVICE_ORDER.sort_columns, *payload])
    )


def read_device_events_with_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read timestamped device events with a non-null `kind`."""
    return read_timed_device_events(spark, data_dir, "kind").where(
        col("kind").isNotNull()
    )


def with_sender_column(rows: DataFrame, data_dir: str, column: str) -> DataFrame:
    """Left join a column from the `senders` table, leaving it null for unregistered keys.

    Uses a plain join so that adaptive query execution can split skewed keys. Spark broadcasts
    `senders` instead only while its files are small.
    """
    senders = read_table(rows.sparkSession, data_dir, "senders").select(
        "msg_key", column
    )
    return rows.join(senders, "msg_key", "left")
