"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "messages": """
        delivery_id bigint, msg_key string, value int, event_timestamp bigint,
        is_last_msg boolean, element_ts timestamp, arrival_ts timestamp, channel string
    """,
    "watermarks": "announced_ts timestamp, watermark_ms bigint",
    "senders": "msg_key string, firmware string, gap_seconds int, previous_key string",
    "message_lists": """
        list_id bigint, msg_key string, arrival_ts timestamp,
        entries array<struct<value: int, event_timestamp: bigint, is_last_msg: boolean>>
    """,
    "json_lines": "line_id bigint, arrival_ts timestamp, line string",
    "wire_frames": "frame_id bigint, arrival_ts timestamp, body binary",
    "series_requests": "request_id bigint, msg_key string, num_events int, epoch_text string",
    "device_events": """
        event_id bigint, site string, device_id bigint, event_ts timestamp, arrival_ts timestamp,
        kind string, reading double, level_change int, uptime_ns bigint,
        geo struct<x: double, y: double>, tags map<string, string>, note string
    """,
    # Declaring `ts` as `timestamp` makes Spark read a timezone-naive Parquet timestamp as UTC.
    "events": """
        event_id bigint, ts timestamp, user_id bigint, event_type string, value double,
        props string
    """,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
