"""Decode raw text and binary feeds into messages, quarantining invalid records for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from seriate.forms import Lists
from seriate.operators.sessions import EXTENT_COLUMNS
from seriate.order import TIME, EventOrder
from seriate.plans.inflow import StreamOptions, StreamSource
from seriate.plans.inputs import END_MARKER
from seriate.rules import DEFAULT_GAP_MS, MarkerRule
from seriate.sources.feeds import MESSAGE_DEFAULTS, OK
from seriate.sources.folders import Folder, resolve_job_folder
from seriate.sources.json_feed import decode_json
from seriate.sources.tables import read_table
from seriate.sources.wire_feed import decode_wire
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions

LAST_MS_OF_YEAR_9999 = 253_402_300_799_999
TOO_FAR_AHEAD = "too_far_ahead"

_FRAME_ORDER = EventOrder(keys=["msg_key"], ties=["frame_id"])


def ingest_json_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a JSON Lines feed, write its messages and quarantine invalid lines."""
    decoded_df = decode_json(read_table(spark, data_dir, "json_lines"))
    stored_df = _write_decoded_feed(
        decoded_df, "line", resolve_job_folder(spark, out_dir, "ingest_json_lines")
    )
    return stored_df.select("line_id", "status", *MESSAGE_DEFAULTS)


def decode_wire_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a binary feed, write its messages and quarantine invalid frames."""
    decoded_df = decode_wire(read_table(spark, data_dir, "wire_frames"))
    stored_df = _write_decoded_feed(
        decoded_df, "body", resolve_job_folder(spark, out_dir, "decode_wire_frames")
    )
    return stored_df.select("frame_id", "status", *MESSAGE_DEFAULTS)


def wire_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    **feed,
) -> DataFrame:
    """Decode a stream of frames, quarantine invalid ones and write marker-closed sessions.

    Accepts `StreamOptions` fields as keyword arguments and decodes each frame once. Event times
    come from the senders' clocks, so one clock running years ahead would make all other frames
    late. The watermark therefore waits for end of input unless `delay_ms` or `log_dir` is set.
    """
    rule = MarkerRule(END_MARKER, gap_ms=gap_ms)
    payload_columns = ("frame_id", "value", "event_timestamp")
    consumer = CloseSessions(
        _FRAME_ORDER,
        rule,
        Lists(payload_columns),
        ("msg_key", *EXTENT_COLUMNS, "events"),
    )
    folder = resolve_job_folder(spark, out_dir, "wire_sessions_stream")
    source = StreamSource(folder, data_dir, "wire_frames", StreamOptions(**feed))
    columns = ("msg_key", TIME, END_MARKER, *payload_columns)
    return source.through(consumer, _with_frame_time, columns).table(SESSIONS_TABLE)


def _with_frame_time(frames: DataFrame) -> DataFrame:
    """Decode frames and set `t_ms` on valid ones. Invalid ones keep their bytes for quarantine."""
    exceeds_max_timestamp = col("event_timestamp") > LAST_MS_OF_YEAR_9999
    is_valid = col("status") == OK
    return (
        decode_wire(frames)
        .withColumn(
            "status",
            when(exceeds_max_timestamp, TOO_FAR_AHEAD).otherwise(col("status")),
        )
        .withColumn(TIME, when(is_valid, col("event_timestamp")))
        .withColumn("body", when(~is_valid, col("body")))
    )


def _write_decoded_feed(
    decoded_df: DataFrame, raw_column: str, folder: Folder
) -> DataFrame:
    """Write `feed/table=messages` and `feed/table=quarantine` in one pass, decoding once.

    Only quarantined rows keep their `raw` form.
    """
    is_valid = col("status") == OK
    routed_df = decoded_df.withColumns(
        {
            raw_column: when(~is_valid, col(raw_column)),
            "table": when(is_valid, "messages").otherwise("quarantine"),
        }
    )
    (folder / "feed").write(routed_df, partition_by=["table"])
    return (folder / "feed").read(routed_df.schema)
