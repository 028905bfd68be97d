"""Generate jittered message series for load tests, in parallel, from a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from seriate.functions.times import DAY_MS, MINUTE_MS
from seriate.operators.timeline import get_shuffle_partitions

# The event time of message k is start + (k + 1) * STEP_MS + jitter. Jitter bounds are inclusive.
STEP_MS = 1000
MIN_JITTER_MS = 100
MAX_JITTER_MS = 2998

_MESSAGES_PER_CHUNK = 1000
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(\d{{4}}-\d\d-\d\dT{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:\.\d{{1,3}})?)(?:Z|([+-]{_HOURS_MINUTES_PATTERN}))\z"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add the series start time (`epoch_ms`) and a rejection `reason`, which is null if valid.

    `num_events` must be at least 1 and `epoch_text` a valid ISO 8601 timestamp with a time zone.
    """
    local, offset = (
        regexp_extract("epoch_text", _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    local_ms = unix_millis(concat(local, lit("Z")).try_cast("timestamp"))
    offset_minutes = offset.try_cast("interval hour to minute").cast("bigint")
    start_ms = local_ms - MINUTE_MS * coalesce(offset_minutes, lit(0))
    reason = when(
        coalesce("num_events", lit(0)) < 1, "num_events is not at least 1"
    ).when(col("epoch_ms").isNull(), "epoch_text is not an instant")
    return requests_df.withColumn("epoch_ms", start_ms).withColumn("reason", reason)


def generate_series(requests_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate one row per message for each valid request.

    `value` counts from 0 and the last message is the end marker. The jitter range is wider than
    the step, so timestamps can tie or be out of order relative to `value`. Jitter is a hash of the
    seed, request ID and position, so the output is deterministic across task retries and
    partitionings. Long series are split into chunks that are generated by different tasks.
    """
    last_value = col("num_events").cast("bigint") - 1
    value = col("value")
    chunks_df = (
        validate_requests(requests_df)
        .where(col("reason").isNull())
        .select("request_id", "msg_key", "num_events", "epoch_ms")
        .withColumn(
            "first", explode(sequence(lit(0), last_value, lit(_MESSAGES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(requests_df), "request_id", "first")
    )
    chunk_last = least(col("first") + _MESSAGES_PER_CHUNK - 1, last_value)
    row_hash = xxhash64(lit(seed), "request_id", value)
    jitter_ms = MIN_JITTER_MS + pmod(row_hash, MAX_JITTER_MS - MIN_JITTER_MS + 1)
    event_time_ms = col("epoch_ms") + STEP_MS * (value + 1) + jitter_ms
    return chunks_df.withColumn("value", explode(sequence("first", chunk_last))).select(
        "request_id",
        "msg_key",
        value.cast("int"),
        event_time_ms.alias("event_timestamp"),
        (value == last_value).alias("is_last_msg"),
        timestamp_millis(event_time_ms).alias("element_ts"),
    )


def shuffle_rows(df: DataFrame, seed: int = 0) -> DataFrame:
    """Shuffle rows into a deterministic pseudo-random order."""
    row_hash = xxhash64(lit(seed), *df.columns)
    return df.repartition(get_shuffle_partitions(df), row_hash).sortWithinPartitions(
        row_hash
    )


def with_random_arrival(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a pseudo-random `arrival_ts` within a single day, uncorrelated with event time."""
    row_hash = xxhash64(lit(seed), *df.columns)
    return df.withColumn("arrival_ts", timestamp_millis(pmod(row_hash, DAY_MS)))
