"""Message fields and decode statuses shared by the text and binary feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

# Message fields and their default values when missing.
MESSAGE_DEFAULTS = {
    "msg_key": "",
    "value": 0,
    "event_timestamp": 0,
    "is_last_msg": None,
}

OK = "ok"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"
NO_TIME = "no_time"


def with_message_fields(
    df: DataFrame, error_status: Column, fields: Mapping[str, Column]
) -> DataFrame:
    """Add `status` and the message fields from a decoder's output.

    `error_status` is the status of a row that failed to decode. Its message fields are all null.
    """
    is_decoded = col("status").isNull()
    values = {
        name: when(is_decoded, coalesce(fields[name], lit(default)))
        for name, default in MESSAGE_DEFAULTS.items()
    }
    timestamp_status = when(col("event_timestamp") > 0, OK).otherwise(NO_TIME)
    return (
        df.withColumn("status", error_status)
        .withColumns(values)
        .withColumn("status", coalesce("status", timestamp_status))
    )
