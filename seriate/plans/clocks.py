"""Measure clock skew between payload and element timestamps, and estimate missing event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from seriate.functions.times import HOUR_MS
from seriate.operators.clocks import fit_clock_drift
from seriate.operators.timeline import BEFORE, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import MESSAGE_ORDER, read_timed_messages
from seriate.sources.tables import read_table


def clock_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each key's payload clock offsets from element time and count its backward jumps."""
    messages = read_timed_messages(spark, data_dir).select(
        "msg_key",
        *MESSAGE_ORDER.sort_columns,
        when(col("event_timestamp") > 0, col("event_timestamp")).alias("clock"),
    )
    timeline = Timeline.balanced(
        messages, MESSAGE_ORDER.keys, MESSAGE_ORDER.sort_columns
    )
    offset_ms = col("clock") - col(TIME)
    return (
        timeline.running(previous_clock=BEFORE.nearest("clock"))
        .rows()
        .groupBy("msg_key")
        .agg(
            count("*").alias("n_events"),
            count_if(col("clock").isNull()).alias("n_unset"),
            count_if(offset_ms != 0).alias("n_differ"),
            F.min(offset_ms).alias("min_offset_ms"),
            F.max(offset_ms).alias("max_offset_ms"),
            count_if(col("clock") < col("previous_clock")).alias("n_backward"),
        )
    )


CLOCK_DISAGREEMENT_SQL = f"""
    SELECT msg_key, count(*) AS n_events, count(*) FILTER (offset_ms IS NULL) AS n_unset,
           count(*) FILTER (offset_ms <> 0) AS n_differ,
           min(offset_ms) AS min_offset_ms, max(offset_ms) AS max_offset_ms,
           count(offset_ms) FILTER (event_timestamp < previous) AS n_backward
    FROM (
        SELECT *, if(event_timestamp > 0, event_timestamp - t_ms, NULL) AS offset_ms,
               lag(event_timestamp) OVER along AS previous
        FROM {sql.MESSAGES}
        WINDOW along AS (PARTITION BY msg_key, event_timestamp > 0 ORDER BY t_ms, delivery_id)
    )
    GROUP BY msg_key
"""


def clock_drift_fit(
    spark: SparkSession, data_dir: str, max_offset_ms: int = HOUR_MS
) -> DataFrame:
    """Fit each sender's clock offset and drift by least squares, excluding outlier offsets."""
    fits = _fit_payload_clocks(spark, data_dir, max_offset_ms)
    return fits.select("msg_key", "n_events", "offset_ms", "drift_ms_per_hour")


_CLOCK_FITS = f"""(
    SELECT msg_key, count(*) AS n_events, regr_intercept(y, x) AS offset_ms,
           regr_slope(y, x) AS drift_ms_per_hour, min(t_ms) AS first_ms, max(t_ms) AS last_ms
    FROM (
        SELECT msg_key, t_ms, event_timestamp::HUGEINT - t_ms AS y,
               (t_ms - min(t_ms) OVER (PARTITION BY msg_key)) / 3600000 AS x
        FROM {sql.MESSAGES} WHERE abs(y) <= 3600000
    )
    GROUP BY msg_key HAVING max(x) > 0
)"""
CLOCK_DRIFT_FIT_SQL = f"SELECT * EXCLUDE (first_ms, last_ms) FROM {_CLOCK_FITS}"


def recover_event_times(
    spark: SparkSession, data_dir: str, max_offset_ms: int = HOUR_MS
) -> DataFrame:
    """Estimate missing event times for messages that every strategy would otherwise drop.

    `estimated_ms` is the payload time corrected for the sender's fitted offset and drift. It is
    null if the sender has no fit, or if it extrapolates by more than the fitted period's length.
    """
    fits = _fit_payload_clocks(spark, data_dir, max_offset_ms).withColumnRenamed(
        "msg_key", "fitted"
    )
    missing_time_df = read_table(spark, data_dir, "messages").where(
        col("element_ts").isNull()
    )
    sender_elapsed = (
        col("event_timestamp").cast("double") - col("first_ms") - col("offset_ms")
    )
    elapsed = F.round(
        try_divide(sender_elapsed, 1 + col("drift_ms_per_hour") / HOUR_MS)
    )
    fit_duration = col("last_ms") - col("first_ms")
    valid_elapsed = when(
        elapsed.between(-fit_duration, 2 * fit_duration), elapsed.cast("bigint")
    )
    estimated_ms = col("first_ms") + valid_elapsed
    return (
        missing_time_df.select("delivery_id", "msg_key", "event_timestamp")
        .distinct()
        .join(fits, col("msg_key").eqNullSafe(col("fitted")), "left")
        .select(
            "delivery_id",
            "msg_key",
            "event_timestamp",
            estimated_ms.alias("estimated_ms"),
        )
    )


RECOVERED_EVENT_TIMES_SQL = f"""
    SELECT DISTINCT delivery_id, msg_key, event_timestamp,
           first_ms + if(round(elapsed) BETWEEN -period AND 2 * period, round(elapsed), NULL)::INT8
               AS estimated_ms
    FROM (
        SELECT messages.*, first_ms, last_ms - first_ms AS period,
               (event_timestamp::DOUBLE - first_ms - offset_ms) / (1 + drift_ms_per_hour / 3600000)
                   AS elapsed
        FROM messages
        LEFT JOIN {_CLOCK_FITS} AS fits ON messages.msg_key IS NOT DISTINCT FROM fits.msg_key
        WHERE element_ts IS NULL
    )
"""


def _fit_payload_clocks(
    spark: SparkSession, data_dir: str, max_offset_ms: int
) -> DataFrame:
    messages = read_timed_messages(spark, data_dir)
    return fit_clock_drift(
        messages, MESSAGE_ORDER.keys, "event_timestamp", max_offset_ms
    )
