"""Metrics for out-of-order arrival and delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    try_divide,
    unix_micros,
    unix_millis,
)

from seriate.functions.times import MINUTE_MS
from seriate.operators.inversions import count_inversions
from seriate.operators.timeline import BEFORE, SLICE_US, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import MESSAGE_ORDER, read_timed_messages
from seriate.sources.folders import materialize

QUANTILES_PERMILLE = (500, 900, 990, 999)

_QUANTILE_ACCURACY = 20_000
_GRID_MS = 10 * MINUTE_MS


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per key how often and how far messages arrive out of event-time order."""
    keys = MESSAGE_ORDER.keys
    arrival_us = unix_micros("arrival_ts").alias("arrival_us")
    messages = read_timed_messages(spark, data_dir).select(
        *keys, TIME, "delivery_id", arrival_us
    )
    event_timeline = Timeline.balanced(
        messages, keys, MESSAGE_ORDER.sort_columns, distinct=True
    )
    ranked_by_time = materialize(
        event_timeline.running(time_position=BEFORE.count()).rows()
    )
    arrival_timeline = Timeline.balanced(
        ranked_by_time, keys, ["arrival_us", "delivery_id"], SLICE_US
    )
    ranked_by_arrival = arrival_timeline.running(
        arrival_position=BEFORE.count(), newest_ms=BEFORE.max(TIME)
    )
    lag_ms = greatest(col("newest_ms") - col(TIME), lit(0))
    return (
        ranked_by_arrival.rows()
        .groupBy(*keys)
        .agg(
            count("*").alias("n_events"),
            count_if(lag_ms > 0).alias("n_behind"),
            F.max(lag_ms).alias("max_lag_ms"),
            F.max(F.abs(col("arrival_position") - col("time_position"))).alias(
                "max_shift"
            ),
        )
    )


ARRIVAL_DISORDER_SQL = f"""
    SELECT msg_key, count(*) AS n_events, count(*) FILTER (lag_ms > 0) AS n_behind,
           max(lag_ms) AS max_lag_ms, max(abs(shift)) AS max_shift
    FROM (
        SELECT msg_key, max(t_ms) OVER by_arrival - t_ms AS lag_ms,
               row_number() OVER by_arrival - row_number() OVER by_time AS shift
        FROM {sql.DISTINCT_MESSAGES}
        WINDOW by_arrival AS (PARTITION BY msg_key ORDER BY arrival_ts, delivery_id),
               by_time AS (PARTITION BY msg_key ORDER BY t_ms, delivery_id)
    )
    GROUP BY msg_key
"""


def inversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrival-order inversions per key and score each from 0 (sorted) to 1 (reversed)."""
    points = read_timed_messages(spark, data_dir).select(
        "msg_key",
        unix_micros("arrival_ts").alias("x"),
        col(TIME).alias("y"),
        col("delivery_id").alias("id"),
    )
    inversions = count_inversions(
        points.distinct(), ["msg_key"], 1000 * _GRID_MS, _GRID_MS
    )
    n_pairs = col("n_events").cast("double") * (col("n_events") - 1) / 2
    return inversions.withColumn("disorder", try_divide("n_inversions", n_pairs))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of delivery delay per channel, with a rank error of 1 in 20,000."""
    delay_ms = unix_millis("arrival_ts") - col(TIME)
    probabilities = [permille / 1000 for permille in QUANTILES_PERMILLE]
    delay_quantiles = percentile_approx(delay_ms, probabilities, _QUANTILE_ACCURACY)
    return (
        read_timed_messages(spark, data_dir)
        .groupBy("channel")
        .agg(count("*").alias("n_events"), delay_quantiles.alias("delay_ms"))
        .withColumn("permille", lit(list(QUANTILES_PERMILLE)))
        .select("channel", "n_events", inline(arrays_zip("permille", "delay_ms")))
        .select("channel", "permille", "n_events", "delay_ms")
    )
