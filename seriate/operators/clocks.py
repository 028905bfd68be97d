"""Estimate the offset and drift of a secondary clock relative to event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    pmod,
    try_divide,
    try_subtract,
    var_pop,
)

from seriate.functions.times import HOUR_MS, floor_to
from seriate.order import TIME


def fit_clock_drift(
    events: DataFrame, keys: Sequence[str], clock_col: str, max_offset_ms: int
) -> DataFrame:
    """Fit a least-squares line of the offset (`clock_col` minus event time) on event time, per key.

    Returns `n_events`, `first_ms`, `last_ms`, the fitted `offset_ms` at the first event and
    `drift_ms_per_hour`. Rows whose absolute offset exceeds `max_offset_ms` are excluded, as are
    keys left with only one distinct event time.

    Epoch timestamps are too large for sums of squares in double precision, so the moments are
    computed per hour, relative to its start, and then pooled. This also needs only one scan.
    """
    offset = try_subtract(clock_col, TIME)
    ms_in_hour = pmod(TIME, lit(HOUR_MS))
    hourly_stats = (
        events.where(offset.between(-max_offset_ms, max_offset_ms))
        .groupBy(*keys, floor_to(TIME, HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("n"),
            F.min(TIME).alias("first_ms"),
            F.max(TIME).alias("last_ms"),
            avg(ms_in_hour).alias("x"),
            avg(offset).alias("y"),
            var_pop(ms_in_hour).alias("variance"),
            covar_pop(ms_in_hour, offset).alias("covariance"),
        )
    )
    key_window = Window.partitionBy(*keys)
    n = col("n")
    x = col("x")
    y = col("y")
    stats_with_means = hourly_stats.withColumn(
        "x", col("hour_ms") - F.min("first_ms").over(key_window) + x
    ).select(
        "*",
        (F.sum(n * x).over(key_window) / F.sum(n).over(key_window)).alias("mean_x"),
        (F.sum(n * y).over(key_window) / F.sum(n).over(key_window)).alias("mean_y"),
    )
    dx, dy = x - col("mean_x"), y - col("mean_y")
    slope = try_divide(
        F.sum(n * (col("covariance") + dx * dy)), F.sum(n * (col("variance") + dx * dx))
    )
    fits = stats_with_means.groupBy(*keys).agg(
        F.sum(n).alias("n_events"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        (F.max("mean_y") - slope * F.max("mean_x")).alias("offset_ms"),
        (slope * HOUR_MS).alias("drift_ms_per_hour"),
    )
    return fits.where(col("first_ms") < col("last_ms"))
