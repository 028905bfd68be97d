"""Estimate the state needed to reorder events: buffers, open sessions, list sizes and key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from seriate.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_div, floor_to
from seriate.operators.audit import total
from seriate.operators.lookups import with_suffix_min
from seriate.operators.ranking import rank_top_n
from seriate.operators.sessions import EXTENT_COLUMNS, summarize_sessions
from seriate.operators.timeline import AFTER, BEFORE, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import MESSAGE_ORDER, read_timed_messages
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import resolve_job_folder, materialize
from seriate.sources.tables import read_table

_SKETCH_PRECISION = 14
_HOUR_US = 1000 * HOUR_MS


def reorder_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak number of rows waiting for the source watermark.

    A row is buffered from the first watermark update after its arrival to the first that reaches
    its event time. Only those two deltas are recorded; their running sums give every backlog.
    """
    watermarks = materialize(_moments(read_table(spark, data_dir, "watermarks")))
    deltas = materialize(
        _compute_backlog_deltas(read_timed_messages(spark, data_dir), watermarks)
    )
    peaks = _compute_total_backlog_peaks(deltas, watermarks).join(
        _compute_key_backlog_peaks(deltas, watermarks), "hour_no", "left"
    )
    return peaks.fillna(0, "peak_key_rows").drop("hour_no")


def _moments(watermarks: DataFrame) -> DataFrame:
    """Return each distinct update time with its maximum watermark and logical time, `moment`.

    Logical time skips hours without updates and starts each remaining hour at its first update,
    so `moment - 1` always falls in the same hour as the previous update.
    """
    deduplicated = watermarks.groupBy(
        unix_micros("announced_ts").alias("announced_us")
    ).agg(F.max("watermark_ms").alias("watermark_ms"))
    timeline = Timeline.by_width(deduplicated, [], ["announced_us"], _HOUR_US)
    hours = timeline.summarize(hour_start_us=F.min("announced_us"))
    hours = hours.withColumn(
        "hour_no", count("*").over(BEFORE.window([], ["hour_start_us"]))
    )
    logical_time = (
        col("hour_no") * _HOUR_US + col("announced_us") - col("hour_start_us")
    )
    with_hours = timeline.attach(hours).rows()
    return with_hours.select(
        "announced_us", "watermark_ms", logical_time.alias("moment")
    )


def _compute_backlog_deltas(messages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Compute the net change in each key's buffered row count at each watermark update."""
    logical_time = col("moment").alias("value")
    by_time = watermarks.select(col("announced_us").alias("at"), logical_time)
    by_watermark = watermarks.select(col("watermark_ms").alias("at"), logical_time)
    arrival_us = unix_micros("arrival_ts")
    intervals = with_suffix_min(
        messages, "enters", arrival_us, by_time, 1000 * MINUTE_MS
    )
    intervals = with_suffix_min(intervals, "leaves", col(TIME), by_watermark, MINUTE_MS)
    return (
        intervals.where("enters IS NOT NULL AND (leaves IS NULL OR enters < leaves)")
        .selectExpr("msg_key", "stack(2, enters, 1, leaves, -1) AS (moment, change)")
        .where("moment IS NOT NULL")
        .groupBy("msg_key", "moment")
        .agg(F.sum("change").alias("change"))
    )


def _compute_total_backlog_peaks(deltas: DataFrame, watermarks: DataFrame) -> DataFrame:
    total_deltas = (
        watermarks.unionByName(deltas, allowMissingColumns=True)
        .groupBy("moment")
        .agg(
            F.max("announced_us").alias("announced_us"), total("change").alias("change")
        )
    )
    backlog = col("before") + col("change")
    announced_ms = floor_div("announced_us", 1000)
    return (
        Timeline.by_width(total_deltas, [], ["moment"], _HOUR_US)
        .running(before=BEFORE.sum("change"))
        .rows()
        .groupBy(floor_div("moment", _HOUR_US).alias("hour_no"))
        .agg(
            floor_to(F.min(announced_ms), HOUR_MS).alias("hour_ms"),
            F.max(backlog).alias("peak_rows"),
            min_by(announced_ms, struct(-backlog, "moment")).alias("peak_ms"),
        )
    )


def _compute_key_backlog_peaks(deltas: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Compute the hourly peak per-key backlog, forward-filling each value until its next change."""
    backlog = col("before") + col("change")
    valid_until = coalesce(
        col("next_change") - 1, watermarks.agg(F.max("moment")).scalar()
    )
    return (
        Timeline.by_width(deltas, ["msg_key"], ["moment"], _HOUR_US)
        .running(before=BEFORE.sum("change"), next_change=AFTER.min("moment"))
        .where(backlog > 0)
        .with_columns(last_hour=floor_div(valid_until, _HOUR_US))
        .rows()
        .groupBy(floor_div("moment", _HOUR_US).alias("first_hour"), "last_hour")
        .agg(F.max(backlog).alias("rows"))
        .select(explode(sequence("first_hour", "last_hour")).alias("hour_no"), "rows")
        .groupBy("hour_no")
        .agg(F.max("rows").alias("peak_key_rows"))
    )


REORDER_BACKLOG_SQL = f"""
    WITH per_key AS (
        SELECT announced_ts, count(t_ms) AS n
        FROM {sql.WATERMARKS}
        LEFT JOIN {sql.MESSAGES} ON arrival_ts <= announced_ts AND t_ms > watermark_ms
        GROUP BY announced_ts, msg_key
    ), backlogs AS (
        SELECT {sql.epoch_ms("announced_ts")} AS moment_ms, sum(n)::BIGINT AS n_rows,
               max(n) AS n_key_rows
        FROM per_key GROUP BY announced_ts
    )
    SELECT {sql.hour_ms("moment_ms")} AS hour_ms, max(n_rows) AS peak_rows,
           first(moment_ms ORDER BY n_rows DESC, moment_ms) AS peak_ms,
           max(n_key_rows) AS peak_key_rows
    FROM backlogs GROUP BY hour_ms
"""


def concurrent_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Compute session starts, peak concurrency and total open time for each hour.

    Sessions are clipped to each hour they overlap, so hours can be processed independently.
    """
    rule = GapRule(gap_ms=gap_ms)
    sessions = summarize_sessions(
        read_timed_messages(spark, data_dir), MESSAGE_ORDER, rule
    )
    end_ms = col("last_ms") + gap_ms
    hour_ms = col("hour_ms")
    hours = sequence(
        floor_to("first_ms", HOUR_MS), floor_to(end_ms - 1, HOUR_MS), lit(HOUR_MS)
    )
    clipped = sessions.withColumn("hour_ms", explode(hours)).select(
        hour_ms,
        greatest("first_ms", hour_ms).alias("opens"),
        least(end_ms, hour_ms + HOUR_MS).alias("closes"),
        (col("first_ms") >= hour_ms).alias("is_new"),
    )
    deltas = (
        clipped.selectExpr(
            "hour_ms",
            "stack(2, opens, 1, is_new, closes, -1, false) AS (at_ms, change, starts)",
        )
        .groupBy("hour_ms", "at_ms")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("n_started"))
    )
    timeline = Timeline.by_width(deltas, ["hour_ms"], ["at_ms"], 5 * MINUTE_MS)
    return (
        timeline.running(before=BEFORE.sum("change"))
        .rows()
        .groupBy("hour_ms")
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max(col("before") + col("change")).alias("peak_open"),
            F.sum(col("change") * (hour_ms - col("at_ms"))).alias("open_ms"),
        )
    )


CONCURRENT_SESSIONS_SQL = f"""
    WITH sessions AS (
        SELECT min(t_ms) AS first_ms, max(t_ms) + 30000 AS end_ms
        FROM {sql.MESSAGE_BURSTS} GROUP BY msg_key, burst_no
    ), clipped AS (
        SELECT *, greatest(first_ms, hour_ms) AS opens, least(end_ms, hour_ms + 3600000) AS closes
        FROM (
            SELECT *, unnest(range({sql.hour_ms("first_ms")}, end_ms, 3600000)) AS hour_ms
            FROM sessions
        )
    )
    SELECT hour_ms, count(*) FILTER (first_ms >= hour_ms) AS n_started,
           max((
               SELECT count(*) FROM clipped AS other
               WHERE other.opens <= this.opens AND this.opens < other.closes
           )) AS peak_open,
           sum(closes - opens)::BIGINT AS open_ms
    FROM clipped AS this GROUP BY hour_ms
"""


def largest_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS, limit: int = 100
) -> DataFrame:
    """Rank keys by their largest session to find those at risk of exceeding list size limits."""
    rule = GapRule(gap_ms=gap_ms)
    sessions = summarize_sessions(
        read_timed_messages(spark, data_dir), MESSAGE_ORDER, rule
    )
    key_stats = sessions.groupBy("msg_key").agg(
        max_by(struct(*EXTENT_COLUMNS), struct("n_events", -col("first_ms"))).alias(
            "largest"
        ),
        count("*").alias("n_sessions"),
        F.sum("n_events").alias("key_events"),
    )
    largest = key_stats.select("msg_key", "largest.*", "n_sessions", "key_events")
    return rank_top_n(largest, [desc("n_events"), asc_nulls_first("msg_key")], limit)


LARGEST_SESSIONS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY n_events DESC, msg_key NULLS FIRST))::INT AS place, *
    FROM (
        SELECT *, count(*) OVER whole AS n_sessions,
               (sum(n_events) OVER whole)::BIGINT AS key_events
        FROM (SELECT msg_key, {sql.SESSION_STATS} FROM {sql.MESSAGE_BURSTS} GROUP BY msg_key, burst_no)
        WINDOW whole AS (PARTITION BY msg_key)
        QUALIFY row_number() OVER (whole ORDER BY n_events DESC, first_ms) = 1
    )
    QUALIFY place <= 100
"""


def active_keys_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store hourly HyperLogLog sketches and estimate distinct keys per hour, per day and overall."""
    # Hash the keys because HLL sketches ignore the empty string, which is a valid key.
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    hourly_sketches = (
        read_timed_messages(spark, data_dir)
        .groupBy(floor_to(TIME, HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg(key_hash, _SKETCH_PRECISION).alias("keys"),
        )
    )
    return roll_up_active_keys(
        (resolve_job_folder(spark, out_dir, "active_keys_approx") / "hours").store(
            hourly_sketches
        )
    )


def roll_up_active_keys(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up stored hourly sketches to every grain without rescanning the messages."""
    n_events = total("n_events").alias("n_events")
    n_keys = hll_sketch_estimate(hll_union_agg("keys")).alias("n_keys")

    def roll_up(grain: str, length_ms: int) -> DataFrame:
        group_columns = lit(grain).alias("grain"), floor_to("hour_ms", length_ms).alias(
            "period_ms"
        )
        return hourly_sketches.groupBy(*group_columns).agg(n_events, n_keys)

    overall = hourly_sketches.agg(lit("all"), lit(0), n_events, n_keys)
    return roll_up("hour", HOUR_MS).union(roll_up("day", DAY_MS)).union(overall)
