"""Tune the session gap and the watermark delay based on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    lead,
    lit,
    log,
    struct,
    try_divide,
    unix_micros,
    when,
)

from seriate.functions.times import MINUTE_MS, SECOND_MS, floor_div, require_duration
from seriate.operators.audit import total
from seriate.operators.lookups import with_suffix_min
from seriate.operators.sessions import EXTENT_COLUMNS, label_sessions
from seriate.operators.tasks import spread, estimate_task_count
from seriate.operators.timeline import BEFORE, OVERALL, SLICE_US, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import (
    END_MARKER,
    MESSAGE_ORDER,
    read_timed_messages,
    with_sender_column,
)
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import materialize
from seriate.sources.tables import read_table

CANDIDATE_GAP_SECONDS = (1, 5, 10, 30, 60, 300, 1800, 21600)
CANDIDATE_DELAY_SECONDS = (0, 10, 30, 60, 300, 1800, 7200, 86400)

_SLICE_GROUP_KEYS = ("slice", "msg_key", "gap_seconds")
_COUNT_COLUMNS = ("n_events", "n_markers")


def gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate gaps by the number and size of the sessions they produce."""
    sessions = _sessionize_by_candidate_gap(read_timed_messages(spark, data_dir))
    gaps = spark.range(1).select(
        explode(lit(list(CANDIDATE_GAP_SECONDS))).alias("gap_seconds")
    )
    return (
        sessions.unionByName(gaps, allowMissingColumns=True)
        .groupBy("gap_seconds")
        .agg(
            count("n_events").alias("n_sessions"),
            count_if(col("n_events") == 1).alias("n_single"),
            count_if(col("n_markers") == 0).alias("n_unmarked"),
            coalesce(F.max("n_events"), lit(0)).alias("max_events"),
            coalesce(F.max("duration_ms"), lit(0)).alias("max_duration_ms"),
        )
    )


def _sessionize_by_candidate_gap(messages: DataFrame) -> DataFrame:
    """Sessionize within ten-minute slices, then merge sessions across slice boundaries."""
    num_tasks = estimate_task_count(messages.sparkSession, messages.count())
    # Only a slice's first and last partial sessions can cross a boundary, so only those are
    # regrouped by key. Interior sessions stay partitioned by slice.
    is_interior = col("follows") & col("is_followed")
    partials = _sessionize_within_slices(messages, num_tasks)
    partials = spread(
        partials.withColumn("slice", when(is_interior, col("slice"))),
        num_tasks,
        _SLICE_GROUP_KEYS,
    )
    window = Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy("first_ms")
    pause_ms = col("first_ms") - lag("last_ms").over(window)
    is_new_session = col("follows") | (pause_ms >= col("gap_seconds") * SECOND_MS)
    return (
        partials.withColumn("splits", is_new_session)
        .withColumn("number", count_if("splits").over(window))
        .groupBy(*_SLICE_GROUP_KEYS, "number")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_markers").alias("n_markers"),
            (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
        )
        .select("gap_seconds", "n_events", "n_markers", "duration_ms")
    )


def _sessionize_within_slices(messages: DataFrame, num_tasks: int | None) -> DataFrame:
    """Return the partial sessions within each slice for every candidate gap.

    Every candidate is at least one second, so events are pre-aggregated per second and sorted once
    for all candidates. Each candidate keeps only the seconds that end a partial session, and
    derives its counts from the differences between running totals.
    """
    per_second = messages.groupBy("msg_key", floor_div(TIME, SECOND_MS)).agg(
        F.min(TIME).alias("first_ms"),
        F.max(TIME).alias("last_ms"),
        count("*").alias("n_events"),
        count_if(END_MARKER).alias("n_markers"),
    )
    per_second = per_second.withColumn("slice", floor_div("first_ms", 10 * MINUTE_MS))
    slice_window = Window.partitionBy("slice", "msg_key").orderBy("last_ms")
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = spread(per_second, num_tasks, ["slice", "msg_key"]).select(
        "slice",
        "msg_key",
        "last_ms",
        lead("first_ms").over(slice_window).alias("next_ms"),
        F.min("first_ms").over(cumulative_window).alias("opening_ms"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in _COUNT_COLUMNS),
    )
    has_next = col("next_ms").isNotNull()
    pause_ms = col("next_ms") - col("last_ms")
    ends = running_totals.withColumn(
        "gap_seconds", explode(lit(list(CANDIDATE_GAP_SECONDS)))
    )
    ends = ends.where(~has_next | (pause_ms >= col("gap_seconds") * SECOND_MS))
    gap_window = Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy("last_ms")
    return ends.withColumn("resumed_ms", lag("next_ms").over(gap_window)).select(
        *_SLICE_GROUP_KEYS,
        coalesce("resumed_ms", "opening_ms").alias("first_ms"),
        "last_ms",
        *(
            (col(name) - lag(name, 1, 0).over(gap_window)).alias(name)
            for name in _COUNT_COLUMNS
        ),
        col("resumed_ms").isNotNull().alias("follows"),
        has_next.alias("is_followed"),
    )


GAP_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_seconds, count(*) AS n_sessions, count(*) FILTER (n_events = 1) AS n_single,
           count(*) FILTER (n_markers = 0) AS n_unmarked, coalesce(max(n_events), 0) AS max_events,
           coalesce(max(last_ms - first_ms), 0) AS max_duration_ms
    FROM (
        SELECT {sql.SESSION_STATS}, count(*) FILTER (is_last_msg) AS n_markers
        FROM {sql.with_burst_no(sql.MESSAGES, "msg_key", gap * SECOND_MS)} GROUP BY msg_key, burst_no
    )
    """ for gap in CANDIDATE_GAP_SECONDS)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worst-case late rows, late markers and affected keys per candidate watermark delay."""
    messages = read_timed_messages(spark, data_dir).select(
        "msg_key", TIME, END_MARKER, unix_micros("arrival_ts").alias("arrival_us")
    )
    # `leader` is the preceding row with the latest event time, with ties broken by earliest
    # arrival. If it has the same arrival time as the current row, then every row that arrived
    # strictly earlier has an older event time than the current row.
    leader_sort_key = struct(TIME, (-col("arrival_us")).alias("earliness"))
    timeline = Timeline.balanced(messages, [], ["arrival_us", TIME], SLICE_US)
    arrived_earlier = -col("leader.earliness") < col("arrival_us")
    lag_ms = when(arrived_earlier, col(f"leader.{TIME}") - col(TIME))
    exceeded_delays = (
        when(lag_ms >= delay * SECOND_MS, delay) for delay in CANDIDATE_DELAY_SECONDS
    )
    lateness_counts = (
        timeline.running(leader=BEFORE.max(leader_sort_key))
        .rows()
        .groupBy("msg_key", greatest(*exceeded_delays).alias("lost_up_to"))
        .agg(count("*").alias("n_events"), count_if(END_MARKER).alias("n_markers"))
    )
    is_late = col("delay_seconds") <= col("lost_up_to")
    padded_counts = lateness_counts.unionByName(
        spark.range(1), allowMissingColumns=True
    )
    return (
        padded_counts.withColumn(
            "delay_seconds", explode(lit(list(CANDIDATE_DELAY_SECONDS)))
        )
        .groupBy("delay_seconds")
        .agg(
            total("n_events").alias("n_events"),
            total(when(is_late, col("n_events"))).alias("n_late"),
            total(when(is_late, col("n_markers"))).alias("n_late_markers"),
            count_distinct(when(is_late, struct("msg_key"))).alias("n_keys"),
        )
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
    WITH lags AS (
        SELECT *, max(t_ms) OVER (
                      ORDER BY epoch_us(arrival_ts)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ) - t_ms AS lag_ms
        FROM {sql.MESSAGES}
    )
    SELECT delay_seconds, (SELECT count(*) FROM lags) AS n_events, count(t_ms) AS n_late,
           count(*) FILTER (is_last_msg) AS n_late_markers,
           count(DISTINCT [msg_key]) FILTER (t_ms IS NOT NULL) AS n_keys
    FROM (SELECT unnest({list(CANDIDATE_DELAY_SECONDS)}) AS delay_seconds)
    LEFT JOIN lags ON lag_ms >= delay_seconds * 1000 GROUP BY delay_seconds
"""


def session_release_wait(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Report each session's emit latency and late-row count under the source's watermark."""
    watermarks = read_table(spark, data_dir, "watermarks").select(
        col("watermark_ms").alias("at"), unix_micros("announced_ts").alias("value")
    )

    def with_release_time(labels: DataFrame) -> DataFrame:
        end_ms = col("last_ms") + gap_ms
        return with_suffix_min(
            materialize(labels), "release_us", end_ms, watermarks, MINUTE_MS
        )

    messages = read_timed_messages(spark, data_dir)
    labelled = label_sessions(
        messages, MESSAGE_ORDER, GapRule(gap_ms=gap_ms), with_release_time
    )
    wait_ms = floor_div("release_us", 1000) - col("last_ms")
    return labelled.groupBy("msg_key", *EXTENT_COLUMNS, wait_ms.alias("wait_ms")).agg(
        count_if(unix_micros("arrival_ts") >= col("release_us")).alias("n_missed")
    )


SESSION_RELEASE_WAIT_SQL = f"""
    WITH sessions AS (
        SELECT msg_key, {sql.SESSION_STATS}, list(arrival_ts) AS arrivals
        FROM {sql.MESSAGE_BURSTS} GROUP BY msg_key, burst_no
    ), releases AS (
        SELECT watermark_ms, min(min(announced_ts)) OVER (ORDER BY watermark_ms DESC) AS release_ts
        FROM watermarks GROUP BY watermark_ms
    )
    SELECT msg_key, first_ms, last_ms, n_events, {sql.epoch_ms("release_ts")} - last_ms AS wait_ms,
           len([arrival FOR arrival IN arrivals IF arrival >= release_ts]) AS n_missed
    FROM sessions ASOF LEFT JOIN releases ON last_ms + 30000 <= watermark_ms
"""


def learn_session_gap(
    spark: SparkSession, data_dir: str, start_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Learn a gap per firmware that separates pauses within sessions from those between them.

    Equivalent to k-means (k=2) on log pause durations with `start_ms` as the initial split, but
    without iterating. Raising the split can only raise both means, so k-means moves monotonically
    until it reaches a fixed point. Running sums evaluate all candidate splits at once.
    """
    require_duration("start_ms", start_ms)
    splits = _compute_candidate_splits(
        materialize(_count_pauses_by_firmware(spark, data_dir))
    )
    gap = col("gap_ms")
    lower = col("below_ms")
    upper = col("pause_ms")
    split_stats = struct("n_short", "n_long", "gap_ms")
    single_cluster = struct(
        total(when(upper < start_ms, col("count"))).alias("n_short"),
        total(when(upper >= start_ms, col("count"))).alias("n_long"),
        lit(float(start_ms)).alias("gap_ms"),
    )
    fixpoint_above = F.min(when((upper >= start_ms) & (gap <= upper), split_stats))
    fixpoint_below = F.max(when((lower < start_ms) & (gap > lower), split_stats))
    moves_up = bool_or(when((lower < start_ms) & (upper >= start_ms), gap > upper))
    converged = (
        when(moves_up, fixpoint_above)
        .when(~moves_up, fixpoint_below)
        .otherwise(single_cluster)
    )
    learned_gaps = splits.groupBy("firmware").agg(converged.alias("final"))
    return learned_gaps.select(
        "firmware", "final.gap_ms", "final.n_short", "final.n_long"
    )


def _count_pauses_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each positive `pause_ms` per firmware."""
    times = read_timed_messages(spark, data_dir).select("msg_key", TIME)
    lagged = Timeline.balanced(times, ["msg_key"], [TIME]).running(
        previous_ms=BEFORE.max(TIME)
    )
    pauses = lagged.rows().select(
        "msg_key", (col(TIME) - col("previous_ms")).alias("pause_ms")
    )
    per_key = pauses.where("pause_ms > 0").groupBy("msg_key", "pause_ms").count()
    per_firmware = with_sender_column(per_key, data_dir, "firmware").groupBy(
        "firmware", "pause_ms"
    )
    return per_firmware.agg(F.sum("count").alias("count"))


def _compute_candidate_splits(pause_counts: DataFrame) -> DataFrame:
    """Compute cluster sizes and the updated gap for each split between `below_ms` and `pause_ms`."""
    weighted_log = col("count") * log("pause_ms")
    sums = Timeline.by_width(
        pause_counts, ["firmware"], ["pause_ms"], 10 * MINUTE_MS
    ).running(
        below_ms=BEFORE.max("pause_ms"),
        n_short=BEFORE.sum("count"),
        short_logs=BEFORE.sum(weighted_log),
        n_all=OVERALL.sum("count"),
        all_logs=OVERALL.sum(weighted_log),
    )
    n_long = col("n_all") - col("n_short")
    long_mean = (col("all_logs") - col("short_logs")) / n_long
    gap_ms = exp((try_divide("short_logs", "n_short") + long_mean) / 2)
    return sums.rows().withColumns({"n_long": n_long, "gap_ms": gap_ms})
