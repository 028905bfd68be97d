"""Event transition and sequence pattern analysis for device sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, size, when

from seriate.functions.times import require_duration
from seriate.operators.sequences import frequent_patterns, top_paths
from seriate.operators.timeline import AFTER, Timeline
from seriate.order import TIME
from seriate.plans import sql
from seriate.plans.inputs import DEVICE_KEYS, DEVICE_ORDER, read_device_events_with_kind
from seriate.rules import DEFAULT_GAP_MS, GapRule


def event_transitions(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Count transitions between event kinds within sessions and compute their mean interval."""
    require_duration("gap_ms", gap_ms)
    events = read_device_events_with_kind(spark, data_dir)
    timeline = Timeline.balanced(
        events, DEVICE_KEYS, DEVICE_ORDER.sort_columns, distinct=True
    )
    pause_ms = col("next_ms") - col(TIME)
    transitions = (
        timeline.running(next_kind=AFTER.nearest("kind"), next_ms=AFTER.min(TIME))
        .rows()
        .groupBy(
            col("kind").alias("from_kind"),
            when(pause_ms < gap_ms, col("next_kind")).alias("to_kind"),
        )
        .agg(
            count("*").alias("n_transitions"),
            avg(when(pause_ms < gap_ms, pause_ms)).alias("mean_pause_ms"),
        )
    )
    share = col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_kind")
    )
    return transitions.select(
        "from_kind", "to_kind", "n_transitions", share.alias("share"), "mean_pause_ms"
    )


EVENT_TRANSITIONS_SQL = f"""
    SELECT kind AS from_kind, to_kind, count(*) AS n_transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share,
           avg(pause_ms) AS mean_pause_ms
    FROM (
        SELECT kind, lead(kind) OVER along AS to_kind, lead(t_ms) OVER along - t_ms AS pause_ms
        FROM {sql.DEVICE_KIND_BURSTS}
        WINDOW along AS (PARTITION BY site, device_id, burst_no ORDER BY t_ms, event_id)
    )
    GROUP BY kind, to_kind
"""


def top_session_paths(
    spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS, limit: int = 100
) -> DataFrame:
    """Rank the most frequent end-to-end paths of event kinds across device sessions."""
    events = read_device_events_with_kind(spark, data_dir)
    rule = GapRule(gap_ms=gap_ms)
    ranked_paths = top_paths(events, DEVICE_ORDER, rule, "kind", limit)
    return ranked_paths.withColumnsRenamed({"path": "kind_path", "n_keys": "n_devices"})


TOP_SESSION_PATHS_SQL = f"""
    WITH steps AS (
        SELECT * FROM {sql.DEVICE_KIND_BURSTS}
        WINDOW along AS (PARTITION BY site, device_id, burst_no ORDER BY t_ms, event_id)
        QUALIFY kind IS DISTINCT FROM lag(kind) OVER along
    ), paths AS (
        SELECT site, device_id, string_agg(kind, '>' ORDER BY t_ms, event_id) AS kind_path
        FROM steps GROUP BY site, device_id, burst_no
    )
    SELECT (row_number() OVER (ORDER BY count(*) DESC, kind_path))::INT AS place, kind_path,
           count(*) AS n_sessions, count(DISTINCT (site, device_id)) AS n_devices
    FROM paths GROUP BY kind_path QUALIFY place <= 100
"""


def frequent_sequences(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    min_support: float = 0.05,
    max_length: int = 5,
) -> DataFrame:
    """Mine frequent sequential patterns of two or more event kinds from device sessions."""
    events = read_device_events_with_kind(spark, data_dir)
    rule = GapRule(gap_ms=gap_ms)
    patterns = frequent_patterns(
        events, DEVICE_ORDER, rule, "kind", min_support, max_length
    )
    return patterns.where(size("pattern") >= 2)
