"""Visit and journey analysis on the user events table, whose schema differs from messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from seriate.forms import Lists
from seriate.functions.times import HOUR_MS, utc_date
from seriate.operators import strategies
from seriate.operators.sessions import (
    EXTENT_COLUMNS,
    filter_closed_sessions,
    label_sessions,
    list_sessions,
)
from seriate.order import TIME, EventOrder
from seriate.plans import sql
from seriate.rules import GapRule, MarkerRule
from seriate.sources.tables import read_table

VISIT_GAP_MS = 6 * HOUR_MS
USER_ORDER = EventOrder(keys=["user_id"], time="ts", ties=["event_id"])

_VISITS = sql.with_burst_no(sql.timed("events", "ts"), "user_id", VISIT_GAP_MS)


def user_visits(
    spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS
) -> DataFrame:
    """List each user's visits with their events in time order.

    Uses `seriate.gap_sessions`. Like `python -m seriate table`, it accepts any input with any key,
    time and tie-break columns, and validates the columns and the gap before running.
    """
    events = read_table(spark, data_dir, "events")
    visits = strategies.gap_sessions(events, USER_ORDER, gap_ms, Lists(["event_id"]))
    return visits.withColumn("event_ids", col("events.event_id")).drop("events")


USER_VISITS_SQL = f"""
    SELECT user_id, {sql.SESSION_STATS}, max(t_ms) + {VISIT_GAP_MS} AS end_ms,
           list(event_id ORDER BY t_ms, event_id) AS event_ids
    FROM {_VISITS} GROUP BY user_id, burst_no
"""


def purchase_journeys(
    spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS
) -> DataFrame:
    """List the events in each journey: a visit with a purchase and the visits leading up to it."""
    rule = MarkerRule("event_type = 'purchase'", gap_ms=gap_ms)
    labelled = label_sessions(read_table(spark, data_dir, "events"), USER_ORDER, rule)
    journeys = list_sessions(
        filter_closed_sessions(labelled, rule),
        ["user_id", "session_no", "n_bursts", "n_markers"],
        USER_ORDER.sort_columns,
        col("event_id").alias("event_ids"),
    )
    return journeys.select(
        "user_id",
        col("session_no").alias("journey_no"),
        *EXTENT_COLUMNS,
        col("n_bursts").alias("n_visits"),
        col("n_markers").alias("n_purchases"),
        "event_ids",
    )


PURCHASE_JOURNEYS_SQL = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY closed_by) - 1 AS journey_no,
           {sql.SESSION_STATS}, count(DISTINCT burst_no) AS n_visits,
           count(*) FILTER (event_type = 'purchase') AS n_purchases,
           list(event_id ORDER BY t_ms, event_id) AS event_ids
    FROM {sql.with_closed_by(_VISITS, "user_id", "event_type = 'purchase'")}
    WHERE closed_by IS NOT NULL GROUP BY user_id, closed_by
"""


def ordered_funnel(
    spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS
) -> DataFrame:
    """Count, per day, the visits that go from view to click to purchase in event-time order.

    A visit completes the funnel if and only if a click falls between its first view and its last
    purchase, so its events don't need to be sorted.
    """

    def get_event_time(event_type: str) -> Column:
        return when(col("event_type") == event_type, col(TIME))

    labelled = label_sessions(
        read_table(spark, data_dir, "events"),
        USER_ORDER,
        GapRule(gap_ms=gap_ms),
        first_view_ms=(F.min, get_event_time("view")),
        last_purchase_ms=(F.max, get_event_time("purchase")),
    )
    follows_view = get_event_time("click") > col("first_view_ms")
    visits = labelled.groupBy("user_id", "first_ms").agg(
        bool_or(col("first_view_ms").isNotNull()).alias("viewed"),
        bool_or(follows_view).alias("clicked"),
        bool_or(
            follows_view & (get_event_time("click") < col("last_purchase_ms"))
        ).alias("purchased"),
    )
    return visits.groupBy(utc_date("first_ms").alias("visit_day")).agg(
        count("*").alias("n_visits"),
        *(
            count_if(step).alias(f"n_{step}")
            for step in ("viewed", "clicked", "purchased")
        ),
    )


ORDERED_FUNNEL_SQL = f"""
    WITH visits AS (
        SELECT min(t_ms) AS first_ms, min(t_ms) FILTER (event_type = 'view') AS view_ms,
               list(t_ms) FILTER (event_type = 'click') AS clicks,
               list(t_ms) FILTER (event_type = 'purchase') AS purchases
        FROM {_VISITS} GROUP BY user_id, burst_no
    ), clicked AS (
        SELECT *, list_min([t FOR t IN clicks IF t > view_ms]) AS click_ms FROM visits
    )
    SELECT {sql.utc_date("first_ms")} AS visit_day, count(*) AS n_visits,
           count(view_ms) AS n_viewed, count(click_ms) AS n_clicked,
           count(list_min([t FOR t IN purchases IF t > click_ms])) AS n_purchased
    FROM clicked GROUP BY visit_day
"""
