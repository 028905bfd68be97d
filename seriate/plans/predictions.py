"""Predictive models for stream behavior. Jobs train on data before a cutoff and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, pmod, unix_millis, when

from seriate.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    day_start_ms,
    floor_div,
    require_duration,
)
from seriate.operators.models import Effect, RateModel, SuccessorModel
from seriate.operators.sessions import summarize_sessions
from seriate.operators.timeline import AFTER, BEFORE, Timeline
from seriate.order import TIME
from seriate.plans.inputs import (
    DEVICE_KEYS,
    DEVICE_ORDER,
    END_MARKER,
    MESSAGE_ORDER,
    read_device_events_with_kind,
    read_timed_messages,
    with_sender_column,
)
from seriate.rules import DEFAULT_GAP_MS, GapRule
from seriate.sources.folders import materialize

TRAIN_BEFORE_MS = day_start_ms(date(2025, 3, 8))

# Lateness is correlated within a message series, so channel and firmware need strong priors.
LATENESS_EFFECTS = (
    Effect(["channel"], prior_rows=500),
    Effect(["channel", "hour"], prior_rows=3),
    Effect(["firmware"], prior_rows=5000),
)
RESUME_EFFECTS = (
    Effect(["firmware"], prior_rows=1),
    Effect(["firmware", "had_resumed"], prior_rows=100),
)


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    cut_ms: int = TRAIN_BEFORE_MS,
) -> DataFrame:
    """Predict which messages arrive over `gap_ms` late, using channel, hour of day and firmware."""
    require_duration("gap_ms", gap_ms)
    deliveries = read_timed_messages(spark, data_dir).select(
        "delivery_id",
        "msg_key",
        "channel",
        pmod(floor_div(TIME, HOUR_MS), lit(24)).alias("hour"),
        (unix_millis("arrival_ts") > col(TIME) + gap_ms).cast("int").alias("label"),
        (col(TIME) < cut_ms).alias("is_past"),
    )
    examples = with_sender_column(deliveries.distinct(), data_dir, "firmware")
    model = RateModel.fit(examples.where("is_past"), "label", LATENESS_EFFECTS)
    scored = model.predict(examples.where("NOT is_past"), "risk")
    return scored.select("delivery_id", "label", "risk")


def session_resume_model(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    soon_ms: int = 10 * MINUTE_MS,
    cut_ms: int = TRAIN_BEFORE_MS,
) -> DataFrame:
    """Predict whether a key that went inactive without an end marker resumes within `soon_ms`.

    The features are the sender's firmware and whether the burst was itself such a resumption.
    """
    bursts = summarize_sessions(
        read_timed_messages(spark, data_dir),
        MESSAGE_ORDER,
        GapRule(gap_ms=gap_ms),
        is_marked=(F.max, coalesce(END_MARKER, lit(False))),
    )
    # This window is safe for hot keys: a key has at most one burst per `gap_ms` interval.
    key_window = Window.partitionBy("msg_key").orderBy("first_ms")
    resumes = lead("first_ms").over(key_window) - col("last_ms") < soon_ms
    unmarked_bursts = bursts.withColumns(
        {
            "label": coalesce(resumes, lit(False)).cast("int"),
            "had_resumed": col("first_ms") - lag("last_ms").over(key_window) < soon_ms,
        }
    ).where("NOT is_marked")
    examples = materialize(with_sender_column(unmarked_bursts, data_dir, "firmware"))
    is_train = col("last_ms") < cut_ms
    model = RateModel.fit(examples.where(is_train), "label", RESUME_EFFECTS)
    scored = model.predict(examples.where(~is_train), "chance")
    return scored.select("msg_key", "last_ms", "label", "chance")


def next_event_model(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    cut_ms: int = TRAIN_BEFORE_MS,
) -> DataFrame:
    """Predict the next event kind in a device's session from the current and previous kinds."""
    require_duration("gap_ms", gap_ms)
    events = read_device_events_with_kind(spark, data_dir)
    timeline = Timeline.balanced(
        events, DEVICE_KEYS, DEVICE_ORDER.sort_columns, distinct=True
    )
    adjacent_events = timeline.running(
        previous=BEFORE.nearest("kind"),
        previous_ms=BEFORE.max(TIME),
        following=AFTER.nearest("kind"),
        following_ms=AFTER.min(TIME),
    )
    has_previous = col(TIME) - col("previous_ms") < gap_ms
    examples = materialize(
        adjacent_events.where(col("following_ms") - col(TIME) < gap_ms)
        .rows()
        .select(
            "event_id",
            when(has_previous, col("previous")).alias("previous"),
            col("kind").alias("current"),
            "following",
            (col("following_ms") < cut_ms).alias("is_past"),
        )
    )
    model = SuccessorModel.fit(examples.where("is_past"))
    scored = model.predict(examples.where("NOT is_past"), "predicted_kind")
    return scored.select(
        "event_id", col("following").alias("next_kind"), "predicted_kind"
    )
