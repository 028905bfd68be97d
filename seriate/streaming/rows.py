"""Consumers that append to the `rows` table once the watermark reaches a row's event time.

Per-key state is stored as a single row that is prepended to the key's new rows. This avoids
joining hot keys with their state, and each batch only writes state for the keys it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from seriate.functions.times import floor_to, require_duration
from seriate.journal import Step
from seriate.operators.recurrences import SaturatingSum, replay_states
from seriate.operators.timeline import AFTER, BEFORE, KEY, Timeline
from seriate.order import TIME, EventOrder, forbid_columns
from seriate.sources.folders import materialize
from seriate.streaming.carried import KeyValueState, select_packed_keys
from seriate.streaming.runner import Consumer
from seriate.streaming.watermarks import MAX_WATERMARK_MS, WATERMARK

ROWS_TABLE = "rows"


@dataclass(frozen=True)
class NumberRows(Consumer):
    """Assigns a per-key sequence number, `seq`, in event-time order. The counter never resets."""

    order: EventOrder

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        df = df.drop(WATERMARK)
        keys = self.order.keys
        counter_state = KeyValueState(step, "counters")
        forbid_columns(df, ["seq"])
        numbered_df = (
            Timeline.balanced(df, keys, self.order.sort_columns)
            .with_columns(_count=lit(1).cast("bigint"))
            .led_by(counter_state.of(select_packed_keys(df, keys)))
            .running(seq=BEFORE.sum("_count"))
            .where(col(TIME).isNotNull())
            .rows()
        )
        written_df = step.append(
            ROWS_TABLE, numbered_df.select(*keys, "seq", *self.order.payload(df))
        )
        if watermark_ms < MAX_WATERMARK_MS:
            grouped = written_df.groupBy(struct(*keys).alias(KEY))
            counter_state.put(grouped.agg((F.max("seq") + 1).alias("_count")))


@dataclass(frozen=True)
class DeduplicateAndNumber(NumberRows):
    """Deduplicates on key, time and `identity`, keeping the first row, then assigns `seq`.

    Duplicates share an event time, so they have all arrived once the watermark reaches it. No
    state is needed to track seen messages, however far apart the duplicates arrive.
    """

    identity: Sequence[str]
    first_by: Sequence[str]

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        dedup_keys = [*self.order.keys, TIME, *self.identity]
        value_columns = [
            name for name in df.drop(WATERMARK).columns if name not in dedup_keys
        ]
        first_rows_df = df.groupBy(*dedup_keys).agg(
            min_by(struct(*value_columns), struct(*self.first_by)).alias("_first"),
            count("*").alias("n_copies"),
        )
        deduplicated_df = materialize(
            first_rows_df.select(*dedup_keys, "_first.*", "n_copies")
        )
        super().consume(step, deduplicated_df, watermark_ms)


@dataclass(frozen=True)
class TrackLevel(Consumer):
    """Computes `level`, a running sum of `amount` in event-time order, clamped at both bounds.

    `clamped` flags rows that would have pushed the level out of range. Null amounts are treated
    as 0 and duplicate rows are counted once.
    """

    order: EventOrder
    amount: str
    level: SaturatingSum

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        df = df.drop(WATERMARK)
        keys = self.order.keys
        level_state = KeyValueState(step, "levels")
        forbid_columns(df, ["level", "clamped", "state_before", "state_after"])
        amount = col("_amount")
        timeline = (
            Timeline.balanced(df, keys, self.order.sort_columns, distinct=True)
            .with_columns(_amount=zeroifnull(self.amount).cast("bigint"))
            .led_by(level_state.of(select_packed_keys(df, keys)))
        )
        levels_df = (
            replay_states(timeline, self.level, self.level.change(amount))
            .where(col(TIME).isNotNull())
            .select(
                *df.columns,
                col("state_after").alias("level"),
                (col("state_before") + amount != col("state_after")).alias("clamped"),
            )
        )
        written_df = step.append(ROWS_TABLE, levels_df)
        if watermark_ms < MAX_WATERMARK_MS:
            # Store the level as an offset from the lower bound so it can be replayed as an amount.
            level_offset = (
                max_by("level", struct(*self.order.sort_columns)) - self.level.low
            )
            grouped = written_df.groupBy(struct(*keys).alias(KEY))
            level_state.put(grouped.agg(level_offset.cast("bigint").alias("_amount")))


@dataclass(frozen=True)
class DetectWarningPattern(Consumer):
    """Emits an alert for each trigger that follows at least `least` warnings within `within_ms`.

    `warning`, `trigger` and `reset` are SQL predicates. A warning only counts toward the first
    trigger or reset after it. Output rows contain the trigger's keys, time and tiebreakers, plus
    `n_warnings` and `first_warning_ms`. Duplicate rows are counted once.
    """

    order: EventOrder
    warning: str
    trigger: str
    reset: str
    within_ms: int
    least: int

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        keys = self.order.keys
        sort_columns = self.order.sort_columns
        role = col("_role")
        role_expr = (
            when(expr(self.trigger), "trigger")
            .when(expr(self.reset), "reset")
            .when(expr(self.warning), "warning")
        )
        df = df.select(*keys, *sort_columns, role_expr.alias("_role")).where(
            role.isNotNull()
        )
        df = step.with_state("warnings", df)

        closing_event = when(role != "warning", struct(*sort_columns, "_role"))
        deadline = col(TIME) + self.within_ms
        warnings_df = (
            Timeline.balanced(df, keys, sort_columns, distinct=True)
            .running(_next=AFTER.nearest(closing_event))
            .where(role == "warning")
            .where(coalesce(f"_next.{TIME}", lit(watermark_ms + 1)) <= deadline)
            .rows()
        )
        alerts_df = (
            step.keep_until("warnings", warnings_df, col("_next").isNotNull())
            .where(col("_next._role") == "trigger")
            .groupBy(*keys, "_next")
            .agg(count("*").alias("n_warnings"), F.min(TIME).alias("first_warning_ms"))
            .where(col("n_warnings") >= self.least)
            .select(*keys, "_next.*", "n_warnings", "first_warning_ms")
        )
        step.append(ROWS_TABLE, alerts_df.drop("_role"))


@dataclass(frozen=True)
class AggregatePeriods(Consumer):
    """Writes `sums` and `maxima` once per tumbling window, after the watermark passes its end."""

    period_ms: int
    sums: Sequence[str]
    maxima: Sequence[str] = ()

    waits_for_watermark = False

    def __post_init__(self) -> None:
        require_duration("period_ms", self.period_ms)

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        period_start = floor_to(TIME, self.period_ms).alias("period_ms")
        df = step.with_state(
            "totals", df.select(period_start, *self.sums, *self.maxima)
        )
        totals_df = df.groupBy("period_ms").agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        )
        is_closed = col("period_ms") + self.period_ms - 1 <= watermark_ms
        step.append(ROWS_TABLE, step.keep_until("totals", totals_df, is_closed))
