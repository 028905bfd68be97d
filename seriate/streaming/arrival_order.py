"""Sessionizers whose output depends on the watermark in effect when each row arrived.

Both are specified as processing a key's rows sequentially in arrival order. Neither is implemented
that way, as a hot key would end up in a single task. Each session collects `item` from its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    last,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from seriate.functions.lists import collect_sorted, is_orderable
from seriate.journal import Step
from seriate.operators.timeline import (
    AFTER,
    BEFORE,
    KEY,
    OVERALL,
    SLICE,
    SLICE_US,
    Timeline,
)
from seriate.order import TIME, EventOrder
from seriate.rules import FlushRule, GapRule
from seriate.sources.folders import materialize
from seriate.streaming.carried import DUE, ENDED_SINCE, SINCE, SessionBufferState
from seriate.streaming.runner import Consumer
from seriate.streaming.sessions import SESSIONS_TABLE
from seriate.streaming.watermarks import MIN_WATERMARK_MS, WATERMARK


@dataclass(frozen=True)
class GapWindowSessionizer(Consumer):
    """Builds gap-based sessions with no allowed lateness. Each is emitted once and never reopened.

    A row is late only once its own window, one gap long, has closed. A row with a smaller delay
    may arrive after the adjacent session was emitted, in which case it starts a new session.

    A row thus extends the preceding session only if both its event time *and* its watermark on
    arrival are less than one gap past that session's last row. Equivalently, a session ends at a
    row if every later row has an event time or watermark at least one gap past it.
    """

    order: EventOrder
    rule: GapRule
    item: Column
    order_by: Sequence[str]

    waits_for_watermark = False

    def is_late(self) -> Column:
        return col(TIME) + self.rule.gap() <= col(WATERMARK)

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        df = step.with_state("windows", df)
        keys = self.order.keys
        gap = self.rule.gap()
        end_time = when(col("_is_end"), col(TIME))
        labelled_df = (
            Timeline.balanced(df, keys, self.order.sort_columns)
            .running(_reach=AFTER.min(greatest(TIME, WATERMARK)))
            .with_columns(_is_end=coalesce(col("_reach") >= col(TIME) + gap, lit(True)))
            .then_by("_is_end")
            .running(_next_end=AFTER.min(end_time))
            .rows()
            .select(*df.columns, coalesce(end_time, "_next_end").alias("_end"))
        )
        closed_df = step.keep_until(
            "windows", labelled_df, col("_end") + gap <= watermark_ms
        )
        sessions_df = _collect_session_lists(
            closed_df, keys, "_end", self.item, self.order_by
        )
        step.append(SESSIONS_TABLE, sessions_df.drop("_end"))


@dataclass(frozen=True)
class PerRowFlushSessionizer(Consumer):
    """Applies the flush rule with a per-row watermark and numbers each flush with `flush_no`.

    Before each row, the key's buffer is flushed if it is *armed* (contains a marker) and all its
    rows are *stale* (at least one gap behind the watermark). The row is then added to the buffer,
    regardless of lateness.

    Flushed rows stay stale, so the staleness check can cover all preceding rows, independent of
    earlier flushes. This leaves two cases for a slice of arrivals that share a watermark. If a
    non-stale row precedes the slice, nothing is flushed. Otherwise the buffer is flushed at the
    start of the slice if armed, and after every marker up to the slice's first non-stale row. One
    aggregate row per slice determines which case applies.

    A buffer left open by earlier batches is represented by one row with its maximum event time.
    """

    order: EventOrder
    rule: FlushRule
    item: Column
    arrival: str = "arrival_ts"

    waits_for_watermark = False
    accepts_late_rows = True

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        keys = self.order.keys
        buffers = SessionBufferState(step, self.order.keys)
        timeline = self._slices(df, step.number, buffers.affected(df, watermark_ms))
        flush_no = col("_first_buffer") + col("_starts_stale") * col(
            "_stale_markers_before"
        )
        labelled_df = timeline.attach(self._buffers(timeline, watermark_ms)).rows()
        label_cols = [
            "_marker",
            "_n_before",
            "_n_flushes",
            SINCE,
            flush_no.alias("flush_no"),
        ]
        labelled_df = materialize(labelled_df.select(*df.columns, *label_cols))
        is_flushed = col("flush_no") < col("_n_flushes")
        summaries_df, _, released_df = buffers.update(
            self._per_key(labelled_df, is_flushed)
        )

        new_rows_df = labelled_df.where(col("_n_before").isNull())
        buffers.hold(new_rows_df.where(~is_flushed).select(*df.columns))
        flushed_df = new_rows_df.where(is_flushed).select(*df.columns, "flush_no")
        if released_df is not None:
            flushed_df = flushed_df.unionByName(
                released_df.withColumn("flush_no", lit(0))
            )
        sessions_df = (
            _collect_session_lists(
                flushed_df, keys, "flush_no", self.item, self.order.sort_columns
            )
            .join(summaries_df.select(KEY, "_n_before"), struct(*keys) == col(KEY))
            .withColumn("flush_no", col("flush_no") + col("_n_before"))
        )
        step.append(SESSIONS_TABLE, sessions_df.drop(KEY, "_n_before"))

    def _per_key(self, labelled_df: DataFrame, is_flushed: Column) -> DataFrame:
        """Summarize each key's open buffer and its flush counts before and after this step."""
        last_ms, is_armed = (
            F.max(when(~is_flushed, col(name))) for name in (TIME, "_marker")
        )
        n_prior_flushes = zeroifnull(F.max("_n_before"))
        return labelled_df.groupBy(struct(*self.order.keys).alias(KEY)).agg(
            last_ms.alias(TIME),
            is_armed.alias("_marker"),
            when(is_armed, last_ms + self.rule.gap()).alias(DUE),
            F.min(when(~is_flushed, col(SINCE))).alias(SINCE),
            F.min(when(is_flushed, col(SINCE))).alias(ENDED_SINCE),
            n_prior_flushes.alias("_n_before"),
            (n_prior_flushes + F.max("_n_flushes")).alias("_count"),
        )

    def _slices(
        self, df: DataFrame, step_no: int, summaries_df: DataFrame | None
    ) -> Timeline:
        """Slice the arrivals, then flag and count markers before each slice's first non-stale row."""
        arrivals_df = df.withColumns(
            {
                "_arrival": unix_micros(self.arrival),
                "_marker": self.rule.is_marker(),
                "_n_before": lit(None).cast("bigint"),
                SINCE: lit(step_no),
            }
        )
        if summaries_df is not None:
            summaries_df = summaries_df.select(
                *(KEY, TIME, "_marker", SINCE),
                col("_count").alias("_n_before"),
                lit(MIN_WATERMARK_MS).alias(WATERMARK),
            )
        sort_cols = ["_arrival", *self.order.ties]
        timeline = Timeline.balanced(arrivals_df, self.order.keys, sort_cols, SLICE_US)
        timeline = timeline.led_by(summaries_df).split_at(WATERMARK)
        preceding = BEFORE.window(timeline.slice_id, sort_cols)
        max_time = greatest(TIME, F.max(TIME).over(preceding))
        is_stale_marker = col("_marker") & (
            max_time + self.rule.gap() <= col(WATERMARK)
        )
        flagged = timeline.with_columns(_stale_marker=is_stale_marker)
        return flagged.with_columns(
            _stale_markers_before=count_if("_stale_marker").over(preceding)
        )

    def _buffers(self, timeline: Timeline, watermark_ms: int) -> DataFrame:
        """Compute, per slice, the buffer index of its first row and its key's flush count."""
        slices_df = timeline.summarize(
            watermark=F.max(WATERMARK),
            stale_at=F.max(col(TIME) + self.rule.gap()),
            markers=count_if("_marker"),
            stale_markers=count_if("_stale_marker"),
        )
        preceding = BEFORE.window([KEY], [SLICE])
        overall = OVERALL.window([KEY], [SLICE])
        follows_fresh_row = F.max("stale_at").over(preceding) > col("watermark")
        starts_stale = col("_starts_stale")
        inner_flushes = starts_stale * col("stale_markers")
        armed_after = when(col("markers") > inner_flushes, 1).when(starts_stale == 1, 0)
        armed_before = coalesce(
            last(armed_after, ignorenulls=True).over(preceding), lit(0)
        )
        entry_flush = starts_stale * col("finds_armed")
        prior_flushes = coalesce(
            F.sum(entry_flush + inner_flushes).over(preceding), lit(0)
        )
        armed_at_end = max_by(coalesce(armed_after, "finds_armed"), SLICE).over(overall)
        final_flush = when(
            F.max("stale_at").over(overall) <= watermark_ms, armed_at_end
        ).otherwise(0)
        return (
            slices_df.withColumn(
                "_starts_stale", when(follows_fresh_row, 0).otherwise(1)
            )
            .withColumn("finds_armed", armed_before)
            .select(
                *timeline.slice_id,
                starts_stale,
                (prior_flushes + entry_flush).alias("_first_buffer"),
                (F.sum(entry_flush + inner_flushes).over(overall) + final_flush).alias(
                    "_n_flushes"
                ),
            )
        )


def _collect_session_lists(
    df: DataFrame,
    keys: Sequence[str],
    session_col: str,
    item: Column,
    order_by: Sequence[str],
) -> DataFrame:
    item_field = df.select(item).schema[0]
    sessions_df = df.groupBy(session_col, *keys).agg(
        F.min(TIME).alias("first_ms"),
        F.max(TIME).alias("last_ms"),
        count("*").alias("n_events"),
        collect_sorted(item, order_by, is_orderable(item_field.dataType)).alias(
            item_field.name
        ),
    )
    return sessions_df.select(
        *keys, session_col, "first_ms", "last_ms", "n_events", item_field.name
    )
