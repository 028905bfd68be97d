"""Sessionize a stream and append each closed session exactly once to the `sessions` table.

Each batch processes its own rows plus one summary per affected open session. The rows of an open
session are written once and only read back in the batch that closes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from seriate.concurrency import run_concurrently
from seriate.forms import OutputFormat, Lists
from seriate.journal import Journal, Step
from seriate.operators.sessions import (
    EXTENT_COLUMNS,
    continue_sessions,
    summarize_sessions,
)
from seriate.operators.timeline import KEY
from seriate.order import TIME, EventOrder
from seriate.rules import FlushRule, GapRule, SessionRule
from seriate.streaming.carried import DUE, ENDED_SINCE, SINCE, SessionBufferState
from seriate.streaming.runner import Consumer
from seriate.streaming.watermarks import MAX_WATERMARK_MS, WATERMARK

SESSIONS_TABLE = "sessions"
DISCARDED_TABLE = "discarded"


@dataclass(frozen=True)
class CloseSessions(Consumer):
    """Closes a session, under any rule, once the watermark is one gap past its last row.

    The gap and marker rules consume rows in event-time order, so the result matches a backfill
    over the on-time rows. The flush rule consumes rows as they arrive, however late. Buffers that
    a marker rule discards after the idle timeout are logged in the `discarded` table.

    Sessions are written in the output format `form`, projected by the SQL expressions in `columns`.
    """

    order: EventOrder
    rule: SessionRule
    form: OutputFormat = Lists()
    columns: Sequence[str] = ("*",)

    @property
    def waits_for_watermark(self) -> bool:
        return not isinstance(self.rule, FlushRule)

    @property
    def accepts_late_rows(self) -> bool:
        return isinstance(self.rule, FlushRule)

    def open_rows(self, store: Journal | Step) -> DataFrame:
        """Return the consumed rows whose session is still open."""
        return SessionBufferState(store, self.order.keys).rows()

    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        df = df.drop(WATERMARK)
        buffers = SessionBufferState(step, self.order.keys)
        split_rows = partial(self._divide, df, buffers, step.number, watermark_ms)
        if watermark_ms < MAX_WATERMARK_MS:
            open_df, ended_df = split_rows()
            write_ended = partial(self._write, step, ended_df)
            run_concurrently(
                step.folder.spark, write_ended, lambda: buffers.hold(open_df)
            )
        elif isinstance(self.rule, GapRule) or self.rule.idle_ms is not None:
            self._write(step, buffers.along_with(df))
            buffers.clear(like=df)
        else:
            # Every session that can close does so now, so the write need not wait for the summaries.
            write_all = partial(self._write, step, buffers.along_with(df))
            run_concurrently(
                step.folder.spark, write_all, lambda: buffers.hold(split_rows()[0])
            )

    def _divide(
        self,
        df: DataFrame,
        buffers: SessionBufferState,
        step_number: int,
        watermark_ms: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Update summaries and return (new rows of open sessions, all rows of ended sessions)."""
        sessions_df = continue_sessions(
            df,
            replace(self.order, time=TIME),
            self.rule,
            buffers.affected(df, watermark_ms),
            **{SINCE: (F.min, lit(step_number)), "_own_gap": (F.max, self.rule.gap())},
        )
        _, open_sessions_df, released_df = buffers.update(
            self._per_key(sessions_df, watermark_ms)
        )
        starts_df = open_sessions_df.select(KEY, col("first_ms").alias("_first"))
        in_open_session = (struct(*self.order.keys) == col(KEY)) & (
            col(TIME) >= col("_first")
        )
        open_df, ended_df = (
            df.join(starts_df, in_open_session, how)
            for how in ("left_semi", "left_anti")
        )
        return open_df, (
            ended_df if released_df is None else ended_df.unionByName(released_df)
        )

    def _write(self, step: Step, ended_df: DataFrame) -> None:
        events_df = ended_df if self.order.time == TIME else ended_df.drop(TIME)
        sessions_df = self.form.of(events_df, self.order, self.rule)
        step.append(SESSIONS_TABLE, sessions_df.selectExpr(*self.columns))
        if self.rule.idle_ms is not None:
            discarded_df = summarize_sessions(events_df, self.order, self.rule).where(
                "n_markers = 0"
            )
            step.append(
                DISCARDED_TABLE, discarded_df.select(*self.order.keys, *EXTENT_COLUMNS)
            )

    def _per_key(self, sessions_df: DataFrame, watermark_ms: int) -> DataFrame:
        """Return each key's open session summary. Only a key's last session can remain open."""
        can_close = self.rule.can_close(col("n_markers"))
        timeout_ms = when(can_close, col("_own_gap")).otherwise(self.rule.idle_ms)
        has_ended = coalesce(col(DUE) <= watermark_ms, lit(False))
        summary_columns = [*EXTENT_COLUMNS, "n_markers", "_own_gap", SINCE, DUE]
        return (
            sessions_df.withColumn(DUE, col("last_ms") + timeout_ms)
            .groupBy(KEY)
            .agg(
                *(
                    F.max(when(~has_ended, col(name))).alias(name)
                    for name in summary_columns
                ),
                F.min(when(has_ended, col(SINCE))).alias(ENDED_SINCE),
            )
        )
