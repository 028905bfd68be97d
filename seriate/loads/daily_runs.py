"""Sessionize in one batch run per event day, carrying open sessions' rows over to the next run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from seriate.functions.times import DAY_MS, day_start_ms
from seriate.journal import Journal
from seriate.loads.days import register_load
from seriate.operators.audit import total
from seriate.sources.folders import Folder
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions

RUNS_TABLE = "runs"

_RUN_SCHEMA = (
    "run_day date, n_new bigint, n_sessions bigint, n_emitted bigint, n_carried bigint"
)


class DailyRuns:
    """Daily batch job that writes the sessions ending on each day to `<folder>/sessions/day=...`.

    Each run calls the streaming consumer with the end of the day as its watermark, so batch and
    streaming produce the same sessions. The consumer must write one row per session.
    """

    def __init__(self, folder: Folder, consumer: CloseSessions):
        self.journal = Journal(folder, settings=repr(consumer))
        self._consumer = consumer

    def run(self, day: date, df: DataFrame) -> None:
        """Process the timestamped rows for `day`. Days must be run in chronological order.

        Rerunning a completed day is a no-op, or raises `ValueError` if its rows have changed.
        """
        loads = register_load(self.journal, day, df)
        if loads is None:
            return
        if day.isoformat() < max(loads):
            raise ValueError(f"can't run {day} after {max(loads)}")
        with self.journal.step(f"day={day}") as step:
            step.facts["loads"] = loads
            self._consumer.consume(step, df, day_start_ms(day) + DAY_MS - 1)
            carryover_df = self._consumer.open_rows(step)
            step.append(
                RUNS_TABLE,
                _compute_run_stats(day, df, step.written(SESSIONS_TABLE), carryover_df),
            )

    def runs(self) -> DataFrame:
        """Return each run's counts of new rows, sessions, emitted rows and carried-over rows."""
        if self.journal.has_table(RUNS_TABLE):
            return self.journal.table(RUNS_TABLE)
        return self.journal.folder.spark.createDataFrame([], _RUN_SCHEMA)


def _compute_run_stats(
    day: date, input_df: DataFrame, sessions: DataFrame, carryover_df: DataFrame
) -> DataFrame:
    """Count a run's input and outputs, each from its own files."""
    combined_df = (
        sessions.select(col("n_events").alias("emitted"))
        .unionByName(input_df.select(lit(1).alias("new")), allowMissingColumns=True)
        .unionByName(
            carryover_df.select(lit(1).alias("carried")), allowMissingColumns=True
        )
    )
    return combined_df.agg(
        lit(day).alias("run_day"),
        count("new").alias("n_new"),
        count("emitted").alias("n_sessions"),
        total("emitted").alias("n_emitted"),
        count("carried").alias("n_carried"),
    )
