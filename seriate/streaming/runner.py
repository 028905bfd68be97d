"""Streaming jobs that store their state in tables and run each micro-batch as a batch job.

Spark's state store processes each key in a single task and, for custom logic, one Python call at a
time. That suits small state, but not a reorder buffer where one key may hold a third of the rows.
Here the buffer is Parquet and every batch runs the same sliced operators as a backfill, so hot
keys are distributed across the cluster and payloads never leave the JVM.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from seriate.journal import Journal, Step
from seriate.order import TIME, forbid_columns, forbid_reserved_columns, require_columns
from seriate.sources.folders import Folder
from seriate.streaming.watermarks import (
    ANNOUNCED_WATERMARK,
    MAX_WATERMARK_MS,
    END_OF_INPUT_WATERMARK,
    MIN_WATERMARK_MS,
    WATERMARK,
    Watermark,
)

LATE_TABLE = "late"
QUARANTINE_TABLE = "quarantine"

logger = logging.getLogger(__name__)


def start_journaled_query(
    stream_df: DataFrame,
    journal: Journal,
    process_batch: Callable[[Step, DataFrame], None],
    **trigger,
) -> StreamingQuery:
    """Run `process_batch` exactly once per micro-batch, even if Spark replays one on restart."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= journal.facts.get("batch_id", -1):
            # Spark's built-in stateful operators only commit when their output is read.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with journal.step(f"batch={batch_id:08d}") as step:
            step.facts["batch_id"] = batch_id
            process_batch(step, batch_df)

    checkpoint = journal.folder / "checkpoint"
    if "batch_id" in journal.facts and not checkpoint.exists():
        raise ValueError(
            f"{checkpoint.path} is gone, so new batches would be taken for old ones"
        )
    writer = stream_df.writeStream.foreachBatch(process_batch_once)
    writer = writer.option("checkpointLocation", checkpoint.path)
    return (writer.trigger(**trigger) if trigger else writer).start()


class Consumer(ABC):
    """Processes the rows of an `OrderedStream`. Its `repr` should include all of its settings."""

    waits_for_watermark: ClassVar[bool] = True
    """If true, each call receives the rows between the previous watermark and the new one, so calls
    are ordered by event time. If false, each call receives all rows that have arrived."""

    accepts_late_rows: ClassVar[bool] = False

    def is_late(self) -> Column:
        """Return a predicate matching rows that arrived too late to be consumed."""
        return lit(False) if self.accepts_late_rows else col(TIME) <= col(WATERMARK)

    @abstractmethod
    def consume(self, step: Step, df: DataFrame, watermark_ms: int) -> None:
        """Append finalized results to the step's tables and save the rest as state."""


class OrderedStream:
    """Buffers a stream until its watermark advances, then passes the rows to a consumer.

    The stream must have a `t_ms` column. Rows with a null time are routed to the `quarantine` table
    and late rows to `late`; both are counted and keep all their columns. For all other rows,
    `columns` are written to the buffer once and not rewritten while they wait for the watermark.
    """

    def __init__(
        self,
        folder: Folder,
        consumer: Consumer,
        watermark: Watermark = END_OF_INPUT_WATERMARK,
        columns: Sequence[str] | None = None,
    ):
        self.journal = Journal(folder, settings=f"{consumer}, {watermark}, {columns=}")
        self._consumer = consumer
        self._watermark = watermark
        self._columns = columns and [*columns, WATERMARK]

    @property
    def n_late(self) -> int:
        """The number of rows dropped as late across all runs."""
        return self.journal.facts.get(LATE_TABLE, 0)

    def backfill(self, history_df: DataFrame, cutoff_ms: int) -> None:
        """Consume all rows before `cutoff_ms` in one batch, as the first step in a new folder.

        The stream then resumes at the cutoff from the resulting state. Repeating the call is a
        no-op.
        """
        if WATERMARK in self.journal.facts:
            if self.journal.facts.get("cut_ms") != cutoff_ms:
                raise ValueError(
                    f"{self.journal.folder.path} did not start at {cutoff_ms}"
                )
            return
        with self.journal.step("batch=backfill") as step:
            self._consumer.consume(step, self._as_buffered(history_df), cutoff_ms)
            step.facts.update(
                {
                    "cut_ms": cutoff_ms,
                    WATERMARK: cutoff_ms - 1,
                    "released_ms": cutoff_ms - 1,
                }
            )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        return start_journaled_query(
            self._opened(stream_df), self.journal, self._advance, **trigger
        )

    def catch_up(self, stream_df: DataFrame, input_ended: bool = False) -> None:
        """Process all available data, then stop.

        If `input_ended` is set, the watermark then advances to infinity, flushing the buffer.
        """
        process_batch = self._admit if input_ended else self._advance
        query = start_journaled_query(
            self._opened(stream_df), self.journal, process_batch, availableNow=True
        )
        query.awaitTermination()
        if input_ended and self.journal.facts.get("released_ms") != MAX_WATERMARK_MS:
            with self.journal.step("batch=end") as step:
                step.facts[WATERMARK] = MAX_WATERMARK_MS
                self._release(step, like=_no_rows(stream_df))
            if self.n_late:
                logger.warning(
                    "%d late rows are in %s",
                    self.n_late,
                    (step.folder / LATE_TABLE).path,
                )

    def create_tables(self, stream_df: DataFrame) -> None:
        """Create empty output tables so they can be read before any rows have been released."""
        if "released_ms" not in self.journal.facts:
            with self.journal.step("batch=start") as step:
                self._consumer.consume(
                    step, self._as_buffered(_no_rows(stream_df)), MIN_WATERMARK_MS
                )
                step.facts["released_ms"] = MIN_WATERMARK_MS

    def _opened(self, stream_df: DataFrame) -> DataFrame:
        require_columns(stream_df, [TIME])
        forbid_columns(stream_df, [WATERMARK])
        forbid_reserved_columns(stream_df)
        return self._watermark.with_announcements(stream_df)

    def _advance(self, step: Step, batch_df: DataFrame) -> None:
        self._admit(step, batch_df)
        self._release(step, like=batch_df.drop(ANNOUNCED_WATERMARK))

    def _admit(
        self, step: Step, batch_df: DataFrame, **stamp_kwargs: DataFrame
    ) -> DataFrame:
        """Buffer a batch, route rejected rows to their tables and advance the watermark.

        The batch is evaluated once: rejected rows are written with the rest and copied from there.
        Returns the written rows, with `_is_late`. `stamp_kwargs` are passed to `Watermark.stamp`.
        """
        current_ms = step.facts.get(WATERMARK, MIN_WATERMARK_MS)
        if current_ms == MAX_WATERMARK_MS:
            raise ValueError(
                f"the input of {step.folder.path} has been declared to have ended"
            )
        watermarked_df = self._watermark.stamp(batch_df, current_ms, **stamp_kwargs)
        is_data_row = col(ANNOUNCED_WATERMARK).isNull()
        all_columns = watermarked_df.drop(ANNOUNCED_WATERMARK).columns
        reject_conditions = {
            QUARANTINE_TABLE: col(TIME).isNull(),
            LATE_TABLE: col("_is_late"),
        }
        observation = Observation()
        observed_df = watermarked_df.withColumn(
            "_is_late", self._consumer.is_late()
        ).observe(
            observation,
            greatest(self._watermark.reached(), lit(current_ms)).alias("reached_ms"),
            coalesce(F.max(TIME), lit(MIN_WATERMARK_MS)).alias("newest_ms"),
            *(
                count_if(is_data_row & condition).alias(table)
                for table, condition in reject_conditions.items()
            ),
        )
        unused_columns = [
            name for name in all_columns if name not in (self._columns or all_columns)
        ]
        is_rejected = (
            reject_conditions[QUARANTINE_TABLE] | reject_conditions[LATE_TABLE]
        )
        masked_columns = {name: when(is_rejected, col(name)) for name in unused_columns}
        partition = f"buffer={step.facts['batch_id']}"
        written_df = step.keep(
            partition,
            observed_df.where(is_data_row)
            .withColumns(masked_columns)
            .drop(ANNOUNCED_WATERMARK),
        )
        metrics = observation.get
        step.facts[WATERMARK] = min(metrics["reached_ms"], MAX_WATERMARK_MS - 1)
        step.facts.setdefault("newest_ms", {})[partition] = metrics["newest_ms"]
        for table, condition in reject_conditions.items():
            if metrics[table]:
                step.append(table, written_df.where(condition).select(*all_columns))
                step.facts[table] = step.facts.get(table, 0) + metrics[table]
        return written_df

    def _release(self, step: Step, like: DataFrame) -> None:
        """Pass ready rows to the consumer and drop fully consumed buffer partitions."""
        released_ms = step.facts.get("released_ms", MIN_WATERMARK_MS)
        watermark_ms = step.facts[WATERMARK]
        if watermark_ms == released_ms:
            return
        max_ms_by_partition = step.facts.get("newest_ms", {})
        after_ms, through_ms = released_ms, watermark_ms
        if not self._consumer.waits_for_watermark:
            after_ms, through_ms = MIN_WATERMARK_MS, MAX_WATERMARK_MS
        ready_df = self._as_buffered(like).limit(0)
        if max_ms_by_partition:
            is_ready = ~col("_is_late") & col(TIME).between(after_ms + 1, through_ms)
            ready_df = (
                step.state(*max_ms_by_partition)
                .where(is_ready)
                .select(*ready_df.columns)
            )
        self._consumer.consume(step, ready_df, watermark_ms)
        step.facts["released_ms"] = watermark_ms
        for partition in [
            partition
            for partition, max_ms in max_ms_by_partition.items()
            if max_ms <= through_ms
        ]:
            step.drop(partition)
            del max_ms_by_partition[partition]

    def _as_buffered(self, df: DataFrame) -> DataFrame:
        """Convert rows to the buffer schema, as if they had arrived before any watermark."""
        return END_OF_INPUT_WATERMARK.stamp(df, MIN_WATERMARK_MS).select(
            self._columns or "*"
        )


def _no_rows(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
