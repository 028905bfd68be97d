"""Low-latency sessionization using Spark's native watermark, state store and event-time timeouts.

The work is split across two queries to keep rows and payloads out of the state store:

1. The ingestion query writes each batch's rows once and aggregates them into one *span* per key
   and time slice (one gap wide). Rows at or behind the watermark go to `intake/late` instead.
2. The closing query reads only the spans, whose timestamps propagate the input's watermark. It
   finds the sessions closed by that watermark, fetches their rows and appends them to `sessions`.
   The gap rule uses a session window; the other rules need a per-key timeout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    session_window,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from seriate.forms import OutputFormat, Lists
from seriate.functions.times import require_duration
from seriate.journal import Journal, Step
from seriate.operators.tasks import SHUFFLE_TASKS_SETTING
from seriate.operators.timeline import KEY, SLICE, Timeline
from seriate.order import TIME, EventOrder
from seriate.rules import GapRule, SessionRule
from seriate.sources.folders import Folder, create_scratch_folder
from seriate.streaming.marker_timers import (
    CLOSED_SCHEMA,
    STATE_SCHEMA,
    MarkerTimeoutProcessor,
)
from seriate.streaming.runner import LATE_TABLE, start_journaled_query
from seriate.streaming.sessions import SESSIONS_TABLE

_ROWS, _SPANS = "rows", "spans"
_SPAN_ID = ["_batch", "_span"]

logger = logging.getLogger(__name__)


class LiveSessions:
    """Sessionizes a stream by any rule, with a watermark `delay_ms` behind the maximum event time.

    A row is dropped if its event time is at or behind the watermark from previous batches. As in
    Spark, the watermark starts at the epoch. A session is written as soon as the watermark is one
    gap past its last row. The stream is unbounded, so open sessions remain in the state store.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        order: EventOrder,
        rule: SessionRule,
        delay_ms: int,
        form: OutputFormat = Lists(),
    ):
        require_duration("gap_ms", rule.gap_ms)
        require_duration("delay_ms", delay_ms, least=0)
        self._order = order
        self._rule = rule
        self._delay_ms = delay_ms
        self._form = form
        self._stream = order.timed(stream_df)
        self._no_rows = folder.spark.createDataFrame([], self._stream.schema).limit(0)
        settings = f"{order}, {rule}, {form}, {delay_ms=}"
        self._intake = Journal(folder / "intake", settings)
        self._output = Journal(folder, settings)

    @property
    def n_late(self) -> int:
        """The number of late rows dropped across all runs."""
        return self._intake.facts.get(LATE_TABLE, 0)

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start both queries. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        return [self._start_intake(trigger), self._start_closing(trigger)]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start_intake({"availableNow": True}).awaitTermination()
        self._start_closing({"availableNow": True}).awaitTermination()

    def sessions(self) -> DataFrame:
        """Return the sessions written so far, with the same schema as a backfill result."""
        return self._output.table(SESSIONS_TABLE, like=self._shaped(self._no_rows))

    def _start_intake(self, trigger: dict) -> StreamingQuery:
        return start_journaled_query(
            self._stream, self._intake, self._take_in, **trigger
        )

    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        watermark_ms = step.facts.get("watermark_ms", 0)
        is_late = col(TIME) <= watermark_ms
        observation = Observation()
        next_watermark_ms = greatest(F.max(TIME) - self._delay_ms, lit(watermark_ms))
        metrics = next_watermark_ms.alias("reached_ms"), count_if(is_late).alias(
            "n_late"
        )
        observed_df = batch_df.observe(observation, *metrics)
        on_time_df = step.append(
            _ROWS, observed_df.where(~is_late).withColumn("_batch", lit(step.label))
        )
        step.append(_SPANS, self._spans(on_time_df))
        step.facts["watermark_ms"] = observation.get["reached_ms"]
        if n_late := observation.get["n_late"]:
            step.append(LATE_TABLE, batch_df.where(is_late))
            step.facts[LATE_TABLE] = step.facts.get(LATE_TABLE, 0) + n_late
            logger.warning(
                "dropped %d late rows into %s", n_late, (step.folder / LATE_TABLE).path
            )

    def _slices(self, df: DataFrame) -> Timeline:
        return Timeline.by_width(df, self._order.keys, [TIME], self._rule.gap_ms)

    def _spans(self, df: DataFrame) -> DataFrame:
        spans_df = self._slices(
            df.withColumn("_marker", self._rule.is_marker())
        ).summarize(
            _first=F.min(TIME),
            _last=F.max(TIME),
            _marker=bool_or("_marker"),
            _batch=first("_batch"),
        )
        return spans_df.withColumn("_span", monotonically_increasing_id())

    def _start_closing(self, trigger: dict) -> StreamingQuery:
        schema = self._spans(self._no_rows.withColumn("_batch", lit(""))).schema
        spans_df = (self._intake.folder / _SPANS).follow(schema)
        delay = f"{self._delay_ms} milliseconds"
        if isinstance(self._rule, GapRule):
            closed_df = _close_spans_by_window(spans_df, delay, self._rule.gap_ms)
        else:
            closed_df = _close_spans_by_timeout(
                spans_df, delay, MarkerTimeoutProcessor(self._rule)
            )
        with _limit_state_partitions(spans_df.sparkSession):
            return start_journaled_query(
                closed_df, self._output, self._write_sessions, **trigger
            )

    def _write_sessions(self, step: Step, closed_df: DataFrame) -> None:
        """Write the sessions for the closed spans, reading only the batches that contain them."""
        closed_df = create_scratch_folder(step.folder.spark).store(closed_df)
        if batches := [
            row["_batch"] for row in closed_df.select("_batch").distinct().collect()
        ]:
            spans_df = self._intake.table(_SPANS, batches).join(
                closed_df, _SPAN_ID, "left_semi"
            )
            timeline = self._slices(self._intake.table(_ROWS, batches))
            events_df = timeline.sliced.join(
                spans_df, [SLICE, KEY, "_batch"], "left_semi"
            )
            step.append(
                SESSIONS_TABLE, self._shaped(timeline.unpack(events_df).drop("_batch"))
            )

    def _shaped(self, df: DataFrame) -> DataFrame:
        input_df = df if self._order.time == TIME else df.drop(TIME)
        return self._form.of(input_df, self._order, self._rule)


def _close_spans_by_window(spans_df: DataFrame, delay: str, gap_ms: int) -> DataFrame:
    endpoints_df = spans_df.withColumn(
        "_end", explode(array_distinct(array("_first", "_last")))
    )
    # Spark merges touching windows. Subtract a microsecond so rows exactly one gap apart split.
    window = session_window("_instant", f"{1000 * gap_ms - 1} microseconds")
    return (
        endpoints_df.withColumn("_instant", timestamp_millis("_end"))
        .withWatermark("_instant", delay)
        .groupBy(KEY, window)
        .agg(collect_set(struct(*_SPAN_ID)).alias("members"))
        .select(inline("members"))
    )


def _close_spans_by_timeout(
    spans_df: DataFrame, delay: str, processor: MarkerTimeoutProcessor
) -> DataFrame:
    keys = spans_df.schema[KEY].dataType.names
    event_time = timestamp_millis("_last").alias("_instant")
    return (
        spans_df.select(f"{KEY}.*", "_first", "_last", "_marker", *_SPAN_ID, event_time)
        .withWatermark("_instant", delay)
        .groupBy(*keys)
        .applyInPandasWithState(
            processor.update,
            CLOSED_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the default parallelism, unless already configured.

    This avoids committing 200 state stores per batch. A query captures the setting when it starts
    and keeps it for the lifetime of its checkpoint.
    """
    if spark.conf.get(SHUFFLE_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_TASKS_SETTING)
