"""A session stream that logs metrics for each watermark announcement to the `releases` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    greatest,
    least,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from seriate.functions.times import MINUTE_MS
from seriate.journal import Step
from seriate.operators.audit import total
from seriate.operators.lookups import with_suffix_min
from seriate.order import TIME
from seriate.sources.folders import Folder, materialize
from seriate.streaming.runner import OrderedStream
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions
from seriate.streaming.watermarks import (
    ANNOUNCED_WATERMARK,
    MAX_WATERMARK_MS,
    MIN_WATERMARK_MS,
    WATERMARK,
    Announced,
)

RELEASES_TABLE = "releases"

_COUNT_COLUMNS = ("n_arrived", "n_dropped", "n_sessions", "n_emitted")
_SCHEMA = """
    announced_ts timestamp, watermark_ms bigint, n_arrived bigint, n_dropped bigint,
    n_sessions bigint, n_emitted bigint, n_buffered bigint
"""


class ReleaseLogWriter(OrderedStream):
    """Writes one log row per announcement timestamp, along with the sessions it releases.

    Each log row records the resulting watermark and counts the rows received and dropped since the
    previous announcement, the sessions and rows emitted, and the rows still buffered. The consumer
    must write one row per session, with `last_ms` and `n_events` columns.
    """

    def __init__(
        self,
        folder: Folder,
        consumer: CloseSessions,
        watermark: Announced,
        columns: Sequence[str],
    ):
        columns_with_arrival = list(dict.fromkeys([*columns, watermark.arrival]))
        super().__init__(folder, consumer, watermark, columns_with_arrival)

    def releases(self) -> DataFrame:
        """Return the release log written so far."""
        empty_df = self.journal.folder.spark.createDataFrame([], _SCHEMA)
        return self.journal.table(RELEASES_TABLE, like=empty_df)

    def catch_up(self, stream_df: DataFrame, input_ended: bool = False) -> None:
        """Process and log all available announcements. The end-of-input flush is not logged."""
        super().catch_up(stream_df)
        if input_ended:
            super().catch_up(stream_df, input_ended)

    def _advance(self, step: Step, batch_df: DataFrame) -> None:
        outline_df = materialize(self._watermark.outline(batch_df))
        arrivals_df = self._admit(step, batch_df, outline=outline_df).where(
            col(TIME).isNotNull()
        )
        self._release(step, like=batch_df.drop(ANNOUNCED_WATERMARK))

        # Counts accumulated after the latest announcement carry over to the next one.
        previous = step.facts.get("log", {"at": None, WATERMARK: None, "n_buffered": 0})
        counts_df = materialize(
            self._tallies(step, self._moments(outline_df, previous), arrivals_df)
        )
        # The unpartitioned windows process only one row per announcement in this batch.
        window = Window.orderBy(asc_nulls_last("at"))
        is_first = row_number().over(window) == 1
        adjusted_counts = {
            n: col(n) + when(is_first, previous.get(n, 0)).otherwise(0)
            for n in _COUNT_COLUMNS
        }
        buffer_delta = F.sum(expr("n_arrived - n_dropped - n_emitted")).over(window)
        log_df = counts_df.withColumns(adjusted_counts).withColumn(
            "n_buffered", previous["n_buffered"] + buffer_delta
        )

        announced_ts = timestamp_micros("at").alias("announced_ts")
        releases_df = log_df.dropna(subset="at").select(
            announced_ts, WATERMARK, *_COUNT_COLUMNS, "n_buffered"
        )
        step.append(RELEASES_TABLE, releases_df)
        for row in reversed(log_df.orderBy(desc_nulls_first("at")).take(2)):
            if row["at"] is None:
                previous = previous | {name: row[name] for name in _COUNT_COLUMNS}
            else:
                previous = {name: row[name] for name in ("at", WATERMARK, "n_buffered")}
        step.facts["log"] = previous

    def _moments(self, outline_df: DataFrame, previous: dict) -> DataFrame:
        """Return new announcement times (`at`, epoch microseconds) and the watermark after each."""
        announcements_df = outline_df.dropna(subset="value")
        running_max = greatest(
            F.max("value").over(Window.orderBy("at")), lit(previous[WATERMARK])
        )
        is_new = coalesce(col("at") > previous["at"], lit(True))
        return materialize(
            announcements_df.select("at", running_max.alias(WATERMARK)).where(is_new)
        )

    def _tallies(
        self, step: Step, announcements_df: DataFrame, arrivals_df: DataFrame
    ) -> DataFrame:
        """Aggregate counts per announcement. Counts after the latest one have a null `at`."""
        lookup_df = announcements_df.select("at", col("at").alias("value"))
        after_arrival_us = unix_micros(self._watermark.arrival) + 1
        entries_df = with_suffix_min(
            arrivals_df, "at", after_arrival_us, lookup_df, 1000 * MINUTE_MS
        ).select(
            "at",
            lit(1).alias("n_arrived"),
            col("_is_late").cast("int").alias("n_dropped"),
        )
        template_df = announcements_df.select(
            col("at").alias("last_ms"), col("at").alias("n_events")
        )
        closed_df = step.written(SESSIONS_TABLE, like=template_df)
        clamped_watermark = least(
            greatest(WATERMARK, lit(MIN_WATERMARK_MS)), lit(MAX_WATERMARK_MS)
        )
        watermarks_df = announcements_df.select(
            clamped_watermark.alias("at"), col("at").alias("value")
        )
        end_ms = col("last_ms") + self._consumer.rule.gap()
        released_df = with_suffix_min(
            closed_df, "at", end_ms, watermarks_df, MINUTE_MS
        ).select("at", lit(1).alias("n_sessions"), col("n_events").alias("n_emitted"))
        for other_df in released_df, announcements_df:
            entries_df = entries_df.unionByName(other_df, allowMissingColumns=True)
        counts = (total(name).alias(name) for name in _COUNT_COLUMNS)
        return entries_df.groupBy("at").agg(F.max(WATERMARK).alias(WATERMARK), *counts)
