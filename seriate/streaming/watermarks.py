"""Watermark strategies for streams.

A watermark asserts that all events up to that time have been delivered. Rows are buffered until it
reaches them and are then ordered. A row that arrives at or behind the watermark is late.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from seriate.functions.times import MINUTE_MS, floor_to, require_duration
from seriate.operators.lookups import with_prefix_max
from seriate.order import TIME

WATERMARK = "watermark_ms"
"""The column that holds the watermark in effect when a row arrived."""

ANNOUNCED_WATERMARK = "_claim"
"""The column that holds the watermark of announcement rows, which are unioned with data rows."""

# Sentinels for negative and positive infinity, with headroom to add a gap without overflow.
MIN_WATERMARK_MS = -(2**62)
MAX_WATERMARK_MS = 2**62

_MINUTE_US = 1000 * MINUTE_MS


@dataclass(frozen=True)
class Watermark:
    """Base strategy that does not advance until the input ends. Subclasses advance it earlier."""

    def with_announcements(self, stream_df: DataFrame) -> DataFrame:
        """Add the `ANNOUNCED_WATERMARK` column, which is null for data rows."""
        return stream_df.withColumn(ANNOUNCED_WATERMARK, lit(None).cast("bigint"))

    def stamp(self, batch_df: DataFrame, current_ms: int) -> DataFrame:
        """Add a per-row watermark, given the stream's watermark before the batch."""
        return batch_df.withColumn(WATERMARK, lit(current_ms).cast("bigint"))

    def reached(self) -> Column:
        """Return an aggregate expression for how far the watermark may advance after a batch."""
        return F.max(WATERMARK)


END_OF_INPUT_WATERMARK = Watermark()


@dataclass(frozen=True)
class Trailing(Watermark):
    """Lags the maximum event time by `delay_ms`, advancing between batches."""

    delay_ms: int

    def __post_init__(self) -> None:
        require_duration("delay_ms", self.delay_ms, least=0)

    def reached(self) -> Column:
        return F.max(TIME) - self.delay_ms


@dataclass(frozen=True)
class Announced(Watermark):
    """A watermark set by the source through `log`, a stream of (`announced_ts`, `watermark_ms`).

    Announcements are read with the data, so an announcement alone triggers a batch and releases the
    rows it covers. A row's watermark is the maximum announced as of its arrival time. Lateness is
    therefore independent of batch boundaries, unless one stream is read ahead of the other.
    """

    log: DataFrame = field(repr=False)
    arrival: str = "arrival_ts"

    def with_announcements(self, stream_df: DataFrame) -> DataFrame:
        if not self.log.isStreaming:
            raise ValueError("the log of announcements must be a stream, like the rows")
        announcements_df = self.log.select(
            col("announced_ts").alias(self.arrival),
            col("watermark_ms").alias(ANNOUNCED_WATERMARK),
        )
        return stream_df.unionByName(
            announcements_df.dropna(), allowMissingColumns=True
        )

    def outline(self, batch_df: DataFrame) -> DataFrame:
        """Return the maximum announced watermark (`value`) per time `at` (epoch µs), in one pass.

        The start of every minute in which rows arrived is also included, possibly with a null value.
        """
        arrival_us = unix_micros(self.arrival)
        timestamp_us = when(
            col(ANNOUNCED_WATERMARK).isNull(), floor_to(arrival_us, _MINUTE_US)
        ).otherwise(arrival_us)
        timestamped_df = batch_df.where(arrival_us.isNotNull())
        return timestamped_df.groupBy(timestamp_us.alias("at")).agg(
            F.max(ANNOUNCED_WATERMARK).alias("value")
        )

    def stamp(
        self, batch_df: DataFrame, current_ms: int, outline: DataFrame | None = None
    ) -> DataFrame:
        """Add a per-row watermark, reusing the batch's precomputed `outline` if provided."""
        outline_df = self.outline(batch_df) if outline is None else outline
        arrival_us = unix_micros(self.arrival)
        watermarked_df = with_prefix_max(
            batch_df, WATERMARK, arrival_us, outline_df, _MINUTE_US, covered=True
        )
        return watermarked_df.withColumn(
            WATERMARK, greatest(WATERMARK, lit(current_ms))
        )
