"""Skew-resistant window functions that distribute a key across tasks.

`Window.partitionBy(key)` sorts all rows of a key in a single task, which fails when one key holds
a third of the table. A `Timeline` splits each key into consecutive slices and runs three steps:

1. Aggregate each slice into one summary row. Spark pre-aggregates this before the shuffle.
2. Run the window over those summaries. Their number per key depends on the time range of the
   data (about 20,000 a week), not on the key's row count.
3. Join the result back and merge it with a window within each slice. The slices of a hot key are
   distributed across the whole cluster.

The input rows are shuffled once, by slice and key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    rand,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from seriate.functions.times import SECOND_MS, as_column, floor_div
from seriate.operators.tasks import SHUFFLE_TASKS_SETTING, spread, estimate_task_count
from seriate.sources.folders import materialize

KEY = "_key"
SLICE = "_slice"
SLICE_MS = 30 * SECOND_MS
SLICE_US = 1000 * SLICE_MS

SKEW_THRESHOLD_SETTING = "spark.seriate.crowdedSliceRows"
DEFAULT_SKEW_THRESHOLD = 100_000
_SAMPLES_PER_SKEWED_SLICE = 500
_RANGES_PER_SHARE = 4
_LEADING_SLICE = -(2**62)


class WindowFrame(Enum):
    """The window frame within a key: preceding rows, following rows or all rows."""

    BEFORE = "before"
    AFTER = "after"
    OVERALL = "overall"

    def sum(self, value: Column | str) -> RunningAggregate:
        """Sum `value` over the frame, returning 0 for an empty frame."""
        return RunningAggregate(self, as_column(value), F.sum, _null_safe_add)

    def count(self, condition: Column | str | None = None) -> RunningAggregate:
        """Count the rows in the frame, optionally only those matching `condition`."""
        return self.sum(
            lit(1) if condition is None else as_column(condition).cast("int")
        )

    def max(self, value: Column | str) -> RunningAggregate:
        return RunningAggregate(self, as_column(value), F.max, greatest)

    def min(self, value: Column | str) -> RunningAggregate:
        return RunningAggregate(self, as_column(value), F.min, least)

    def nearest(self, value: Column | str) -> RunningAggregate:
        """Return the nearest non-null value, like `lag` for `BEFORE` and `lead` for `AFTER`."""
        if self is WindowFrame.OVERALL:
            raise ValueError("nearest needs a direction")
        return RunningAggregate(self, as_column(value), _last_non_null, coalesce)

    def window(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        spec = Window.partitionBy(*partition_cols)
        if self is WindowFrame.OVERALL:
            return spec
        # Spark recomputes a following frame for every row, so use a preceding one in reverse order.
        direction = asc if self is WindowFrame.BEFORE else desc
        return spec.orderBy(*map(direction, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )


BEFORE = WindowFrame.BEFORE
AFTER = WindowFrame.AFTER
OVERALL = WindowFrame.OVERALL


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed by merging per-slice partial aggregates."""

    frame: WindowFrame
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the aggregate as a standard window function, for groups that fit in one task."""
        result = self.aggregate(self.value).over(
            self.frame.window(partition_cols, order_cols)
        )
        return self.merge(result, lit(None))

    def of_slice(self, order_cols: Sequence[str]) -> Column:
        """Return the partial aggregate that one slice contributes to rows in other slices."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        agg_func = min_by if self.frame is AFTER else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_cols)))


@dataclass(frozen=True)
class Timeline:
    """Keyed rows partitioned into slices whose numbers increase with `order`.

    In `sliced` the key columns are packed into one struct. Structs match on null fields, so joins
    and windows can share a shuffle, which a null-safe join on the original columns would not.
    `tasks` is the task count for a pending `spread` repartition, set only for large inputs.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int | None = None

    @classmethod
    def by_width(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        width: Column | int = SLICE_MS,
    ) -> Timeline:
        """Slice at multiples of `width` in the first order column, a non-null integer.

        This triggers no Spark job. It is sufficient when slices are only aggregated and joined,
        since adaptive execution splits skewed joins, or when that column is unique within a key,
        which limits a slice to `width` rows. Otherwise use `balanced`.
        """
        if df.isStreaming:
            raise ValueError(
                "this operator takes a table; use OrderedStream or LiveSessions"
            )
        # With a nullable slice column, Spark would filter one side of the join with the summaries
        # and could no longer reuse the upstream plan for both sides.
        sliced = df.withColumn(SLICE, coalesce(floor_div(order_cols[0], width), lit(0)))
        if keys:
            sliced = sliced.withColumn(KEY, struct(*keys)).drop(*keys)
        return cls(sliced, tuple(keys), tuple(order_cols))

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        width: Column | int = SLICE_MS,
        distinct: bool = False,
        shares: int | None = None,
    ) -> Timeline:
        """Slice by width, then split skewed slices that exceed one task's share of the rows.

        A stuck clock or heavy duplication can give any number of rows the same timestamp. One
        narrow scan detects this skew, and only the affected keys need a second sort. With
        `distinct`, rows are deduplicated in the shuffle that slicing already requires.
        The same scan estimates how many tasks that shuffle needs to bound the rows per task.

        Callers that load a slice into memory can request more `shares` than there are tasks.
        """
        timeline = cls.by_width(df, keys, order_cols, width)
        shares = shares or get_shuffle_partitions(df)
        n_rows, skewed_hashes = timeline._estimate(shares)
        n_tasks = estimate_task_count(df.sparkSession, n_rows)
        if distinct and not skewed_hashes:
            return timeline._holding(
                spread(timeline.sliced, n_tasks, timeline.slice_id).distinct()
            )
        timeline = replace(timeline, tasks=n_tasks)
        if not skewed_hashes:
            return timeline
        sliced = timeline.sliced.distinct() if distinct else timeline.sliced
        is_skewed = timeline._key_hash().isin(skewed_hashes)
        rebalanced = timeline._split_by_range(sliced.where(is_skewed), shares)
        return timeline._holding(sliced.where(~is_skewed).unionByName(rebalanced))

    @property
    def key_id(self) -> list[str]:
        """The columns of `sliced` that identify a key."""
        return [KEY] if self.keys else []

    @property
    def slice_id(self) -> list[str]:
        """The columns of `sliced` that identify a slice, slice number first for faster sorting."""
        return [SLICE, *self.key_id]

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame with the original key columns and no slice column."""
        return self.unpack(self.sliced)

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Expand the key struct of rows or summaries into the original key columns."""
        return packed.select(*(f"{KEY}.{name}" for name in self.keys), "*").drop(
            KEY, SLICE
        )

    def led_by(self, packed: DataFrame | None) -> Timeline:
        """Prepend `packed`, which must have at most one row per key, as a separate first slice."""
        if packed is None:
            return self
        leading = packed.withColumn(SLICE, lit(_LEADING_SLICE))
        return self._holding(self.sliced.unionByName(leading, allowMissingColumns=True))

    def where(self, condition: Column) -> Timeline:
        return self._holding(self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self._holding(self.sliced.withColumns(columns))

    def then_by(self, name: str) -> Timeline:
        """Append a tiebreaker, such as a computed column that distinguishes duplicate rows."""
        return replace(self, order=(*self.order, name))

    def split_at(self, name: str) -> Timeline:
        """Split slices wherever column `name` changes. It must be non-decreasing in sort order."""
        return self.with_columns(**{SLICE: struct(name, SLICE)})

    def spread(self) -> Timeline:
        """Repartition by slice ahead of a window operation, if `tasks` is set."""
        if not self.tasks:
            return self
        return replace(
            self, sliced=spread(self.sliced, self.tasks, self.slice_id), tasks=None
        )

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Aggregate each slice into one row."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.sliced.groupBy(*self.slice_id).agg(*agg_exprs)

    def attach(self, summaries: DataFrame) -> Timeline:
        """Join slice summaries to the rows. They grow with the data, so avoid a broadcast join."""
        return self._holding(self.sliced.join(summaries.hint("merge"), self.slice_id))

    def running(self, **columns: RunningAggregate) -> Timeline:
        """Add window aggregates over each row's key, such as `seq=BEFORE.count()`."""
        partial_aggs = {}
        inter_slice = {}
        intra_slice = {}
        merged = {}
        for name, agg in columns.items():
            inter_col = f"_far_{name}"
            intra_col = f"_near_{name}"
            partial_aggs[inter_col] = agg.of_slice(self.order)
            key_window = agg.frame.window(self.key_id, [SLICE])
            inter_slice[inter_col] = agg.aggregate(col(inter_col)).over(key_window)
            if agg.frame is OVERALL:
                intra_slice[intra_col] = lit(None)
            else:
                slice_window = agg.frame.window(self.slice_id, self.order)
                intra_slice[intra_col] = agg.aggregate(agg.value).over(slice_window)
            merged[name] = agg.merge(col(intra_col), col(inter_col))
        summaries = self.summarize(**partial_aggs).withColumns(inter_slice)
        joined = self.spread().with_columns(**intra_slice).attach(summaries)
        return joined._holding(
            joined.sliced.withColumns(merged).drop(*intra_slice, *inter_slice)
        )

    def _holding(self, sliced: DataFrame) -> Timeline:
        return replace(self, sliced=sliced)

    def _key_hash(self) -> Column:
        return xxhash64(lit(0), *self.key_id)

    def _estimate(self, shares: int) -> tuple[int, list[int]]:
        """Return the row count and the hashes of keys with a skewed slice (fewer than `shares`).

        Sizes are estimated from a sample. They affect only partitioning, never the result.
        """
        spark = self.sliced.sparkSession
        skew_threshold = int(
            spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
        )
        fraction = min(1.0, _SAMPLES_PER_SKEWED_SLICE / skew_threshold)
        sample = self.sliced.sample(fraction, seed=0)
        slice_counts = sample.groupBy(self._key_hash().alias("key_hash"), SLICE).count()
        max_count, total_count = slice_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        limit = max(skew_threshold * fraction, (total_count or 0) / shares)
        n_rows = round((total_count or 0) / fraction)
        if (max_count or 0) <= limit:
            return n_rows, []
        skewed_keys = (
            slice_counts.where(col("count") > limit).select("key_hash").distinct()
        )
        return n_rows, [row.key_hash for row in skewed_keys.collect()]

    def _split_by_range(self, sliced: DataFrame, shares: int) -> DataFrame:
        """Split slices at range partition boundaries, using a random salt to separate duplicates.

        The slice number and partition ID are both non-decreasing in a key's sort order, so their
        sum is too, and it changes wherever either does. The salt and the range boundaries are
        nondeterministic, so each is materialized before anything depends on it.
        """
        salted = materialize(sliced.withColumn("_draw", rand()))
        n_ranges = _RANGES_PER_SHARE * shares
        partitioned = salted.repartitionByRange(
            n_ranges, *self.key_id, *self.order, "_draw"
        )
        renumbered = partitioned.withColumn(SLICE, col(SLICE) + spark_partition_id())
        return materialize(renumbered.drop("_draw"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the Spark session."""
    return int(df.sparkSession.conf.get(SHUFFLE_TASKS_SETTING))


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a, lit(0)) + coalesce(b, lit(0))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
