"""Reconciliation checks for missing, extra or out-of-order rows in reordered output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    size,
    try_sum,
    when,
    xxhash64,
)

from seriate.concurrency import run_concurrently
from seriate.functions.checksums import hash_input_columns
from seriate.functions.lists import is_sorted
from seriate.operators.timeline import BEFORE, Timeline

_POSITIONS_PER_SLICE = 100_000
_HASH_BUCKETS = 1024


class AuditError(Exception):
    """Raised when written output fails an audit check."""


def explode_members(
    lists_df: DataFrame, keys: Sequence[str], events_col: str = "events"
) -> DataFrame:
    """Explode each list into one row per non-null struct, keeping the key columns."""
    exploded_df = lists_df.select(*keys, explode(events_col).alias("_member"))
    return exploded_df.where(col("_member").isNotNull()).select(*keys, "_member.*")


def count_copies(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Count each distinct record's occurrences in the input (`n_input`) and output (`n_output`).

    Records are compared on the columns of `output_df`. A single aggregation counts both sides, so
    the comparison is null-safe and duplicates are pre-aggregated before the shuffle.
    """
    return _count_by_side(_union_sides(input_df, output_df), output_df.columns)


def reconcile(
    input_df: DataFrame,
    lists_df: DataFrame,
    keys: Sequence[str],
    events_col: str = "events",
    sorted_by: str | None = None,
) -> DataFrame:
    """Compare the input rows with the list elements as multisets, per key.

    Returns record counts (`n_input`, `n_output`), the number of lists (`n_sessions`), input records
    missing from the lists (`n_missing`) and list elements in excess of the input (`n_extra`). With
    `sorted_by`, `n_unsorted` counts the lists in which that field decreases.
    """
    count_diff = col("n_input") - col("n_output")
    record_counts = count_copies(
        input_df, explode_members(lists_df, keys, events_col)
    ).select(
        *keys,
        "n_input",
        "n_output",
        greatest(count_diff, lit(0)).alias("n_missing"),
        greatest(-count_diff, lit(0)).alias("n_extra"),
    )
    metric_names = ["n_input", "n_output", "n_sessions", "n_missing", "n_extra"]
    list_metrics = [lit(1).alias("n_sessions")]
    if sorted_by:
        metric_names.append("n_unsorted")
        list_metrics.append(
            (~is_sorted(col(events_col)[sorted_by])).cast("int").alias("n_unsorted")
        )
    combined_df = record_counts.unionByName(
        lists_df.select(*keys, *list_metrics), allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in metric_names)
    )


def unsorted_lists(
    lists_df: DataFrame, sorted_by: str, events_col: str = "events"
) -> DataFrame:
    """Return the rows whose list is not sorted by `sorted_by`, dropping the list column."""
    return lists_df.where(~is_sorted(col(events_col)[sorted_by])).drop(events_col)


def find_mismatched_records(input_df: DataFrame, *outputs: DataFrame) -> DataFrame:
    """Return the records whose count across all `outputs` differs from their count in `input_df`.

    Both sides are first aggregated into a fixed number of buckets, by row count and 64-bit hash.
    Only mismatched buckets are compared record by record, so identical tables aren't shuffled.
    """
    output_df = reduce(
        DataFrame.union, (output.select(*input_df.columns) for output in outputs)
    )
    combined_df = _union_sides(input_df, output_df)
    hash_cols = hash_input_columns(combined_df.drop("_is_input"))
    hashed_df = combined_df.withColumns(
        {
            "_bucket": pmod(F.hash(*hash_cols), _HASH_BUCKETS),
            "_hash": xxhash64(*hash_cols),
        }
    )
    sign = when(col("_is_input"), 1).otherwise(-1)
    terms = lit(1), shiftright("_hash", 32), shiftright(shiftleft("_hash", 32), 32)
    # try_sum returns null on overflow, which is treated as a mismatch.
    deltas = array(*(try_sum(sign * term) for term in terms))
    buckets = hashed_df.groupBy("_bucket").agg(
        array_remove(deltas, 0).alias("_unsettled")
    )
    mismatched_buckets = buckets.where(size("_unsettled") > 0).select("_bucket")
    return _count_by_side(
        hashed_df.join(broadcast(mismatched_buckets), "_bucket", "left_semi"),
        input_df.columns,
    ).where(col("n_input") != col("n_output"))


def find_misnumbered_rows(
    numbered_df: DataFrame, group_cols: Sequence[str], sorted_by: str
) -> DataFrame:
    """Return the rows where `seq` deviates from 0, 1, 2 ... in its group or `sorted_by` decreases."""
    df = numbered_df.select(*group_cols, "seq", sorted_by)
    timeline = Timeline.by_width(df, group_cols, ["seq"], _POSITIONS_PER_SLICE)
    running_df = timeline.running(
        position=BEFORE.count(), reached=BEFORE.max(sorted_by)
    ).rows()
    is_out_of_order = col(sorted_by) < col("reached")
    return running_df.where(is_out_of_order | (col("seq") != col("position")))


def require_no_violations(**violations: DataFrame) -> None:
    """Raise `AuditError` if any check returns rows, with a count and sample row per failed check."""
    spark = next(iter(violations.values())).sparkSession
    counts = run_concurrently(spark, *(df.count for df in violations.values()))
    failures = [
        f"{n_rows} {check}, such as {df.first()}"
        for (check, df), n_rows in zip(violations.items(), counts)
        if n_rows
    ]
    if failures:
        raise AuditError("; ".join(failures))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def _union_sides(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    tagged_input_df = input_df.select(*output_df.columns, lit(True).alias("_is_input"))
    return tagged_input_df.union(output_df.select("*", lit(False)))


def _count_by_side(combined_df: DataFrame, record_cols: Sequence[str]) -> DataFrame:
    return combined_df.groupBy(*record_cols).agg(
        count_if("_is_input").alias("n_input"),
        count_if(~col("_is_input")).alias("n_output"),
    )
