"""As-of lookups against a log, implemented as equi-joins on a time bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    col,
    collect_set,
    greatest,
    size,
    struct,
    when,
    zeroifnull,
)

from seriate.functions.times import floor_div
from seriate.operators.timeline import BEFORE
from seriate.sources.folders import materialize

_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 96
_ENTRY_BYTES = 32


def weight(variable_bytes: Column) -> Column:
    """Return an aggregate estimating hash table size in bytes. Rows with a null size are skipped."""
    return zeroifnull(F.sum(variable_bytes.cast("bigint") + _ROW_BYTES))


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast `df` to avoid a shuffle if its estimated size (see `weight`) is within the limit."""
    return broadcast(df) if n_bytes <= _BROADCAST_BYTES else df


def materialize_lookup(df: DataFrame, variable_bytes: Column) -> DataFrame:
    """Materialize `df`, estimating its size during the write, and broadcast it if small enough."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, weight(variable_bytes).alias("bytes"))
    )
    return broadcast_if_small(materialized_df, observation.get["bytes"])


def with_prefix_max(
    df: DataFrame,
    output_col: str,
    as_of: Column,
    log_df: DataFrame,
    width: int,
    covered: bool = False,
) -> DataFrame:
    """Add the maximum `value` among log entries whose `at` is at or before the row's `as_of`.

    All three are integers; the result is null if no entry matches. The log is aggregated to one
    row per used bucket of size `width`, so it scales with the time range rather than the row
    count. It is materialized first to measure its size, then broadcast if small enough and
    shuffled by bucket otherwise.

    Set `covered` to skip a pass over `df`. The caller must then guarantee that the log has an
    entry, even one with a null value, in every bucket that is looked up.
    """
    deduplicated_log = log_df.groupBy("at").agg(F.max("value").alias("value"))
    entries = deduplicated_log.select(
        floor_div("at", width).alias("_bucket"), struct("at", "value").alias("entry")
    )
    if not covered:
        probe_buckets = df.select(floor_div(as_of, width).alias("_bucket")).distinct()
        entries = entries.unionByName(probe_buckets, allowMissingColumns=True)
    buckets = (
        entries.groupBy("_bucket")
        .agg(
            collect_set("entry").alias("_inside"),
            F.max("entry.value").alias("_earlier"),
        )
        .withColumn("_earlier", F.max("_earlier").over(BEFORE.window([], ["_bucket"])))
    )
    prefix_max = aggregate(
        "_inside",
        col("_earlier"),
        lambda acc, entry: greatest(acc, when(entry["at"] <= as_of, entry["value"])),
    )
    return (
        df.withColumn("_bucket", floor_div(as_of, width))
        .join(
            materialize_lookup(buckets, _ENTRY_BYTES * size("_inside")),
            "_bucket",
            "left",
        )
        .withColumn(output_col, prefix_max)
        .drop("_bucket", "_inside", "_earlier")
    )


def with_suffix_min(
    df: DataFrame, output_col: str, as_of: Column, log_df: DataFrame, width: int
) -> DataFrame:
    """Add the minimum `value` among log entries whose `at` is at or after the row's `as_of`."""
    # Bitwise NOT reverses integer ordering and, unlike negation, can't overflow.
    invert = bitwise_not
    inverted_log = log_df.select(
        invert("at").alias("at"), invert("value").alias("value")
    )
    result_df = with_prefix_max(df, output_col, invert(as_of), inverted_log, width)
    return result_df.withColumn(output_col, invert(output_col))
