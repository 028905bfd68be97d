"""Shuffle rows uniformly into shards of exact sizes using a hypergeometric communication matrix.

Under a uniform permutation, the row counts that each source partition sends to each shard follow a
multivariate hypergeometric distribution. It is therefore enough to sample those counts, permute
each partition, send that many rows, and permute each shard again (Gustedt, 2008).

The first permutation sorts only a random 64-bit shuffle key per row (the `lot` column) to find the
key range that each source sends to each shard. Full rows move only once, in the exchange. There is
no global sort, and no row leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from seriate.llm.columns import nested_literal, count_up_to
from seriate.operators.timeline import BEFORE, Timeline
from seriate.sources.folders import Folder, materialize

# Maximum entries in each broadcast table: the allocation matrix, routes and slot offsets.
MAX_CELLS = 1 << 20

# NumPy's hypergeometric sampler requires a population smaller than this.
_NUMPY_POPULATION_LIMIT = 10**9

_COPIES_PER_SLICE = 10_000


def shuffle_into_shards(
    df: DataFrame, n_shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, 0-based `slot` within it.

    Shard sizes differ by at most one row. A row's shuffle key is a hash of its `key_cols` and also
    determines its source partition, so the result depends only on the data and the seed and is
    stable across task retries. Duplicate keys cost an extra pass but never overload a task. Nor do
    identical texts or a skewed source, and each shard is permuted in multiple parts.

    Nulls and duplicate rows are assigned normally. All columns are preserved, except that an
    existing `shard` or `slot` is replaced. With fewer rows than shards, the last shards are empty.
    """
    if not 1 <= n_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}, not {n_shards}")
    shuffle_key = xxhash64(lit(f"lot {seed}"), *key_cols).alias("lot")
    keyed_df = df.drop("shard", "slot").select(struct("*").alias("row"), shuffle_key)
    keyed_df, shuffle_keys = _with_unique_shuffle_keys(keyed_df)

    n_rows = shuffle_keys.count()
    n_sources = max(1, min(math.isqrt(n_rows), MAX_CELLS // n_shards))
    partition_cols = {
        "source": pmod(_draw("source"), n_sources),
        "part": pmod(_draw("part"), math.ceil(n_sources / n_shards)),
    }
    keyed_df = keyed_df.withColumns(partition_cols)
    shuffle_keys = shuffle_keys.withColumns(partition_cols)
    source_sizes = np.zeros(n_sources, np.int64)
    for source, count in shuffle_keys.groupBy("source").count().collect():
        source_sizes[source] = count
    shard_sizes = (n_rows + np.arange(n_shards)[::-1]) // n_shards
    routes = _build_shard_routes(
        shuffle_keys,
        sample_allocation_matrix(
            source_sizes, shard_sizes, np.random.default_rng(seed)
        ),
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    slot_offsets = materialize(
        _with_shard(shuffle_keys, routes, n_shards)
        .groupBy("shard", "part")
        .count()
        .select("shard", "part", (cumulative_count - col("count")).alias("base"))
    )
    part_window = Window.partitionBy("shard", "part").orderBy(_draw("slot"), "lot")
    return (
        _with_shard(keyed_df, routes, n_shards)
        # An inner join would make Spark re-evaluate the shard lookup in a filter.
        .join(broadcast(slot_offsets), ["shard", "part"], "left").select(
            "row.*",
            "shard",
            (col("base") + F.row_number().over(part_window) - 1).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, with rows sorted by `slot` within each file."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    Folder(sharded_df.sparkSession, path).write(sorted_df, partition_by=["shard"])


def sample_allocation_matrix(
    source_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the source-by-shard matrix of row counts under a uniform permutation."""
    matrix = np.zeros((len(source_sizes), len(shard_sizes)), np.int64)
    remaining = np.array(source_sizes, np.int64)
    for shard, shard_size in enumerate(shard_sizes):
        matrix[:, shard] = _sample_multivariate_hypergeometric(
            remaining, int(shard_size), rng
        )
        remaining -= matrix[:, shard]
    return matrix


def _sample_multivariate_hypergeometric(
    group_sizes: np.ndarray, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-group counts without replacement, splitting populations too large for NumPy."""
    if len(group_sizes) == 1:
        return np.array([draws])
    if group_sizes.sum() < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(group_sizes, draws)
    left, right = np.array_split(group_sizes, 2)
    left_draws = _sample_hypergeometric(int(left.sum()), int(right.sum()), draws, rng)
    right_draws = draws - left_draws
    return np.append(
        _sample_multivariate_hypergeometric(left, left_draws, rng),
        _sample_multivariate_hypergeometric(right, right_draws, rng),
    )


def _sample_hypergeometric(
    n_good: int, n_bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample by inverse transform, omitting tails that are negligible at double precision."""
    mean = draws * n_good // (n_good + n_bad)
    # By Hoeffding's bound, outcomes further from the mean have a total probability below 1e-21.
    max_deviation = 5 * math.isqrt(draws) + 6
    lower = max(0, draws - n_bad, mean - max_deviation)
    upper = min(n_good, draws, mean + max_deviation)
    k = np.arange(lower, upper, dtype=np.float64)
    log_ratios = np.log((n_good - k) / (k + 1) * (draws - k) / (n_bad - draws + k + 1))
    log_weights = np.append(0.0, np.cumsum(log_ratios))
    weights = np.exp(log_weights - log_weights.max())
    return lower + int(rng.choice(len(weights), p=weights / weights.sum()))


def _draw(salt: str) -> Column:
    """Derive a pseudorandom value by hashing the shuffle key with `salt`."""
    return xxhash64(lit(salt), "lot")


def _with_unique_shuffle_keys(keyed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with unique shuffle keys (`lot`), and a materialized table of those keys.

    Colliding keys are rehashed with the row's content and its index among identical rows.
    """
    while True:
        key_counts = materialize(keyed_df.groupBy("lot").count())
        duplicate_keys = key_counts.where("count > 1").select("lot")
        if duplicate_keys.isEmpty():
            return keyed_df, key_counts.select("lot")
        duplicate_keys = materialize(duplicate_keys)
        collisions = keyed_df.join(duplicate_keys, "lot", "left_semi").select(
            "row",
            xxhash64("lot", col("row").cast("string")).alias("content"),
            monotonically_increasing_id().alias("place"),
        )
        timeline = Timeline.by_width(
            materialize(collisions), ["content"], ["place"], _COPIES_PER_SLICE
        )
        numbered = timeline.running(copy=BEFORE.count()).rows()
        rehashed = materialize(
            numbered.select("row", xxhash64("content", "copy").alias("lot"))
        )
        keyed_df = keyed_df.join(duplicate_keys, "lot", "left_anti").unionByName(
            rehashed
        )


def _build_shard_routes(shuffle_keys: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Map each `source` to its shards (`targets`) and their minimum shuffle keys (`least_lots`)."""
    row_number = (
        F.row_number().over(Window.partitionBy("source").orderBy("lot")).cast("long")
    )
    boundaries = sort_array(collect_list(struct("lot", "shard")))
    return materialize(
        shuffle_keys.withColumn("ticket", row_number)
        .join(
            broadcast(_shard_start_positions(shuffle_keys.sparkSession, matrix)),
            ["source", "ticket"],
        )
        .groupBy("source")
        .agg(
            boundaries["lot"].alias("least_lots"), boundaries["shard"].alias("targets")
        )
    )


def _shard_start_positions(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return the first 1-based row number (`ticket`) of each non-empty (`source`, `shard`) pair."""
    ends = nested_literal(matrix.cumsum(axis=1).tolist(), "array<array<long>>")
    start = coalesce(get("ends", col("shard") - 1), lit(0)) + 1
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(ends).alias("source", "ends"))
        .select("*", posexplode("ends").alias("shard", "last"))
        .where(start <= col("last"))
        .select(col("source").cast("long"), "shard", start.alias("ticket"))
    )


def _with_shard(df: DataFrame, routes: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` by looking up each row's shuffle key in the routes for its source."""
    shard = get("targets", count_up_to(col("least_lots"), col("lot"), n_shards) - 1)
    return df.join(broadcast(routes), "source").select(
        *df.columns, shard.alias("shard")
    )
