"""Count inversions (discordant pairs) between two orderings without a self-join.

Each key's rows are treated as points (x, y) and bucketed into a grid. An inverted pair shares a
grid column, shares a grid row, or lies in cells that differ in both. Each column and row is counted
independently in O(n log n). The remaining pairs depend only on the point count per cell, which
reduces to the same problem on a much smaller set of weighted points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from seriate.operators.timeline import SLICE, Timeline, get_shuffle_partitions
from seriate.sources.folders import materialize

MAX_CELLS_PER_TASK = 1_000_000
_COARSENING_FACTOR = 32


def count_inversions(
    points: DataFrame,
    keys: Sequence[str],
    x_width: int,
    y_width: int,
    max_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Return the point count (`n_events`) and inversion count (`n_inversions`) for each key.

    An inversion is a pair in which one point has a lower `x` and a higher `y` than the other.
    `points` must contain the keys, integer `x` and `y`, and an `id` that is unique within a key.
    `x_width` and `y_width` size the initial grid, and `max_cells` caps the cells per key that a
    single task processes. Grid columns and rows that exceed both this cap and the skewed-slice
    threshold are split, so Python memory usage does not grow with the table.
    """
    points = materialize(points.select(*keys, "x", "y", "id")).withColumn(
        "weight", lit(1)
    )
    num_partitions = max(
        get_shuffle_partitions(points), points.count() // max_cells + 1
    )
    grid = _assign_grid_cells(
        points,
        keys,
        partial(Timeline.balanced, shares=num_partitions),
        x_width,
        y_width,
    )
    block_dfs = []
    while True:
        block_dfs.append(grid.selectExpr("column AS block", *keys, "x", "y", "weight"))
        block_dfs.append(
            grid.selectExpr("row AS block", *keys, "column AS x", "y", "weight")
        )
        cells = materialize(
            grid.groupBy(*keys, col("column").alias("x"), col("row").alias("y")).agg(
                F.sum("weight").alias("weight"), lit(0).alias("id")
            )
        )
        largest_cell_count = (
            cells.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
        # With floor division, data that spans zero never coarsens below a 2x2 grid.
        if largest_cell_count <= max(max_cells, 4):
            break
        grid = _assign_grid_cells(
            cells, keys, Timeline.by_width, _COARSENING_FACTOR, _COARSENING_FACTOR
        )
    block_dfs.append(cells.selectExpr("0 AS block", *keys, "x", "y", "weight"))
    tagged_dfs = (df.withColumn("cut", lit(i)) for i, df in enumerate(block_dfs))
    return (
        _count_within(reduce(DataFrame.union, tagged_dfs), keys)
        .unionByName(cells.select(*keys, "weight"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("n_events"), F.sum("pairs").alias("n_inversions"))
    )


def _assign_grid_cells(
    points: DataFrame,
    keys: Sequence[str],
    timeline_factory: Callable[..., Timeline],
    x_width: int,
    y_width: int,
) -> DataFrame:
    """Assign each point a grid `column` and `row`.

    Each axis uses the other as a tiebreaker, so ties are never counted as inversions.
    """
    by_x = timeline_factory(points, keys, ["x", "y", "id"], x_width).with_columns(
        column=col(SLICE)
    )
    by_y = timeline_factory(by_x.rows(), keys, ["y", "x", "id"], y_width).with_columns(
        row=col(SLICE)
    )
    return by_y.rows()


def _count_within(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the inversions within each (`block`, `cut`, keys) group, returned as `pairs`."""
    group_cols = ["block", "cut", *keys]
    window = Window.partitionBy(*group_cols).orderBy("x", "y")
    sorted_df = (
        points.withColumn("opens", row_number().over(window) == 1)
        .sortWithinPartitions(*group_cols, "x", "y")
        .select(*keys, "opens", "y", "weight")
    )

    def count_block_inversions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_block(batches):
            starts = np.flatnonzero(table["opens"].to_numpy())
            inversions = _count_weighted_inversions(
                starts, table["y"].to_numpy(), table["weight"].to_numpy()
            )
            result = (
                table.select(keys)
                .take(starts)
                .append_column("pairs", pa.array(inversions))
            )
            yield from result.to_batches()

    schema = points.select(*keys, lit(None).cast("bigint").alias("pairs")).schema
    return sorted_df.mapInArrow(count_block_inversions, schema)


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables that contain only complete blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
        if len(starts) and (pending or starts[-1]):
            yield pa.Table.from_batches([*pending, batch.slice(0, starts[-1])])
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _count_weighted_inversions(
    starts: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count inversions per block, weighting each pair by the product of its weights.

    Uses an MSD radix sort on the ranks of the values. Each pair is counted at the most
    significant bit in which its ranks differ.
    """
    block_start = np.repeat(starts, np.diff(starts, append=len(values)))
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[np.lexsort((values, block_start))] = np.arange(len(values)) - block_start
    inversions = np.zeros(len(starts), dtype=np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        high_weights = weights * (ranks >> bit & 1)
        high_prefix_sum = np.cumsum(high_weights) - high_weights
        high_prefix_sum -= high_prefix_sum[block_start + (ranks >> bit + 1 << bit + 1)]
        inversions += np.add.reduceat(
            (weights - high_weights) * high_prefix_sum, starts
        )
        sort_indices = np.argsort(block_start + (ranks >> bit << bit), kind="stable")
        ranks = ranks[sort_indices]
        weights = weights[sort_indices]
    return inversions
