"""Size tasks by row count.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle
partition count. Narrow rows take many times their compressed size in a sort or a hash table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_SETTING = "spark.seriate.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 350_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for `n_rows`, or None to defer to Spark if they fit in one task."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise ValueError(
            f"{ROWS_PER_TASK_SETTING} must be at least 1, not {rows_per_task}"
        )
    if n_rows <= rows_per_task:
        return None
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_TASKS_SETTING)),
    )
    return max(parallelism, -(-n_rows // rows_per_task))


def spread(
    df: DataFrame, num_partitions: int | None, columns: Sequence[str]
) -> DataFrame:
    """Repartition by `columns`, using the partition count from `estimate_task_count` if set."""
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions
        else df.repartition(*columns)
    )


def sized_spark_session(
    spark: SparkSession, n_rows: int, scan_multiplier: int = 1
) -> SparkSession:
    """Return a SparkSession with shuffle partitions sized for `n_rows`, without modifying `spark`.

    File scans are partitioned for tables with up to `scan_multiplier` times that many rows.
    """
    num_partitions = estimate_task_count(spark, n_rows)
    if not num_partitions:
        return spark
    session = spark.newSession()
    settings = dict(spark.conf.getAll.items() - session.conf.getAll.items()) | {
        SHUFFLE_TASKS_SETTING: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": str(scan_multiplier * num_partitions),
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
