"""A compact notation for hand-written test scenarios.

`a:10*` is a row with key `a` and an event time ten seconds after `START_MS`; the `*` makes it an
end marker. A `/` separates the micro-batches of a stream.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from seriate import EventOrder, Folder

START_MS = 1_486_118_250_000
SCHEMA = "key string, t_ms bigint, is_end boolean"
ORDER = EventOrder("key")


def make_scenario_df(spark: SparkSession, scenario: str) -> DataFrame:
    rows = []
    for token in scenario.split():
        key, seconds = token.removesuffix("*").split(":")
        rows.append((key, START_MS + round(1000 * float(seconds)), token.endswith("*")))
    return spark.createDataFrame(rows, SCHEMA)


def deliver(source_dir: Folder, scenario: str) -> Iterator[None]:
    """Append each batch to the streaming source directory, yielding after each write."""
    for batch in scenario.split("/"):
        make_scenario_df(source_dir.spark, batch).coalesce(1).write.mode(
            "append"
        ).parquet(source_dir.path)
        yield


def seconds_since_start(t_ms: int) -> float:
    return (t_ms - START_MS) / 1000


def outline(sessions: DataFrame) -> dict[str, list[list[float]]]:
    """Return each key's sessions in time order, as lists of event times in seconds since start."""
    sessions_by_key = defaultdict(list)
    for session in sorted(sessions.collect(), key=lambda session: session.first_ms):
        sessions_by_key[session.key].append(
            [seconds_since_start(event.t_ms) for event in session.events]
        )
    return dict(sessions_by_key)
