"""Summary tables that a stream updates incrementally, regardless of row arrival order.

These need no watermark. Pass their `apply` method to `start_journaled_query`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, pmod, struct, xxhash64

from seriate.journal import Journal, Step
from seriate.operators.audit import total
from seriate.order import EventOrder, forbid_columns, forbid_reserved_columns
from seriate.sources.folders import materialize

LATEST_TABLE = "latest"


@dataclass(frozen=True)
class UpsertLatestRows:
    """Maintains the `latest` table: each key's latest row by event time and its `n_events` count.

    The table is hash-partitioned by key into `buckets` buckets, and a batch only rewrites those
    that contain its keys. Choose the count so that each bucket is one reasonably sized file.
    """

    order: EventOrder
    buckets: int = 16

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        """Upsert a batch. Each task pre-aggregates to one row per key before the shuffle."""
        forbid_reserved_columns(batch_df)
        forbid_columns(batch_df, ["n_events", "bucket"])
        bucket = pmod(xxhash64(*self.order.keys), self.buckets).alias("bucket")
        affected_partitions = [
            f"bucket={row.bucket}"
            for row in batch_df.select(bucket).distinct().collect()
        ]
        updates_df = self._counted(batch_df)
        row = struct(*self.order.payload(batch_df))
        merged_df = (
            step.table(LATEST_TABLE, affected_partitions, like=updates_df)
            .union(updates_df)
            .groupBy(*self.order.keys)
            .agg(
                max_by(row, struct(*self.order.sort_columns)).alias("_row"),
                F.sum("n_events").alias("n_events"),
            )
            .select(*self.order.keys, "_row.*", "n_events", bucket)
        )
        step.replace(
            LATEST_TABLE,
            affected_partitions,
            merged_df.hint("rebalance", "bucket"),
            "bucket",
        )

    def table(self, journal: Journal, like: DataFrame) -> DataFrame:
        """Read the stored table. `like` provides the stream's schema."""
        return journal.table(LATEST_TABLE, like=self._counted(like))

    def _counted(self, df: DataFrame) -> DataFrame:
        initial_count = lit(1).cast("bigint").alias("n_events")
        return df.select(*self.order.keys, *self.order.payload(df), initial_count)


@dataclass(frozen=True)
class HeavyHitters:
    """Estimates row counts for the most frequent keys, using at most `counters` rows of state.

    This is a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012). It
    never overestimates a count, and underestimates by at most n_total / (counters + 1).
    """

    keys: Sequence[str]
    counters: int = 1000

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        """Merge a batch's counts, then decrement all counts until at most `counters` remain."""
        updates_df = self._counted(batch_df).withColumn("_new", col("n_events"))
        combined_df = updates_df.unionByName(
            self._kept(step, batch_df), allowMissingColumns=True
        )
        merged_df = materialize(
            combined_df.groupBy(*self.keys).agg(
                *(total(name).alias(name) for name in ("n_events", "_new"))
            )
        )
        top_counts = (
            merged_df.select("n_events")
            .orderBy(desc("n_events"))
            .take(self.counters + 1)
        )
        decrement = top_counts[-1].n_events if len(top_counts) > self.counters else 0
        decremented_df = merged_df.select(
            *self.keys, (col("n_events") - decrement).alias("n_events")
        )
        step.keep("counters", decremented_df.where(col("n_events") > 0))
        step.facts["n_total"] = (
            step.facts.get("n_total", 0) + merged_df.agg(total("_new")).first()[0]
        )
        step.facts["max_error"] = step.facts.get("max_error", 0) + decrement

    def report(self, journal: Journal, like: DataFrame, share: float) -> DataFrame:
        """Return keys that may hold at least `share` of all rows, with `n_events` and `n_total`."""
        n_total = journal.facts.get("n_total", 0)
        max_error = journal.facts.get("max_error", 0)
        is_candidate = (col("n_events") + max_error) / max(n_total, 1) >= share
        candidates_df = self._kept(journal, like).where(is_candidate)
        return candidates_df.withColumn("n_total", lit(n_total).cast("bigint"))

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, lit(1).cast("bigint").alias("n_events"))

    def _kept(self, store: Journal | Step, like: DataFrame) -> DataFrame:
        return store.state("counters", like=self._counted(like))
