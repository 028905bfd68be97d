"""Append-only tables that persist a stream's per-key state between batches.

Each batch writes only its changes, as a new Parquet part. Parts of similar size are periodically
compacted, dropping superseded rows. This keeps the number of parts small and limits write
amplification: a row is rewritten only when its part at least doubles in size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, octet_length, struct, when

from seriate.journal import Journal, Step
from seriate.operators.lookups import broadcast_if_small, weight
from seriate.operators.timeline import KEY

SINCE = "_since"
"""The step in which a key's open buffer received its first row; null if it has no open buffer."""

DUE = "_due_ms"
"""The watermark at which the open buffer closes unless more rows arrive; null if it never expires."""

ENDED_SINCE = "_ended_since"
"""The `SINCE` value of the key's earliest buffer that closed in this step, if any."""

_STEP = "_step"
_PARTS_PER_MERGE = 8


class KeyValueState:
    """Last-write-wins state with one row per key. Key columns are packed into the `KEY` struct."""

    def __init__(self, store: Journal | Step, name: str):
        self._parts = _StateTableParts(store, name)

    def all(self) -> DataFrame:
        return _get_latest_per_key(self._parts.rows()).drop(_STEP)

    def of(self, keys: DataFrame, or_where: Column | None = None) -> DataFrame | None:
        """Return the latest rows for `keys` and for keys with any version matching `or_where`.

        Returns None if the state table is empty.
        """
        if self._parts.is_empty:
            return None
        if or_where is not None:
            keys = keys.union(self._parts.rows().where(or_where).select(KEY))
        return _get_latest_per_key(
            self._parts.rows().join(keys.distinct(), KEY, "left_semi")
        ).drop(_STEP)

    def put(self, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return them as written."""
        return self._parts.add(df, still_needed=_get_latest_per_key)

    def clear(self) -> None:
        self._parts.clear()


class SessionBufferState:
    """Stores each key's buffered rows until their session closes, plus a per-key summary.

    Rows are written once and read back only when their buffer closes.
    """

    def __init__(self, store: Journal | Step, keys: Sequence[str]):
        self._contents = store
        self._facts = store.facts
        self._keys = keys
        self._summaries = KeyValueState(store, "open")
        self._held = _StateTableParts(store, "held")

    def rows(self) -> DataFrame:
        """Return all rows that are still buffered."""
        buffered_df = self._held.rows()
        return (
            buffered_df if self._held.is_empty else self._waiting(buffered_df)
        ).drop(_STEP)

    def along_with(self, df: DataFrame) -> DataFrame:
        """Union new rows with all rows that are still buffered."""
        return df if self._held.is_empty else df.unionByName(self.rows())

    def affected(self, df: DataFrame, watermark_ms: int) -> DataFrame | None:
        """Return summaries for keys that have new rows or whose `DUE` the watermark just reached."""
        previous_ms = self._facts.get("due_through_ms", watermark_ms)
        self._facts["due_through_ms"] = watermark_ms
        is_due = col(DUE).between(previous_ms + 1, watermark_ms)
        return self._summaries.of(select_packed_keys(df, self._keys), or_where=is_due)

    def update(
        self, summaries_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Upsert per-key summaries.

        Returns the written summaries, the subset with open buffers, and the buffered rows of the
        buffers that closed.
        """
        is_open = col(SINCE).isNotNull()
        was_buffered = col(ENDED_SINCE) < self._contents.number
        key_bytes = 2 * octet_length(col(KEY).cast("string"))
        observation = Observation()
        observed_df = summaries_df.observe(
            observation,
            F.min(ENDED_SINCE).alias("oldest"),
            weight(when(is_open, key_bytes)).alias("open"),
            weight(when(was_buffered, key_bytes)).alias("ended"),
        )
        written_df = self._summaries.put(observed_df)
        metrics = observation.get
        open_df = broadcast_if_small(written_df.where(is_open), metrics["open"])
        if (oldest_step := metrics["oldest"]) is None or not self._held.reaches(
            oldest_step
        ):
            return written_df, open_df, None
        closed_df = written_df.where(was_buffered).select(
            KEY, col(ENDED_SINCE).alias(SINCE)
        )
        closed_df = broadcast_if_small(closed_df, metrics["ended"])
        released_df = self._belonging(
            self._held.rows(from_step=oldest_step), closed_df
        ).drop(_STEP)
        return written_df, open_df, released_df

    def hold(self, df: DataFrame) -> None:
        """Append this step's rows to the buffers that `update` left open."""
        self._held.add(df, still_needed=self._waiting)

    def clear(self, like: DataFrame) -> None:
        """Clear all buffers. `like` provides the schema of the buffered rows."""
        self._summaries.clear()
        self._held.clear()
        self.hold(like.limit(0))

    def _waiting(self, buffered_df: DataFrame) -> DataFrame:
        return self._belonging(buffered_df, self._summaries.all().select(KEY, SINCE))

    def _belonging(self, buffered_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        in_buffer = (struct(*self._keys) == col(KEY)) & (col(_STEP) >= col(SINCE))
        return buffered_df.join(summaries_df, in_buffer, "left_semi")


def select_packed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns as a single `KEY` struct."""
    return df.select(struct(*keys).alias(KEY))


class _StateTableParts:
    """Manages a state table's parts, tracking each one's row count and latest step in `facts`."""

    def __init__(self, store: Journal | Step, name: str):
        self._contents, self._name = store, name
        self._parts: dict[str, dict] = store.facts.setdefault(name, {})

    @property
    def is_empty(self) -> bool:
        return not self._parts

    def reaches(self, step_no: int) -> bool:
        return any(part["step"] >= step_no for part in self._parts.values())

    def rows(self, from_step: int = 0) -> DataFrame:
        names = (
            name for name, part in self._parts.items() if part["step"] >= from_step
        )
        return self._contents.state(self._name, *names)

    def add(
        self, df: DataFrame, still_needed: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        step = self._contents
        written_df = self._write(
            f"{step.number}", df.withColumn(_STEP, lit(step.number))
        )
        if parts_to_compact := self._worth_merging():
            self._write(
                f"{step.number}-merged", still_needed(step.state(*parts_to_compact))
            )
            self._drop(*parts_to_compact)
        return written_df.drop(_STEP)

    def clear(self) -> None:
        self._drop(*self._parts)

    def _worth_merging(self) -> list[str]:
        """Return the parts to compact, or an empty list if too few qualify.

        Picks as many of the smallest parts as possible such that their total size is at least
        twice that of the largest one picked.
        """
        names = sorted(self._parts, key=lambda name: self._parts[name]["rows"])
        sizes = [self._parts[name]["rows"] for name in names]
        eligible_counts = (
            n
            for n, total in enumerate(accumulate(sizes), 1)
            if 2 * sizes[n - 1] <= total
        )
        n_parts = max(eligible_counts, default=0)
        return names[:n_parts] if n_parts >= _PARTS_PER_MERGE else []

    def _write(self, part: str, df: DataFrame) -> DataFrame:
        name = f"{self._name}={part}"
        observation = Observation()
        written_df = self._contents.keep(
            name, df.observe(observation, count("*").alias("rows"))
        )
        self._parts[name] = observation.get | {"step": self._contents.number}
        if not self._parts[name]["rows"]:
            self._drop(name)
            return written_df.limit(0)
        return written_df

    def _drop(self, *names: str) -> None:
        self._contents.drop(*names)
        for name in names:
            del self._parts[name]


def _get_latest_per_key(versions: DataFrame) -> DataFrame:
    row = struct(*(name for name in versions.columns if name != KEY))
    return (
        versions.groupBy(KEY)
        .agg(max_by(row, _STEP).alias("_row"))
        .select(KEY, "_row.*")
    )
