"""Incrementally maintain a table of gap-based sessions as late rows extend, fill or merge them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from seriate.functions.times import DAY_MS, floor_div, require_duration
from seriate.journal import Journal
from seriate.loads.days import register_load
from seriate.operators.audit import count_copies
from seriate.operators.sessions import EXTENT_COLUMNS
from seriate.operators.timeline import BEFORE, KEY, SLICE
from seriate.order import TIME, EventOrder
from seriate.sources.folders import Folder

SESSIONS_TABLE = "sessions"
CHANGES_TABLE = "changes"

_DAYS = "days"


class SessionStore:
    """Maintains the `sessions` table, partitioned by the range of days each session spans.

    Each session records its `first_load` and `last_load`. A load rewrites only the affected
    partitions; earlier input is never reread.
    With `members`, a session stores its events as ordered arrays: `times_ms`, plus one per
    tie-breaker, such as `event_ids` for `event_id`.
    With `changes`, each load appends the sessions it adds and retracts to the `changes` table.
    """

    def __init__(
        self,
        folder: Folder,
        order: EventOrder,
        gap_ms: int,
        members: bool = True,
        changes: bool = False,
    ):
        require_duration("gap_ms", gap_ms)
        self._journal = Journal(
            folder, settings=f"{order}, {gap_ms=}, {members=}, {changes=}"
        )
        self._order = order
        self._gap_ms = gap_ms
        self._members = members
        self._changes = changes
        self._lists = {TIME: "times_ms"} | {name: f"{name}s" for name in order.ties}

    def load(self, day: date, df: DataFrame) -> None:
        """Merge all rows that arrived on `day`.

        Loads are idempotent. Reloading a day with different rows raises `ValueError`; rows that
        arrive afterwards belong in a later day's load.
        """
        events = self._order.timed(df).select(
            *self._order.keys, *self._order.sort_columns
        )
        loads = register_load(self._journal, day, events)
        if loads is None:
            return
        with self._journal.step(f"load={day}") as step:
            step.facts["loads"] = loads
            incoming_df = self._pieces(events, day)
            affected_partitions = self._parts_near(events)
            before_df = step.table(
                SESSIONS_TABLE, affected_partitions, like=self._as_stored(incoming_df)
            )
            merged_df = self._as_stored(self._merge(before_df, incoming_df))
            after_df = step.replace(
                SESSIONS_TABLE, affected_partitions, merged_df, _DAYS
            )
            if self._changes:
                step.append(CHANGES_TABLE, self._differences(before_df, after_df, day))

    def sessions(self, like: DataFrame) -> DataFrame:
        """Return the current sessions. `like` provides the input schema."""
        template_df = self._pieces(self._order.timed(like), None)
        return self._journal.table(SESSIONS_TABLE, like=self._as_stored(template_df))

    def changes(self, like: DataFrame) -> DataFrame:
        """Return the full changelog: `load_day`, `change_type` ('add' or 'retract') and session."""
        if self._journal.has_table(CHANGES_TABLE):
            return self._journal.table(CHANGES_TABLE)
        empty_df = self.sessions(like).limit(0)
        return self._differences(empty_df, empty_df, None)

    def _pieces(self, events: DataFrame, day: date | None) -> DataFrame:
        """Aggregate new events into session fragments, one per key and `gap_ms`-wide time slice."""
        load_day = lit(day).cast("date")
        members = collect_list(struct(*self._order.sort_columns)).alias("members")
        fragments = events.groupBy(
            floor_div(TIME, self._gap_ms).alias(SLICE), *self._order.keys
        ).agg(
            F.min(TIME).alias("first_ms"),
            F.max(TIME).alias("last_ms"),
            count("*").alias("n_events"),
            load_day.alias("first_load"),
            load_day.alias("last_load"),
            *([members] if self._members else []),
        )
        return fragments.drop(SLICE)

    def _as_stored(self, sessions: DataFrame) -> DataFrame:
        """Convert the `members` array of structs into one array column per field."""
        if not self._members:
            return sessions
        array_cols = {
            array_name: col("members")[field]
            for field, array_name in self._lists.items()
        }
        return sessions.withColumns(array_cols).drop("members")

    def _parts_near(self, events: DataFrame) -> list[str]:
        """Return the partitions that may contain a session within `gap_ms` of any event."""
        partitions = (self._journal.folder / SESSIONS_TABLE).names()
        if not partitions:
            return []
        day_bounds = [
            floor_div(col(TIME) + offset, DAY_MS)
            for offset in (-self._gap_ms, self._gap_ms)
        ]
        day_ranges = events.select(*day_bounds).distinct().collect()

        def is_affected(partition: str) -> bool:
            first_day, last_day = map(
                int, partition.removeprefix(f"{_DAYS}=").split("_")
            )
            return any(
                start <= last_day and first_day <= end for start, end in day_ranges
            )

        return [partition for partition in partitions if is_affected(partition)]

    def _merge(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Merge existing sessions and incoming fragments that are less than `gap_ms` apart.

        A key has at most two of them per `gap_ms` interval, and the window processes only their
        bounds.
        """
        keys = self._order.keys
        fragment_key = [KEY, "first_ms", "last_load"]
        if self._members:
            array_cols = (
                col(array_name).alias(field)
                for field, array_name in self._lists.items()
            )
            existing_df = existing_df.withColumn(
                "members", arrays_zip(*array_cols)
            ).drop(*self._lists.values())
        fragments = (
            existing_df.unionByName(incoming_df)
            .withColumn(KEY, struct(*keys))
            .drop(*keys)
        )
        preceding_window = BEFORE.window([KEY], fragment_key[1:])
        is_new_session = (
            col("first_ms") - F.max("last_ms").over(preceding_window) >= self._gap_ms
        )
        running_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sessionized_df = fragments.drop("members").withColumn("_splits", is_new_session)
        sessionized_df = sessionized_df.withColumn(
            "_session", count_if("_splits").over(running_window)
        )
        aggregations = [
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n_events").alias("n_events"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        if self._members:
            sessionized_df = sessionized_df.join(
                fragments.select(*fragment_key, "members").hint("merge"), fragment_key
            )
            aggregations.append(
                sort_array(flatten(collect_list("members"))).alias("members")
            )
        day_range = concat_ws(
            "_", floor_div("first_ms", DAY_MS), floor_div("last_ms", DAY_MS)
        )
        merged_df = sessionized_df.groupBy(KEY, "_session").agg(*aggregations)
        return merged_df.select(f"{KEY}.*", "*", day_range.alias(_DAYS)).drop(
            KEY, "_session"
        )

    def _differences(
        self, before_df: DataFrame, after_df: DataFrame, day: date | None
    ) -> DataFrame:
        session_cols = [*self._order.keys, *EXTENT_COLUMNS]
        counts = count_copies(before_df, after_df.select(*session_cols))
        return counts.where(col("n_input") != col("n_output")).select(
            lit(day).cast("date").alias("load_day"),
            when(col("n_input") == 0, "add").otherwise("retract").alias("change_type"),
            *session_cols,
        )
