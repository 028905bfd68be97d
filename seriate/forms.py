"""Output formats for closed sessions, shared by batch and streaming jobs.

The caller chooses the format; it never changes with data size. `payload` lists the columns to keep
for each event and defaults to all non-key columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from seriate.functions.lists import with_positions
from seriate.functions.times import require_duration
from seriate.operators.sessions import (
    EXTENT_COLUMNS,
    filter_closed_sessions,
    collect_sessions,
    number_sessions,
    page_sessions,
    summarize_sessions,
)
from seriate.order import EventOrder, require_columns
from seriate.rules import SessionRule


class OutputFormat(ABC):
    """Base class for converting sessions to output rows. Its `repr` should include all settings."""

    @abstractmethod
    def of(self, df: DataFrame, order: EventOrder, rule: SessionRule) -> DataFrame:
        """Return closed sessions: keys, `first_ms`, `last_ms`, `n_events` and per-format columns."""


@dataclass(frozen=True)
class Lists(OutputFormat):
    """One row per session, with `end_ms` and `events`, a sorted array of structs.

    `order_by` sorts events by columns other than those used for sessionization, and `with_index`
    adds a `seq` to each event. Spark limits a single array value to 2 GB.
    """

    payload: Sequence[str] | None = None
    order_by: Sequence[str] | None = None
    with_index: bool = False

    def of(self, df: DataFrame, order: EventOrder, rule: SessionRule) -> DataFrame:
        require_duration("gap_ms", rule.gap_ms)
        payload = _resolve_payload_columns(self.payload, df, order)
        sessions = collect_sessions(df, order, rule, struct(*payload), self.order_by)
        events = with_positions("events", payload) if self.with_index else col("events")
        end_ms = col("last_ms") + rule.gap_ms
        return sessions.select(
            *order.keys, *EXTENT_COLUMNS, end_ms.alias("end_ms"), events.alias("events")
        )


@dataclass(frozen=True)
class Pages(OutputFormat):
    """One row per page of up to `page_rows` sorted `events`, with `page_no` and `is_last_page`."""

    page_rows: int
    payload: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.page_rows < 1:
            raise ValueError(f"page_rows must be at least 1, not {self.page_rows}")

    def of(self, df: DataFrame, order: EventOrder, rule: SessionRule) -> DataFrame:
        events = struct(*_resolve_payload_columns(self.payload, df, order)).alias(
            "events"
        )
        numbered_df = filter_closed_sessions(number_sessions(df, order, rule), rule)
        return page_sessions(numbered_df, order.keys, events, self.page_rows)


@dataclass(frozen=True)
class Rows(OutputFormat):
    """One row per event, with its position in the session as `seq`."""

    payload: Sequence[str] | None = None

    def of(self, df: DataFrame, order: EventOrder, rule: SessionRule) -> DataFrame:
        payload = _resolve_payload_columns(self.payload, df, order)
        numbered_df = filter_closed_sessions(number_sessions(df, order, rule), rule)
        return numbered_df.select(*order.keys, *EXTENT_COLUMNS, "seq", *payload)


@dataclass(frozen=True)
class Extents(OutputFormat):
    """One row per session, without its events."""

    def of(self, df: DataFrame, order: EventOrder, rule: SessionRule) -> DataFrame:
        return filter_closed_sessions(summarize_sessions(df, order, rule), rule).select(
            *order.keys, *EXTENT_COLUMNS
        )


def _resolve_payload_columns(
    columns: Sequence[str] | None, df: DataFrame, order: EventOrder
) -> Sequence[str]:
    require_columns(order.with_time(df), columns or ())
    return columns or order.payload(df)
