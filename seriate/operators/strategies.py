"""Built-in strategies for sessionizing and reordering events.

By default the session strategies return one row per session: the key columns, `first_ms`,
`last_ms`, `n_events`, `end_ms` (`last_ms` plus the gap) and `events`, its rows as a sorted array of
structs. `form` sets the fields and their order, or selects paginated or row-level output instead.
Rows without a timestamp are dropped, and duplicates are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seriate.forms import OutputFormat, Lists
from seriate.operators.timeline import BEFORE, Timeline
from seriate.order import EventOrder, forbid_columns
from seriate.rules import DEFAULT_GAP_MS, FlushRule, GapRule, MarkerRule


def gap_sessions(
    rows: DataFrame,
    order: EventOrder,
    gap_ms: int = DEFAULT_GAP_MS,
    form: OutputFormat = Lists(),
) -> DataFrame:
    """Split each key's events into sessions at every inactivity gap of at least `gap_ms`."""
    return form.of(rows, order, GapRule(gap_ms=gap_ms))


def marker_sessions(
    rows: DataFrame,
    order: EventOrder,
    marker: str,
    gap_ms: int = DEFAULT_GAP_MS,
    form: OutputFormat = Lists(),
) -> DataFrame:
    """Close a session at the first gap of at least `gap_ms` after a row that matches `marker`.

    Rows after a key's last closed session are not returned.
    """
    return form.of(rows, order, MarkerRule(marker, gap_ms=gap_ms))


def flush_on_marker(
    rows: DataFrame,
    order: EventOrder,
    marker: str,
    gap_ms: int = DEFAULT_GAP_MS,
    *,
    form: OutputFormat,
) -> DataFrame:
    """Return a key's full history as one session if any of its rows matches `marker`.

    `form` has no default because a hot key's history can be too large for a single array. Use
    `Lists` only when every key has few rows; otherwise use `Pages` or `Rows`.
    """
    return form.of(rows, order, FlushRule(marker, gap_ms=gap_ms))


def reorder(rows: DataFrame, order: EventOrder) -> DataFrame:
    """Add `t_ms` and `seq`, each row's 0-based position within its key in event-time order."""
    forbid_columns(rows, ["seq"])
    timeline = Timeline.balanced(order.timed(rows), order.keys, order.sort_columns)
    return timeline.running(seq=BEFORE.count()).rows()
