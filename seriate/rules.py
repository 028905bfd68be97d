"""The three sessionization rules that determine where a key's session ends.

All of them build on bursts: runs of a key's rows, in time order, in which consecutive rows are
less than the gap apart. A pause of exactly the gap starts a new burst.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when

from seriate.functions.times import SECOND_MS, require_duration

DEFAULT_GAP_MS = 30 * SECOND_MS

STRATEGIES = (
    "gap_sessions",
    "flush_on_marker",
    "marker_sessions",
    "marker_sessions_indexed",
)
BY_GAP, BY_FLUSH, BY_MARKER, INDEXED = STRATEGIES


@dataclass(frozen=True, kw_only=True)
class SessionRule(ABC):
    """Base class for session rules. `gap_ms` is a constant or the name of a per-key gap column."""

    gap_ms: int | str = DEFAULT_GAP_MS

    idle_ms = None
    """Idle timeout for abandoning a session that can't close. Only `MarkerRule` can set it."""

    def __post_init__(self) -> None:
        if not isinstance(self.gap_ms, str):
            require_duration("gap_ms", self.gap_ms)

    def gap(self) -> Column:
        """Return the session gap for a row, in milliseconds."""
        if not isinstance(self.gap_ms, str):
            return lit(self.gap_ms)
        key_gap = col(self.gap_ms).cast("bigint")
        return when(key_gap >= 1, key_gap).otherwise(
            raise_error(f"{self.gap_ms} is under 1 ms")
        )

    def is_marker(self) -> Column:
        """Return whether a row is an end marker."""
        return lit(False)

    @abstractmethod
    def splits(self, pause_ms: Column, after_marked_burst: Column) -> Column:
        """Return whether a pause between two bursts is also a session boundary."""

    @abstractmethod
    def can_close(self, n_markers: Column) -> Column:
        """Return whether inactivity alone can close a session with `n_markers` markers."""


@dataclass(frozen=True)
class GapRule(SessionRule):
    """Every burst is a session. Markers are ignored."""

    def splits(self, pause_ms: Column, after_marked_burst: Column) -> Column:
        return lit(True)

    def can_close(self, n_markers: Column) -> Column:
        return lit(True)


@dataclass(frozen=True)
class _MarkerSessionRule(SessionRule):
    marker: str

    def is_marker(self) -> Column:
        return coalesce(expr(self.marker), lit(False))

    def can_close(self, n_markers: Column) -> Column:
        return n_markers > 0


@dataclass(frozen=True)
class MarkerRule(_MarkerSessionRule):
    """A session is a burst that contains a marker plus the unmarked bursts before it.

    `marker` is a boolean column or SQL condition; null is treated as false. A marker never splits
    its own burst, and bursts after the last marked one stay open. With `idle_ms`, unmarked bursts
    time out after that much inactivity instead of joining the next session.
    """

    idle_ms: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.idle_ms is not None:
            min_idle_ms = 1 if isinstance(self.gap_ms, str) else self.gap_ms
            require_duration("idle_ms", self.idle_ms, min_idle_ms)

    def splits(self, pause_ms: Column, after_marked_burst: Column) -> Column:
        if self.idle_ms is None:
            return after_marked_burst
        return after_marked_burst | (pause_ms >= self.idle_ms)


@dataclass(frozen=True)
class FlushRule(_MarkerSessionRule):
    """A session is a key's entire buffer, flushed once it contains a marker and the key is idle.

    In batch mode this is the key's full history, regardless of pauses. Only streaming uses the gap.
    """

    def splits(self, pause_ms: Column, after_marked_burst: Column) -> Column:
        return lit(False)


def get_session_rule(
    strategy: str, marker: str | None, gap_ms: int = DEFAULT_GAP_MS
) -> SessionRule:
    """Return the session rule for a strategy name in `STRATEGIES`."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {STRATEGIES}")
    if strategy == BY_GAP:
        return GapRule(gap_ms=gap_ms)
    if not marker:
        raise ValueError(f"{strategy} needs a marker condition")
    return (FlushRule if strategy == BY_FLUSH else MarkerRule)(marker, gap_ms=gap_ms)
