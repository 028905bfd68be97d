"""Stateful processing for marker-based session rules, with one event-time timeout per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from seriate.rules import FlushRule, MarkerRule

CLOSED_SCHEMA = "_batch string, _span bigint"
STATE_SCHEMA = """
    bursts array<struct<
        first_ms: bigint, last_ms: bigint, is_marked: boolean,
        spans: array<struct<batch: string, span: bigint>>
    >>
"""


class _Interval(NamedTuple):
    """An event-time interval representing a span, a burst or a session."""

    first_ms: int
    last_ms: int
    is_marked: bool
    spans: list[tuple[str, int]]


class MarkerTimeoutProcessor:
    """Merges a key's spans into bursts and emits the span IDs of sessions closed by the watermark.

    A marker sets the timeout and each later span extends it. Bursts are stored separately in the
    state because an on-time row can still bridge them. If an idle timeout is configured, sessions
    without a marker also expire and are discarded.
    """

    def __init__(self, rule: MarkerRule | FlushRule):
        self._gap_ms = rule.gap_ms
        self._idle_ms = rule.idle_ms
        self._splits_at_pauses = isinstance(rule, MarkerRule)

    def update(
        self, key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a key's state and yield closed span IDs. Called with no new spans on timeout."""
        watermark_ms = state.getCurrentWatermarkMs()
        stored = [_Interval(*burst) for burst in state.get[0]] if state.exists else []
        # New spans are ahead of the watermark, so they can't extend a session that it has closed.
        expired = [
            session
            for session in self._sessions(stored)
            if self._ends_by(session, watermark_ms)
        ]
        pending = [
            burst
            for burst in stored
            if not expired or burst.first_ms > expired[-1].last_ms
        ]
        bursts = _merge_intervals(sorted([*pending, *_spans(pdf_iter)]), self._is_pause)

        if bursts:
            state.update(
                ([(*burst[:3], list(map(tuple, burst.spans))) for burst in bursts],)
            )
            if (deadline := self._deadline(self._sessions(bursts)[0])) is not None:
                # A timeout fires only once the watermark is strictly past it.
                state.setTimeoutTimestamp(deadline - 1)
        else:
            state.remove()
        if closed := [
            span for session in expired if session.is_marked for span in session.spans
        ]:
            yield pd.DataFrame(closed, columns=["_batch", "_span"])

    def _sessions(self, bursts: list[_Interval]) -> list[_Interval]:
        return _merge_intervals(
            bursts, self._ends_by if self._splits_at_pauses else lambda *_: False
        )

    def _is_pause(self, burst: _Interval, time_ms: int) -> bool:
        return burst.last_ms + self._gap_ms <= time_ms

    def _deadline(self, session: _Interval) -> int | None:
        """Return the time at which the session expires from inactivity, or None if it never does."""
        timeout_ms = self._gap_ms if session.is_marked else self._idle_ms
        return None if timeout_ms is None else session.last_ms + timeout_ms

    def _ends_by(self, session: _Interval, time_ms: int) -> bool:
        deadline = self._deadline(session)
        return deadline is not None and deadline <= time_ms


def _spans(pdf_iter: Iterable[pd.DataFrame]) -> Iterator[_Interval]:
    for pdf in pdf_iter:
        spans = pdf[["_first", "_last", "_marker", "_batch", "_span"]]
        for first_ms, last_ms, is_marked, batch, span in spans.itertuples(
            index=False, name=None
        ):
            yield _Interval(first_ms, last_ms, is_marked, [(batch, span)])


def _merge_intervals(
    intervals: list[_Interval], is_closed_at: Callable[[_Interval, int], bool]
) -> list[_Interval]:
    """Merge each time-sorted interval into the previous one, unless that has closed by its start."""
    merged = []
    for interval in intervals:
        if not merged or is_closed_at(merged[-1], interval.first_ms):
            merged.append(interval._replace(spans=[]))
        first_ms, last_ms, is_marked, spans = merged[-1]
        spans.extend(interval.spans)
        is_marked = is_marked or interval.is_marked
        merged[-1] = _Interval(
            first_ms, max(last_ms, interval.last_ms), is_marked, spans
        )
    return merged
