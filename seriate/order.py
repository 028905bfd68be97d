"""How the caller's columns identify a key and put its rows in order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriate.functions.times import epoch_ms

TIME = "t_ms"
"""The column in which operators keep event time, floored to epoch milliseconds."""

RESERVED_COLUMNS = """
    _amount _arrival _batch _bucket _change _claim _count _draw _due_ms _earlier _end _ended_since
    _first _first_buffer _gap _inside _instant _is_end _is_input _is_late _key _last _latch _marker
    _markers _member _members _n_before _n_flushes _new _next _next_end _opens _opens_burst _own_gap
    _owner _pause _reach _role _row _rows _rows_before _since _slice _span _splits _stale_marker
    _stale_markers_before _start _starts_stale _step _wanted
""".split()
"""Names that operators use on the way. An input that has one is refused, as it could be lost."""

_RESERVED_PREFIXES = ("_far_", "_near_")


@dataclass(frozen=True)
class EventOrder:
    """Rows belong together when `keys` are equal, and follow each other by `time`, then `ties`.

    Keys compare exactly and null is a key like any other. `time` names a timestamp or a column
    of epoch ms. Rows that are equal in all three come out in no particular order.
    """

    keys: Sequence[str]
    time: str = TIME
    ties: Sequence[str] = ()

    def __post_init__(self) -> None:
        for field in ("keys", "ties"):
            names = getattr(self, field)
            object.__setattr__(
                self, field, (names,) if isinstance(names, str) else tuple(names)
            )
        if not self.keys:
            raise ValueError("at least one key column is needed")

    @property
    def sort_columns(self) -> tuple[str, ...]:
        """The columns that order one key's rows once they are `timed`."""
        return (TIME, *self.ties)

    def with_time(self, rows: DataFrame) -> DataFrame:
        """Check the column names and add `t_ms`, which is null for rows without a time."""
        require_columns(rows, [*self.keys, self.time, *self.ties])
        forbid_reserved_columns(rows)
        if self.time != TIME:
            forbid_columns(rows, [TIME])
        return rows.withColumn(TIME, epoch_ms(rows, self.time))

    def timed(self, rows: DataFrame) -> DataFrame:
        """The rows that have a time, with `t_ms`."""
        return self.with_time(rows).where(col(self.time).isNotNull())

    def payload(self, rows: DataFrame) -> list[str]:
        """All columns of `rows` but the keys."""
        return [name for name in rows.columns if name not in self.keys]


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Reject unknown column names before any job starts."""
    unknown = [name for name in names if name not in rows.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; the input has {rows.columns}")


def forbid_reserved_columns(rows: DataFrame) -> None:
    """Reject input columns that an operator would take for its own."""
    prefixed = (
        name for name in rows.columns if name.lower().startswith(_RESERVED_PREFIXES)
    )
    forbid_columns(rows, [*RESERVED_COLUMNS, *prefixed])


def forbid_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Reject input columns that an operator's own output would hide."""
    present = {name.lower() for name in rows.columns}
    taken = [name for name in names if name.lower() in present]
    if taken:
        raise ValueError(
            f"columns {taken} are added by this operator; rename them in the input"
        )
