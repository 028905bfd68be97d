"""Parallel prefix scans for order-dependent state, such as state machines and saturating counters.

Each row applies a transition function to the state. If transitions can be encoded as short numeric
vectors and are closed under composition, a slice can be reduced to a single transition without
knowing its starting state. Only those per-slice transitions need to be chained for each key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    isnan,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from seriate.operators.timeline import SLICE, Timeline


class Recurrence(Protocol):
    """A family of state transitions that is closed under composition."""

    @property
    def identity(self) -> Sequence[float]:
        """The vector encoding of the no-op transition."""

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compose transitions row-wise, applying `first` and then `second`."""

    def state(self, transition: Column) -> Column:
        """Return the result of applying `transition` to the initial state."""


@dataclass(frozen=True)
class StateMachine:
    """A finite-state machine. `moves` maps each input to {from: to}; anything else is a no-op.

    A transition holds the target state index for every state. `states[0]` is the initial state.
    """

    states: Sequence[str]
    moves: Mapping[str, Mapping[str, str]]

    @property
    def identity(self) -> Sequence[float]:
        return range(len(self.states))

    def change(self, symbol: Column) -> Column:
        transition = _double_array(self.identity)
        for name, state_map in self.moves.items():
            targets = [
                self.states.index(state_map.get(state, state)) for state in self.states
            ]
            transition = when(symbol == name, _double_array(targets)).otherwise(
                transition
            )
        return transition

    def is_illegal(self, state: Column, symbol: Column) -> Column:
        """Return whether `symbol` is a known input with no transition defined from `state`."""
        illegal = lit(False)
        for name, state_map in self.moves.items():
            illegal = when(symbol == name, ~state.isin(*state_map)).otherwise(illegal)
        return illegal

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.take_along_axis(second, first.astype(np.intp), axis=1)

    def state(self, transition: Column) -> Column:
        return get(lit(list(self.states)), transition[0].cast("int"))


@dataclass(frozen=True)
class SaturatingSum:
    """An integer running total that starts at `low` and is clamped to [`low`, `high`] at each step.

    A transition (shift, floor, ceiling) adds the shift and clamps the result.
    """

    low: int
    high: int

    @property
    def identity(self) -> Sequence[float]:
        return (0, self.low, self.high)

    def change(self, amount: Column) -> Column:
        return _double_array([amount, self.low, self.high])

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        bounds = np.clip(first[:, 1:] + second[:, :1], second[:, 1:2], second[:, 2:])
        return np.column_stack([first[:, 0] + second[:, 0], bounds])

    def state(self, transition: Column) -> Column:
        return least(
            greatest(self.low + transition[0], transition[1]), transition[2]
        ).cast("int")


@dataclass(frozen=True)
class ExponentialSmoothing:
    """Tracks the latest value and an exponential moving average seeded with the first value.

    A transition (decay, gain, first, latest) maps an average x to decay * x + gain. It also stores
    the first and latest values in its range, or NaN if there are none.
    """

    weight: float

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError(f"weight must lie between 0 and 1, not {self.weight}")

    @property
    def identity(self) -> Sequence[float]:
        return (1, 0, np.nan, np.nan)

    def change(self, value: Column) -> Column:
        """Return the transition for `value`. Null, NaN and infinite values are no-ops."""
        transition = _double_array([1 - self.weight, self.weight * value, value, value])
        return when(F.abs(value) < float("inf"), transition).otherwise(
            _double_array(self.identity)
        )

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                first[:, 0] * second[:, 0],
                first[:, 1] * second[:, 0] + second[:, 1],
                np.where(np.isnan(first[:, 2]), second[:, 2], first[:, 2]),
                np.where(np.isnan(second[:, 3]), first[:, 3], second[:, 3]),
            ]
        )

    def state(self, transition: Column) -> Column:
        decay, gain, first, latest = (transition[i] for i in range(4))
        average = when(decay == 1 - self.weight, first).otherwise(decay * first + gain)
        return when(
            ~isnan(first), struct(latest.alias("latest"), average.alias("average"))
        )


def replay_states(
    timeline: Timeline,
    recurrence: Recurrence,
    transition: Column,
    session_labels: DataFrame | None = None,
) -> DataFrame:
    """Return the timeline's rows with `state_before` and `state_after` columns.

    If `session_labels` from `session_timeline` is given, the state resets at the start of each
    session and the session columns are added to the rows.
    """
    transitions = timeline.with_columns(_change=transition)
    identity = _double_array(recurrence.identity)
    projected_df = transitions.sliced.select(
        *transitions.slice_id, *transitions.order, "_change", identity.alias("_start")
    )
    reduced_df = _scan(
        projected_df,
        transitions.slice_id,
        transitions.order,
        recurrence,
        last_only=True,
    )
    reduced_df = reduced_df.select(*transitions.slice_id, "_change")

    group_cols = transitions.key_id
    if session_labels is not None:
        reduced_df = reduced_df.join(session_labels.hint("merge"), transitions.slice_id)
        group_cols = [*group_cols, "session_no"]
    previous = lag("_change").over(Window.partitionBy(*group_cols).orderBy(SLICE))
    lagged_df = reduced_df.withColumns(
        {"_change": coalesce(previous, identity), "_start": identity}
    )
    start_states = _scan(lagged_df, group_cols, [SLICE], recurrence)
    start_states = start_states.drop("_start").withColumnRenamed("_change", "_start")

    replayed_df = _scan(
        transitions.attach(start_states).sliced,
        transitions.slice_id,
        transitions.order,
        recurrence,
    )
    state_cols = {
        "state_before": recurrence.state(col("_start")),
        "state_after": recurrence.state(col("_change")),
    }
    return (
        timeline.unpack(replayed_df).withColumns(state_cols).drop("_start", "_change")
    )


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    recurrence: Recurrence,
    last_only: bool = False,
) -> DataFrame:
    """Prefix-scan each group's `_change`, seeded with its `_start`, one Arrow batch at a time.

    In the output, `_start` holds the exclusive scan and `_change` holds the inclusive scan.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    flag_cols = {
        "_opens": row_number().over(window) == 1,
        "_wanted": lead("_change").over(window).isNull() if last_only else lit(True),
    }
    compose = recurrence.compose
    width = len(recurrence.identity)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            is_start = batch["_opens"].to_numpy(zero_copy_only=False)
            before, after = (
                _to_matrix(batch[name], width) for name in ("_start", "_change")
            )
            if not is_start[0]:
                before[0], is_start[0] = carry, True
            after[is_start] = compose(before[is_start], after[is_start])
            positions = np.arange(len(is_start))
            offset_in_group = positions - np.maximum.accumulate(positions * is_start)
            for level in range(int(offset_in_group.max()).bit_length()):
                indices = positions[offset_in_group >= 1 << level]
                after[indices] = compose(after[indices - (1 << level)], after[indices])
            before[~is_start] = after[positions[~is_start] - 1]
            carry = after[-1]
            batch = _with_matrix(
                _with_matrix(batch, "_start", before), "_change", after
            )
            yield batch.filter(batch["_wanted"]).drop_columns(["_opens", "_wanted"])

    sorted_df = df.withColumns(flag_cols).sortWithinPartitions(*group_cols, *order_by)
    return sorted_df.mapInArrow(scan_batches, df.schema)


def _double_array(values: Sequence[Column | float]) -> Column:
    return array(*map(lit, values)).cast("array<double>")


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return np.array(list_array.flatten()).reshape(-1, width)


def _with_matrix(
    batch: pa.RecordBatch, name: str, matrix: np.ndarray
) -> pa.RecordBatch:
    index = batch.schema.get_field_index(name)
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    list_array = pa.ListArray.from_arrays(
        offsets, matrix.ravel(), type=batch.field(index).type
    )
    return batch.set_column(index, batch.field(index), list_array)
