"""Decode proto3 messages without the optional protobuf package or JAR.

Decoding is vectorized with NumPy across all frames in an Arrow batch: each loop iteration consumes
one field from every frame that still has one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    forall,
    is_valid_utf8,
    lit,
    substring,
    transform,
    try_element_at,
    when,
)

from seriate.order import forbid_columns
from seriate.sources.feeds import MALFORMED, with_message_fields

# Protobuf field numbers. The field types are string, int32, int64 and optional bool.
MSG_KEY = 1
VALUE = 2
EVENT_TIMESTAMP = 3
IS_LAST_MSG = 4

# Protobuf wire types; 6 and 7 are undefined.
VARINT, FIXED64, LENGTH_DELIMITED, GROUP_START, GROUP_END, FIXED32 = range(6)

_MAX_FIELD_NUMBER = 2**29 - 1
_MAX_VARINT_BYTES = 10
_SCAN_SCHEMA = """
    struct<is_broken: boolean, keys: array<struct<start: int, length: int>>,
           value: int, event_timestamp: bigint, is_last_msg: boolean>
"""


def decode_wire(rows: DataFrame, body: str = "body") -> DataFrame:
    """Decode the message in each row's `body` column, adding `status` and the message fields.

    Fields may appear in any order and the last occurrence wins. Fields with an unknown number or
    an unexpected wire type are skipped. A frame is malformed if it is null, violates the wire
    format or contains a key that isn't valid UTF-8.
    """
    forbid_columns(rows, ["_scan", "_keys"])
    scan = col("_scan")
    keys = transform(
        scan["keys"], lambda key: substring(body, key.start + 1, key.length)
    )
    scanned_df = rows.withColumn("_scan", arrow_udf(_scan_frames, _SCAN_SCHEMA)(body))
    scanned_df = scanned_df.withColumn("_keys", keys.cast("array<string>"))
    is_valid = ~scan["is_broken"] & forall("_keys", lambda key: is_valid_utf8(key))
    fields = {name: scan[name] for name in ("value", "event_timestamp", "is_last_msg")}
    fields["msg_key"] = try_element_at("_keys", lit(-1))
    return with_message_fields(scanned_df, when(~is_valid, MALFORMED), fields).drop(
        "_scan", "_keys"
    )


class _FrameCursors:
    """Tracks a read position per frame. Methods take the indices of the frames to operate on."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1, 8 * bodies.offset)
        self.data = np.frombuffer(data or b"", np.uint8)
        self.start, self.end = bounds[:-1], bounds[1:]
        self.position = self.start.copy()
        self.is_broken = np.array(bodies.is_null())

    def unfinished(self, frames: np.ndarray) -> np.ndarray:
        return frames[
            ~self.is_broken[frames] & (self.position[frames] < self.end[frames])
        ]

    def varint(self, frames: np.ndarray) -> np.ndarray:
        values = np.zeros(len(frames), np.uint64)
        active = np.arange(len(frames))
        for byte_index in range(_MAX_VARINT_BYTES):
            is_truncated = self.position[frames[active]] >= self.end[frames[active]]
            self.is_broken[frames[active[is_truncated]]] = True
            active = active[~is_truncated]
            byte = self.data[self.position[frames[active]]]
            self.position[frames[active]] += 1
            values[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            active = active[byte >= 0x80]
            if not len(active):
                break
        self.is_broken[frames[active]] = True
        return values

    def skip(self, frames: np.ndarray, n_bytes: np.ndarray) -> None:
        in_bounds = n_bytes <= (self.end[frames] - self.position[frames]).astype(
            np.uint64
        )
        self.is_broken[frames[~in_bounds]] = True
        self.position[frames[in_bounds]] += n_bytes[in_bounds].astype(np.int64)


class _GroupTracker:
    """Tracks the open legacy protobuf groups in each frame so their contents can be skipped."""

    def __init__(self, n_frames: int):
        self.is_inside = np.zeros(n_frames, bool)
        self._open = defaultdict(list)

    def follow(self, frame: int, number: int, wire_type: int) -> bool:
        """Open or close a group. Return False if an end tag doesn't match the innermost group."""
        group_stack = self._open[frame]
        if wire_type == GROUP_START:
            group_stack.append(number)
        elif not group_stack or group_stack.pop() != number:
            return False
        self.is_inside[frame] = bool(group_stack)
        return True


def _scan_frames(bodies: pa.Array) -> pa.Array:
    """Decode each frame's varint fields and locate its keys, which are extracted in the JVM."""
    n_frames = len(bodies)
    cursors = _FrameCursors(bodies)
    groups = _GroupTracker(n_frames)
    values = np.zeros((IS_LAST_MSG + 1, n_frames), np.uint64)
    is_absent = np.ones(values.shape, bool)
    key_locations = [np.empty((0, 3), np.int64)]

    frames = cursors.unfinished(np.arange(n_frames))
    while len(frames):
        field, wire_type = np.divmod(cursors.varint(frames), np.uint64(8))
        is_invalid_tag = (
            (field == 0) | (field > _MAX_FIELD_NUMBER) | (wire_type > FIXED32)
        )
        cursors.is_broken[frames] |= is_invalid_tag
        for i in np.flatnonzero((wire_type == GROUP_START) | (wire_type == GROUP_END)):
            cursors.is_broken[frames[i]] |= not groups.follow(
                frames[i], field[i], wire_type[i]
            )
        field[groups.is_inside[frames]] = 0

        is_varint = wire_type == VARINT
        is_delimited = wire_type == LENGTH_DELIMITED
        varints = np.zeros(len(frames), np.uint64)
        varints[is_varint | is_delimited] = cursors.varint(
            frames[is_varint | is_delimited]
        )
        is_known = is_varint & (field >= VALUE) & (field <= IS_LAST_MSG)
        values[field[is_known], frames[is_known]] = varints[is_known]
        is_absent[field[is_known], frames[is_known]] = False
        offset = cursors.position[frames] - cursors.start[frames]
        locations = np.column_stack([frames, offset, varints.astype(np.int64)])
        key_locations.append(locations[is_delimited & (field == MSG_KEY)])

        fixed_size = 8 * (wire_type == FIXED64) + 4 * (wire_type == FIXED32)
        cursors.skip(
            frames, np.where(is_delimited, varints, fixed_size.astype(np.uint64))
        )
        frames = cursors.unfinished(frames)

    return pa.StructArray.from_arrays(
        [
            pa.array(cursors.is_broken | groups.is_inside),
            _group_keys_by_frame(np.concatenate(key_locations), n_frames),
            pa.array(values[VALUE].astype(np.int32), mask=is_absent[VALUE]),
            pa.array(
                values[EVENT_TIMESTAMP].astype(np.int64),
                mask=is_absent[EVENT_TIMESTAMP],
            ),
            pa.array(values[IS_LAST_MSG] != 0, mask=is_absent[IS_LAST_MSG]),
        ],
        ["is_broken", "keys", "value", "event_timestamp", "is_last_msg"],
    )


def _group_keys_by_frame(locations: np.ndarray, n_frames: int) -> pa.ListArray:
    frame, start, length = (
        locations[np.argsort(locations[:, 0], kind="stable")].astype(np.int32).T
    )
    byte_ranges = pa.StructArray.from_arrays([start, length], ["start", "length"])
    offsets = np.searchsorted(frame, np.arange(n_frames + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, byte_ranges)
