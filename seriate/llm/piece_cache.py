"""A fixed-size, direct-mapped cache of token ids for short pieces of text.

Each piece hashes to one slot and evicts its previous entry. The slot also stores the piece as its
key, so a hash collision causes a cache miss and never an incorrect result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seriate.llm.batches import binary_array, lengths_to_offsets, flatten_bytes

ID_TYPE = np.dtype("<u4")

Encode = Callable[[pa.Array], pa.Array]
"""Maps each UTF-8 piece to its token ids, packed as `ID_TYPE` into one binary value."""

# Key and id rows are both length-prefixed. A piece that overflows either is not cached.
_KEY_WIDTH = 32
_IDS_WIDTH = 16

# Odd multipliers, one for each eight bytes of a key.
_HASH_FACTORS = (
    np.random.default_rng(0).integers(1 << 64, size=_KEY_WIDTH // 8, dtype="u8") | 1
)


class PieceCache:
    """An `Encode` wrapper that calls `encode` only on cache misses. Each slot uses 96 bytes."""

    def __init__(self, encode: Encode, slot_bits: int = 20):
        self._encode, self._slot_bits = encode, slot_bits
        self._keys = np.zeros((1 << slot_bits, _KEY_WIDTH // 8), np.uint64)
        self._ids = np.zeros((1 << slot_bits, _IDS_WIDTH), ID_TYPE)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        keys, key_fits = _to_padded_rows(*flatten_bytes(pieces), _KEY_WIDTH)
        keys = keys.view(np.uint64)
        slots = (keys @ _HASH_FACTORS >> 64 - self._slot_bits).astype(np.int64)
        is_hit = key_fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = _from_padded_rows(self._ids.take(slots[hits], axis=0))
        if len(misses) == 0:
            return cached

        encoded = self._encode(pieces.take(misses))
        ids, ids_fit = _to_padded_rows(*flatten_ids(encoded), _IDS_WIDTH)
        cacheable = np.flatnonzero(key_fits[misses] & ids_fit)
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            ids[cacheable[first]],
        )

        gather_indices = (
            np.where(is_hit, is_hit.cumsum(), len(hits) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(gather_indices)


def flatten_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and the offsets of each value."""
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _to_padded_rows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return slices of `data` as length-prefixed, zero-padded rows and a mask of those that fit."""
    lengths = np.diff(offsets)
    rows = sliding_window_view(np.pad(data, (1, width)), width)[offsets[:-1]]
    rows[:, 0] = np.minimum(lengths, width)
    rows *= np.arange(width, dtype=rows.dtype) <= rows[:, :1]
    return rows, lengths < width


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    values, lengths = rows[:, 1:], rows[:, 0]
    is_used = np.arange(values.shape[1], dtype=rows.dtype) < lengths[:, None]
    return binary_array(values[is_used], lengths_to_offsets(lengths))
