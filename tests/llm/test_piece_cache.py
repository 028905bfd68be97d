"""Tests that PieceCache avoids re-encoding and returns the same IDs as the uncached encoder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seriate.llm.piece_cache import ID_TYPE, PieceCache

# Pieces that differ only in trailing null bytes or in bytes beyond a cache slot's capacity.
_PIECES = st.builds(
    bytes.__add__,
    st.sampled_from([b"", b"a" * 14, b" " * 30]),
    st.lists(st.sampled_from(b"\0ab"), max_size=3).map(bytes),
)


def one_id_per_visible_byte(pieces: pa.Array) -> pa.Array:
    id_arrays = (
        np.array(list(piece.replace(b" ", b"")), ID_TYPE)
        for piece in pieces.to_pylist()
    )
    return pa.array([ids.tobytes() for ids in id_arrays], pa.large_binary())


@settings(deadline=None)
@given(st.lists(st.lists(_PIECES, max_size=12), max_size=6), st.sampled_from([1, 8]))
def test_matches_uncached_encoder_despite_slot_collisions(batches, slot_bits):
    cache = PieceCache(one_id_per_visible_byte, slot_bits)
    for batch in batches * 2:
        pieces = pa.array(batch, pa.large_binary())
        assert cache(pieces) == one_id_per_visible_byte(pieces)


def test_only_new_and_oversized_pieces_miss_cache():
    encode_calls = []

    def encode(pieces: pa.Array) -> pa.Array:
        encode_calls.append(pieces.to_pylist())
        return one_id_per_visible_byte(pieces)

    cache = PieceCache(encode)
    cacheable = [b"a" * 15, b" " * 31]
    oversized = [b"a" * 16, b" " * 32]
    cache(pa.array(cacheable + oversized))
    cache(pa.array([b"new", *oversized, *cacheable]))
    assert encode_calls[1] == [b"new", *oversized]
