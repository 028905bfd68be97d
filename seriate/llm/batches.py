"""Vectorized NumPy helpers for text batches that avoid Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """Flattened words of several texts. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that reaches `target_bytes`."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(sizes.astype(np.int64) + _ROW_BYTES)
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive `offsets`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase A-Z and split on the ASCII `separators`. Space is always a separator."""
    data, text_offsets = flatten_bytes(texts)
    table = bytes(
        0x20 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = data != 0x20
    after_boundary = np.append(True, ~in_word)
    after_boundary[text_offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
    return TokenizedTexts(
        binary_array(data[in_word], word_offsets),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, given the segment `offsets`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_inverted_index(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, their positions grouped by word, and the offsets of the groups."""
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    return encoded.dictionary, positions, lengths_to_offsets(np.bincount(codes))
