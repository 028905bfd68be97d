"""Encoding, decoding and intersection of the positional posting lists in an index segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seriate.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    find_segment_indices,
    concat_ranges,
)

_SENTINEL_POSITION = 1 << 31
_CANDIDATE_BATCH_SIZE = 1 << 20


def encode_postings(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each sorted position list as varints (7 bits per byte, low bits first)."""
    deltas = np.diff(positions, prepend=0)
    deltas[bounds[:-1]] = positions[bounds[:-1]]
    byte_lengths = (
        np.searchsorted([1 << 7, 1 << 14, 1 << 21, 1 << 28], deltas, side="right") + 1
    )
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_offsets = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas > 0x7F
        data[write_offsets] = deltas & 0x7F | has_more << 7
        deltas = deltas[has_more] >> 7
        write_offsets = write_offsets[has_more] + 1
    return binary_array(data, byte_offsets[bounds])


def decode_postings(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_postings` into positions and list bounds."""
    data, byte_bounds = flatten_bytes(lists)
    byte_offsets = np.flatnonzero(np.append(True, data <= 0x7F))
    shifts = 7 * concat_ranges(0, np.diff(byte_offsets))
    prefix_sums = lengths_to_offsets((data & 0x7F).astype(np.int64) << shifts)[
        byte_offsets
    ]
    bounds = np.searchsorted(byte_offsets, byte_bounds)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


class Segment:
    """Posting lists for terms numbered in input order. Positions are relative to the segment."""

    def __init__(self, lists: pa.Array, doc_bounds: np.ndarray):
        self.positions, self.bounds = decode_postings(lists)
        self.counts = np.diff(self.bounds)
        self.doc_bounds = doc_bounds
        terms = np.repeat(np.arange(len(lists)), self.counts)
        self._keys = np.append(terms << 32 | self.positions, len(lists) << 32)

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all phrase matches as (phrase index, start, end) arrays, in bounded batches.

        Phrase i is the first `lengths[i]` terms in row i of `phrases`. The terms must appear in
        order within one document, with at most `slop` other words between the first and the last.
        """
        in_phrase = np.arange(phrases.shape[1]) < lengths[:, None]
        by_rarity = np.argsort(
            np.where(in_phrase, self.counts[phrases], _SENTINEL_POSITION), axis=1
        )
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        batch_ids = (
            lengths_to_offsets(self.counts[rarest] * (slop + 1))[:-1]
            // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            phrase_ids, start = self._candidates(
                batch, rarest[batch], by_rarity[:, 0], slop
            )
            for rank in range(1, phrases.shape[1]):
                offset = by_rarity[phrase_ids, rank]
                next_pos = self._next(phrases[phrase_ids, offset], start + offset)
                is_candidate = (next_pos <= start + offset + slop) | (
                    rank >= lengths[phrase_ids]
                )
                phrase_ids = phrase_ids[is_candidate]
                start = start[is_candidate]
            end = self._end_in_order(phrases, lengths, phrase_ids, start)
            doc_end = self.doc_bounds[find_segment_indices(self.doc_bounds, start) + 1]
            is_match = end <= np.minimum(start + lengths[phrase_ids] + slop, doc_end)
            yield phrase_ids[is_match], start[is_match], end[is_match]

    def _candidates(
        self, batch: np.ndarray, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions for each phrase, given an anchor term and its offset."""
        phrase_ids = np.repeat(batch, self.counts[terms])
        start = (
            self.positions[concat_ranges(self.bounds[terms], self.counts[terms])]
            - offsets[phrase_ids]
        )
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        return phrase_ids[start >= 0], start[start >= 0]

    def _end_in_order(
        self,
        phrases: np.ndarray,
        lengths: np.ndarray,
        phrase_ids: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return the exclusive end of the shortest in-order match beginning at each `start`."""
        last_pos = np.where(
            self._next(phrases[phrase_ids, 0], start) == start,
            start,
            _SENTINEL_POSITION,
        )
        for offset in range(1, phrases.shape[1]):
            next_pos = self._next(phrases[phrase_ids, offset], last_pos + 1)
            last_pos = np.where(offset < lengths[phrase_ids], next_pos, last_pos)
        return last_pos + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or the sentinel if none."""
        term_prefix = terms.astype(np.int64) << 32
        next_keys = self._keys[np.searchsorted(self._keys, term_prefix | positions)]
        return np.minimum(next_keys - term_prefix, _SENTINEL_POSITION)
