"""A tree index over fingerprints in Gray order, for Hamming range search (Tang et al., 2015).

Neighbours in Gray order share many bits. Each node stores only the bits common to all fingerprints
in its subtree that no ancestor already stores. A search accumulates the Hamming distance as it
descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_VISIT_BATCH_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """A single tree over many buckets. Fingerprints are only compared within the same bucket."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        codes = fingerprints.view(np.uint64)
        self._order = np.lexsort((gray_rank(codes), buckets))
        self._codes, buckets = codes[self._order], buckets[self._order]
        self._bucket_ends = np.searchsorted(buckets, buckets, side="right")

        # Each node's bit mask and expected bit values, by level from the leaves to the root.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self._codes
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _FANOUT)
            shared_mask = ~(and_bits ^ or_bits)
            pattern = and_bits
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, _FANOUT)[
                : len(shared_mask)
            ]
            self.levels.append((shared_mask & parent_diff_mask, pattern))
        self.levels.append((~(and_bits ^ or_bits), and_bits))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-bucket pair within `max_distance` bits once, in bounded-size batches."""
        all_queries = np.arange(len(self._codes))
        zeros = np.zeros_like(all_queries)
        stack = [(len(self.levels) - 1, all_queries, zeros, zeros.astype(np.uint8))]
        while stack:
            level, query, node, distance = stack.pop()
            masks, patterns = self.levels[level]
            diff_bits = (self._codes[query] ^ patterns[node]) & masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(distance <= max_distance)
            if level == 0:
                candidates = candidates[query[candidates] != node[candidates]]
                yield self._order[query[candidates]], self._order[node[candidates]]
                continue
            for start in range(0, len(candidates), _VISIT_BATCH_SIZE):
                batch = candidates[start : start + _VISIT_BATCH_SIZE]
                batch_rows, child = self._children(level - 1, query[batch], node[batch])
                stack.append(
                    (
                        level - 1,
                        query[batch[batch_rows]],
                        child,
                        distance[batch[batch_rows]],
                    )
                )

    def _children(
        self, level: int, query: np.ndarray, parent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the children at `level` that contain a later fingerprint in the query's bucket."""
        child = parent[:, None] * _FANOUT + np.arange(_FANOUT)
        width = _FANOUT**level
        start = np.maximum(child * width, query[:, None] + 1)
        has_candidates = start < np.minimum(
            (child + 1) * width, self._bucket_ends[query, None]
        )
        return np.nonzero(has_candidates)[0], child[has_candidates]
