"""Exact Hamming search over 64-bit codes by multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each of a code's four 16-bit substrings has its own hash table. Two codes that differ in fewer than
``4 * (s + 1)`` bits differ in at most ``s`` bits of some substring, so probing every table within
Hamming distance ``s`` of the query retrieves all such codes.
"""

from collections.abc import Iterator

import numpy as np

from filmloom.llm import ragged

CODE_BITS = 64
SUBSTRINGS = 4
SUBSTRING_BITS = CODE_BITS // SUBSTRINGS
_TABLE_STARTS = np.arange(SUBSTRINGS) << SUBSTRING_BITS


class MultiIndex:
    def __init__(self, codes: np.ndarray):
        self._codes = codes
        buckets = _bucket_ids(codes).ravel()
        self._rows = np.argsort(buckets, kind="stable") // SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts, self._filled = ragged.start_offsets(self._sizes), self._sizes > 0
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == n) for n in range(SUBSTRING_BITS + 1)
        ]

    def rings(self, code: np.uint64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Lazily search for neighbors of ``code`` at increasing Hamming radii.

        Each step yields a radius, the rows within it that have not been yielded yet, and their
        distances.
        """
        query_buckets = _bucket_ids(np.array([code], np.uint64)).T
        rows = np.zeros(0, np.intp)
        distances = np.zeros(0, np.uint8)
        prev_radius = -1
        for flip_masks in self._flips:
            probe_buckets = (query_buckets ^ flip_masks).ravel()
            probe_buckets = probe_buckets.compress(self._filled[probe_buckets])
            candidates = self._rows[
                ragged.concat_ranges(
                    self._starts[probe_buckets], self._sizes[probe_buckets]
                )
            ]
            rows = np.concatenate([rows, candidates])
            distances = np.concatenate(
                [distances, np.bitwise_count(self._codes[candidates] ^ code)]
            )
            radius = prev_radius + SUBSTRINGS
            neighbors = np.sort(
                rows.compress((distances > prev_radius) & (distances <= radius))
            )
            neighbors = neighbors[np.diff(neighbors, prepend=-1) > 0]
            yield radius, neighbors, np.bitwise_count(self._codes[neighbors] ^ code)
            prev_radius = radius


def _bucket_ids(codes: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(codes).view(np.uint16).reshape(-1, SUBSTRINGS)
        + _TABLE_STARTS
    )
