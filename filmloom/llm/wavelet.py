"""Wavelet matrix: an integer sequence stored as bit planes, supporting rank and select queries.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Plane 0 stores each value's most
significant bit. The values are then stably partitioned by that bit, zeros first, plane 1 stores the
next bit, and so on. A rank directory of cumulative popcounts per 512-bit block adds 1/16 overhead.
"""

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_LOW_BIT_MASKS = np.array([2**n - 1 for n in range(9)], np.uint8)
# Elements processed per chunk, sized so that temporary arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15


class WaveletMatrix:
    def __init__(self, size: int, planes: bytes, directory: bytes):
        n_blocks = size // _BLOCK_BITS + 1
        self.size = size
        self.planes = np.frombuffer(planes, np.uint8).reshape(
            -1, n_blocks, _BLOCK_BYTES
        )
        self.directory = np.frombuffer(directory, "<u4").reshape(-1, n_blocks + 1)
        self._zeros = size - self.directory[:, -1].astype(np.int64)
        self._depth = len(self.planes)

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Index fewer than 2**32 unsigned values, using one plane per bit of the maximum value."""
        size = len(values)
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value), copy=False)
        depth = max_value.bit_length()
        n_blocks = size // _BLOCK_BITS + 1
        planes = np.zeros((depth, n_blocks * _BLOCK_BYTES), np.uint8)
        for level, plane in enumerate(planes):
            bits = (values & (1 << (depth - 1 - level))) != 0
            plane[: (size + 7) // 8] = np.packbits(bits, bitorder="little")
            values = np.concatenate(
                [
                    values[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in _chunk_slices(size)
                ]
            )
        popcounts = (
            np.bitwise_count(planes.view(np.uint64))
            .reshape(depth, n_blocks, -1)
            .sum(axis=2)
        )
        directory = np.pad(popcounts.cumsum(axis=1), ((0, 0), (1, 0))).astype("<u4")
        return cls(size, planes.tobytes(), directory.tobytes())

    def decode(self) -> np.ndarray:
        """Reconstruct the sequence by inverting the partitions from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type(2**self._depth - 1))
        buffer = np.empty_like(values)
        for level in reversed(range(self._depth)):
            bits = np.unpackbits(
                self.planes[level], count=self.size, bitorder="little"
            ).view(bool)
            values[self._zeros[level] :] |= 1 << (self._depth - 1 - level)
            offset = 0
            for mask in (~bits, bits):
                for chunk in _chunk_slices(self.size):
                    indices = np.flatnonzero(mask[chunk])
                    buffer[chunk][indices] = values[offset : offset + len(indices)]
                    offset += len(indices)
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level in range(self._depth):
            bits = self.planes[level].ravel()[positions // 8] >> (positions % 8) & 1
            values = values * 2 + bits
            positions = self._descend(level, positions, bits)
        return values

    def rank(self, values: np.ndarray, end: int) -> np.ndarray:
        """Count the occurrences of each of ``values`` before position ``end``."""
        counts = self._follow(values, end) - self._follow(values, 0)
        return np.where(values >> self._depth == 0, counts, 0)

    def select(self, value: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``value``."""
        positions = self._follow(np.array([value]), 0) + occurrences
        for level in reversed(range(self._depth)):
            bit = value >> (self._depth - 1 - level) & 1
            for chunk in _chunk_slices(len(positions)):
                positions[chunk] = self._nth_bit(
                    level, bit, positions[chunk] - bit * self._zeros[level]
                )
        return positions

    def _follow(self, values: np.ndarray, position: int) -> np.ndarray:
        positions = np.full(len(values), position, np.int64)
        for level in range(self._depth):
            positions = self._descend(
                level, positions, values >> (self._depth - 1 - level) & 1
            )
        return positions

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_mask = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8)
        ]
        n_ones = np.bitwise_count(self.planes[level, block] & prefix_mask).sum(
            axis=1, dtype=np.int64
        )
        n_ones += self.directory[level, block]
        return np.where(bits, self._zeros[level] + n_ones, positions - n_ones)

    def _nth_bit(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        n_ones = self.directory[level].astype(np.int64)
        block_ranks = n_ones if bit else np.arange(len(n_ones)) * _BLOCK_BITS - n_ones
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(self.planes[level, block], axis=1, bitorder="little") == bit
        )
        exceeds_rank = (
            matches.cumsum(axis=1, dtype=np.int16)
            > (ranks - block_ranks[block])[:, None]
        )
        return block * _BLOCK_BITS + exceeds_rank.argmax(axis=1)


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, max(size, 1), _CHUNK_SIZE)
    ]
