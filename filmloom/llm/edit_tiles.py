"""Find word pairs at edit distance 1 by comparing dense tiles of their code points.

Two distinct words whose lengths differ by at most one are a single insertion, deletion or
substitution apart if and only if their common prefix and suffix lengths sum to at least the longer
length minus one. This needs only two comparisons of padded matrices and no edit distance table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm import ragged
from filmloom.llm.words import to_space_delimited_bytes

TILE_WORDS = 16

_CELLS_PER_BATCH = 2**21


class CodePoints:
    """The code points of an array of words, offset by one to reserve 0 for padding."""

    def __init__(self, words: pa.Array):
        code_points = (
            np.frombuffer(
                to_space_delimited_bytes(words)[0].decode().encode("utf-32-le"), "<u4"
            )
            + 1
        )
        self._points = code_points.astype(
            np.min_scalar_type(code_points.max(initial=1))
        )
        self.sizes = pc.utf8_length(words).to_numpy()
        self._starts = ragged.start_offsets(self.sizes.astype(np.int64) + 1)

    def common_run(
        self, left: np.ndarray, right: np.ndarray, from_end: bool
    ) -> np.ndarray:
        """Return pairwise common prefix or suffix lengths for tiles of shape (words, tiles)."""
        width = int(max(self.sizes[left].max(), self.sizes[right].max()))
        left_chars, right_chars = (
            self._padded(tile, width, from_end) for tile in (left, right)
        )
        # Weights decrease with position, so the maximum identifies the first mismatch.
        weights = np.arange(width, 0, -1, np.min_scalar_type(width))[
            :, None, None, None
        ]
        max_weight = ((left_chars[:, :, None] != right_chars[:, None]) * weights).max(
            axis=0
        )
        return width - max_weight.astype(np.int32)

    def _padded(self, tile: np.ndarray, width: int, from_end: bool) -> np.ndarray:
        offsets = np.arange(width)[:, None, None]
        sizes = self.sizes[tile]
        indices = self._starts[tile] + (sizes - 1 - offsets if from_end else offsets)
        return self._points.take(indices, mode="clip") * (offsets < sizes)


def find_single_edit_pairs(
    words: pa.Array,
    block_sizes: np.ndarray,
    word_lengths: np.ndarray,
    edit_starts: np.ndarray,
    edit_ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the words at edit distance 1 within each block.

    Words must be contiguous by block and distinct within each block. A block emits only the pairs
    whose longer word matches its ``word_lengths`` entry and whose first mismatch falls in its
    range from ``edit_starts`` (inclusive) to ``edit_ends`` (exclusive).
    """
    code_points = CodePoints(words)
    block_ends = np.cumsum(block_sizes)
    for block, left, right in _tile_pairs(block_sizes, word_lengths):
        is_pair = (left[:, None] < right[None]) & (right < block_ends[block])[None]
        left, right = (
            np.minimum(tile, block_ends[block] - 1) for tile in (left, right)
        )
        prefix = code_points.common_run(left, right, from_end=False)
        suffix = code_points.common_run(left, right, from_end=True)
        row, column, tile = np.nonzero(
            is_pair & (prefix + suffix >= word_lengths[block] - 1)
        )

        left_idx = left[row, tile]
        right_idx = right[column, tile]
        block_idx = block[tile]
        edit_pos = prefix[row, column, tile]
        max_length = np.maximum(
            code_points.sizes[left_idx], code_points.sizes[right_idx]
        )
        in_block = (
            (max_length == word_lengths[block_idx])
            & (edit_starts[block_idx] <= edit_pos)
            & (edit_pos < edit_ends[block_idx])
        )
        yield left_idx[in_block], right_idx[in_block]


def _tile_pairs(
    block_sizes: np.ndarray, word_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of equal-sized tile pairs as block indices and both tiles' word indices."""
    starts = ragged.start_offsets(block_sizes)
    max_tile_sizes = np.sqrt(_CELLS_PER_BATCH / word_lengths).clip(1, TILE_WORDS)
    tile_sizes = 2 ** np.ceil(np.log2(np.minimum(block_sizes, max_tile_sizes))).astype(
        np.int64
    )
    for tile_size in np.unique(tile_sizes[block_sizes > 1]):
        blocks = np.flatnonzero((tile_sizes == tile_size) & (block_sizes > 1))
        blocks = blocks[np.argsort(word_lengths[blocks], kind="stable")]
        n_tiles = -(-block_sizes[blocks] // tile_size)
        tile_idx = ragged.concat_ranges(0, n_tiles)
        n_pairs = np.repeat(n_tiles, n_tiles) - tile_idx
        block = np.repeat(np.repeat(blocks, n_tiles), n_pairs)
        left = starts[block] + tile_size * np.repeat(tile_idx, n_pairs)
        right = starts[block] + tile_size * ragged.concat_ranges(tile_idx, n_pairs)
        offsets = np.arange(tile_size)[:, None]
        for batch_slice, _ in ragged.batch_slices(
            tile_size * tile_size * word_lengths[block].astype(np.int64),
            _CELLS_PER_BATCH,
        ):
            yield block[batch_slice], left[batch_slice] + offsets, right[
                batch_slice
            ] + offsets
