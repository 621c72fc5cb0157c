"""Find pairs of 64-bit codes within a Hamming radius, 64 comparisons at a time.

Codes are bit-sliced: word ``k`` of bit plane ``b`` holds bit ``b`` of the 64 codes in block ``k``,
one per lane. Each code is compared with a whole block, plane by plane. The 64 distance counters are
also bit-sliced, one word per counter bit, and a carry-save adder accumulates two planes per step.
"""

from collections.abc import Iterator

import numpy as np

from filmloom.llm import ragged

LANES = 64
_LOW_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)
_BLOCKS_PER_BATCH = 2**14
_PLANES_BETWEEN_SWEEPS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, LANES)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits into one word, least significant bit first."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def find_pairs_within_radius(
    codes: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``."""
    padded = np.pad(codes, (0, -len(codes) % LANES))
    planes = pack_bits(unpack_bits(padded).T).reshape(LANES, -1)
    starts = np.arange(1, len(codes) + 1)
    first_block = starts // LANES
    n_blocks = np.where(ends > starts, (ends - 1) // LANES - first_block + 1, 0)

    for batch_slice, _ in ragged.batch_slices(n_blocks, _BLOCKS_PER_BATCH):
        rows = batch_slice.start + ragged.sequence_indices(n_blocks[batch_slice])
        blocks = ragged.concat_ranges(first_block[batch_slice], n_blocks[batch_slice])
        low, high = (
            np.clip(bounds[rows] - blocks * LANES, 0, LANES)
            for bounds in (starts, ends)
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        match_indices, lane_masks = _find_lanes_within_radius(
            planes, codes[rows], blocks, lane_masks, radius
        )
        hits, lanes = np.nonzero(unpack_bits(lane_masks))
        yield rows[match_indices[hits]], blocks[match_indices[hits]] * LANES + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    codes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each code with its block's selected lanes; return matching indices and lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(codes), _LOW_LANE_MASKS[(bias >> d & 1) * LANES])
        for d in range(counter_width)
    ]
    candidate_indices = np.arange(len(codes))

    for bit in range(0, LANES, 2):
        a, b = (planes[n][blocks] ^ -(codes >> n & 1) for n in (bit, bit + 1))
        partial_sum = a ^ b
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (a & b) | (
            counter_bits[0] & partial_sum
        )
        for d in range(1, counter_width):
            counter_bits[d], carry = counter_bits[d] ^ carry, counter_bits[d] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_SWEEPS == 0:
            active = np.flatnonzero(lane_masks)
            state = (
                array[active]
                for array in (
                    candidate_indices,
                    codes,
                    blocks,
                    lane_masks,
                    *counter_bits,
                )
            )
            candidate_indices, codes, blocks, lane_masks, *counter_bits = state
            if not len(active):
                break
    return candidate_indices, lane_masks
