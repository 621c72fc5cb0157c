"""Smith-Waterman local alignment, vectorized over pairs of word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm import ragged

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell is packed as score * _SCORE_UNIT + the alignment's start position in the passage.
_SCORE_UNIT = 2**32
_CELLS_PER_ROW = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def align(items: pa.ListArray, passages: pa.ListArray) -> np.ndarray:
    """Return each pair's best local alignment as three rows: scores, passage starts, passage ends.

    Ties are broken by the earliest end position in the item, then in the passage.
    """
    lengths = passages.value_lengths().to_numpy()
    length_order = np.argsort(lengths, kind="stable")
    best = np.zeros((3, len(items)), np.int64)
    bucket_ids = np.log2(lengths[length_order] + 1).astype(int)
    for bucket in np.split(length_order, np.flatnonzero(np.diff(bucket_ids)) + 1):
        for batch_slice, _ in ragged.batch_slices(lengths[bucket], _CELLS_PER_ROW):
            pair_ids = bucket[batch_slice]
            best[:, pair_ids] = _align_padded(
                *_pad(items.take(pair_ids)), *_pad(passages.take(pair_ids))
            )
    return best


def score_upper_bounds(items: pa.ListArray, passages: pa.ListArray) -> np.ndarray:
    """Compute an upper bound on each pair's alignment score in time linear in its word count.

    A passage word can only match if it occurs in the item, and two consecutive matches incur a gap
    penalty unless the item contains the same bigram. The bound is derived from the maximum
    subarray sum of these per-word scores.
    """

    def hash_ngrams(
        sequences: pa.ListArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair_ids = np.repeat(
            np.arange(len(sequences)), sequences.value_lengths().to_numpy()
        )
        unigrams = (
            sequences.flatten().to_numpy().view(np.uint64)
            + pair_ids.view(np.uint64) * _HASH_MULTIPLIER
        )
        return pair_ids, unigrams, unigrams * _HASH_MULTIPLIER + np.roll(unigrams, 1)

    _, item_unigrams, item_bigrams = hash_ngrams(items)
    pair_ids, passage_unigrams, passage_bigrams = hash_ngrams(passages)
    has_unigram = pc.is_in(passage_unigrams, pa.array(item_unigrams)).to_numpy(False)
    has_bigram = pc.is_in(passage_bigrams, pa.array(item_bigrams)).to_numpy(False)
    scores = np.where(
        has_unigram,
        MATCH + GAP * (np.roll(has_unigram, 1) & ~has_bigram),
        max(MISMATCH, GAP),
    )
    # Offset each pair far below the previous one so that no subarray crosses a pair boundary.
    prefix_sums = np.cumsum(scores) - pair_ids * _SCORE_UNIT
    upper_bounds = np.zeros(len(items), np.int64)
    np.maximum.at(
        upper_bounds,
        pair_ids,
        prefix_sums - np.minimum.accumulate(prefix_sums - scores),
    )
    # No gap penalty applies before the first word of an alignment.
    return upper_bounds - GAP


def _pad(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = sequences.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, np.int64)
    padded[mask] = sequences.flatten().to_numpy()
    return padded, mask


def _align_padded(items, item_mask, passages, passage_mask) -> np.ndarray:
    """Fill the DP matrices one item word at a time. Padding never matches, so it adds no score."""
    pair_ids = np.arange(len(items))
    positions = np.arange(passages.shape[1] + 1)
    gap_penalties = positions * GAP * _SCORE_UNIT
    cells = np.tile(positions, (len(items), 1))
    best = np.zeros((3, len(items)), np.int64)
    for word, word_mask in zip(items.T, item_mask.T):
        is_match = (passages == word[:, None]) & passage_mask & word_mask[:, None]
        diagonal = cells[:, :-1] + np.where(
            is_match, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        cells = np.maximum(cells + GAP * _SCORE_UNIT, positions)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        # With a linear gap penalty, skipping passage words reduces to a running maximum.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        end = (cells // _SCORE_UNIT).argmax(axis=1)
        score, start = np.divmod(cells[pair_ids, end], _SCORE_UNIT)
        best = np.where(score > best[0], [score, start, end], best)
    return best
