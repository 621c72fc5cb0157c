"""Ragged array utilities for sequences stored as a flat array of values plus their lengths."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, start_offsets(lengths)[non_empty], dtype=dtype
    )
    return totals


def batch_slices(lengths: np.ndarray, batch_size: int) -> Iterator[tuple[slice, slice]]:
    """Yield (sequence slice, element slice) for batches of about ``batch_size`` elements.

    Sequences are never split across batches.
    """
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    for start, end in pairwise([*batch_starts.tolist(), len(lengths)]):
        yield slice(start, end), slice(int(offsets[start]), int(offsets[end]))


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
