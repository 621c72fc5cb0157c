"""Executor-side counting of the pairs in one block's tiles.

Tiles stay compressed and are unpacked in small batches. Each batch is immediately aggregated to
distinct pairs, so a block with few items uses little memory no matter how many groups they share.
A block whose pairs do not fit in memory is counted in passes, each over a subset of its anchors.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from filmloom.operators.parcels import (
    decode_array_values,
    batch_by_weight,
    unpack,
    unpacked_bytes,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 2**19
_MARKS_PER_RANGE = 4_096

# Sorted pair keys (anchor rank * width + partner code) and their counts.
PairCounts = tuple[np.ndarray, np.ndarray]


def count_pairs(
    width: int, n_passes: int, steps_in_memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (code, partner, n) batches for the pairs that reach their anchor's minimum count.

    The parcels hold the arrays anchors, needed and sorted partners, with codes below ``width``.
    """
    parcels = (parcel for batch in batches for parcel in batch["parcel"].to_pylist())
    parcel_batches = list(batch_by_weight(parcels, unpacked_bytes, _BATCH_BYTES))

    def count_for_anchors(
        anchors: np.ndarray, min_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = [
            chunk
            for parcel_batch in parcel_batches
            for chunk in _count_pairs_in_chunks(
                parcel_batch, anchors, width, steps_in_memory
            )
        ]
        for pair_keys, counts in _merged(partial_counts, steps_in_memory):
            meets_threshold = counts >= min_counts[pair_keys // width]
            ranks, partners = np.divmod(pair_keys[meets_threshold], width)
            pairs = [anchors[ranks], partners, counts[meets_threshold]]
            yield pa.record_batch(pairs, ["code", "partner", "n"])

    anchors, min_counts = _count_pairs_per_anchor(parcel_batches)
    for pass_index in range(min(n_passes, len(anchors))):
        yield from count_for_anchors(
            anchors[pass_index::n_passes].copy(), min_counts[pass_index::n_passes]
        )


def _count_pairs_per_anchor(
    parcel_batches: list[list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct anchors and the minimum co-occurrence count for each."""

    def deduplicate(arrays: list[np.ndarray]) -> np.ndarray:
        combined = np.hstack(arrays)
        return combined[:, np.unique(combined[0], return_index=True)[1]]

    unique_anchors, pending = np.empty((2, 0), np.int64), []
    for parcel_batch in parcel_batches:
        lengths, anchor_deltas, _, min_count_deltas = unpack(parcel_batch, n_parts=4)
        pending.append(
            np.stack(
                [
                    decode_array_values(lengths, anchor_deltas),
                    decode_array_values(lengths, min_count_deltas),
                ]
            )
        )
        if sum(array.size for array in pending) >= unique_anchors.size:
            unique_anchors, pending = deduplicate([unique_anchors, *pending]), []
    return tuple(np.ascontiguousarray(deduplicate([unique_anchors, *pending])))


def _count_pairs_in_chunks(
    parcel_batch: list[bytes], anchors: np.ndarray, width: int, chunk_size: int
) -> Iterator[PairCounts]:
    """Count the given anchors' pairs in a batch of parcels, about ``chunk_size`` at a time."""
    n_anchors, anchor_deltas, _, _, n_partners, partner_deltas = unpack(parcel_batch)
    codes = decode_array_values(n_anchors, anchor_deltas)
    partners = decode_array_values(n_partners, partner_deltas)
    tile_ids = np.arange(len(n_anchors))
    ranks = np.searchsorted(anchors, codes)
    is_selected = anchors.take(ranks, mode="clip") == codes
    codes, ranks, anchor_tile_ids = (
        codes[is_selected],
        ranks[is_selected],
        np.repeat(tile_ids, n_anchors)[is_selected],
    )

    # Partner lists are sorted, so an anchor's partners are a suffix of its tile's list.
    ends = np.cumsum(n_partners)[anchor_tile_ids]
    lengths = ends - np.searchsorted(
        np.repeat(tile_ids * width, n_partners) + partners,
        anchor_tile_ids * width + codes,
        side="right",
    )
    split_indices = np.flatnonzero(np.diff(np.cumsum(lengths) // chunk_size)) + 1
    for chunk_ranks, chunk_ends, chunk_lengths in zip(
        *(np.split(array, split_indices) for array in (ranks, ends, lengths))
    ):
        partner_indices = np.repeat(
            chunk_ends - np.cumsum(chunk_lengths), chunk_lengths
        )
        partner_indices += np.arange(len(partner_indices))
        pair_keys = (
            np.repeat(chunk_ranks * width, chunk_lengths) + partners[partner_indices]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        yield pair_keys, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _merged(partial_counts: list[PairCounts], max_entries: int) -> Iterator[PairCounts]:
    """Sum partial counts by pair key, in key ranges of about ``max_entries`` entries each."""
    stride = 1 + max_entries // _MARKS_PER_RANGE
    sampled_keys = np.sort(
        np.concatenate([pair_keys[::stride] for pair_keys, _ in partial_counts])
    )
    bounds = [*sampled_keys[:: max_entries // stride], np.iinfo(np.int64).max]
    for key_range in zip(bounds, bounds[1:]):
        spans = [
            slice(*np.searchsorted(pair_keys, key_range))
            for pair_keys, _ in partial_counts
        ]
        pair_keys, counts = (
            np.concatenate([array[span] for array, span in zip(arrays, spans)])
            for arrays in zip(*partial_counts)
        )
        # Most counts are 1, and sorting the keys alone is much faster than sorting with the counts.
        unique_keys, totals = np.unique(pair_keys, return_counts=True)
        is_repeated = counts > 1
        np.add.at(
            totals,
            np.searchsorted(unique_keys, pair_keys[is_repeated]),
            counts[is_repeated].astype(np.int64) - 1,
        )
        yield unique_keys, totals
