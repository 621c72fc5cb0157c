"""Pack many narrow rows into a few compressed columnar blobs (parcels) to reduce shuffle size.

Spark uses an 8-byte word for every field of a shuffled row, plus several words of overhead per row
and per array. In a columnar encoding, small numbers take a fraction of that space, both in the
shuffle files and in the memory of the task that sorts them.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 16 * 2**20


def pack_by_key(df: DataFrame, key: str) -> DataFrame:
    """Pack rows by the int column ``key`` into one or more (key, parcel) rows per key.

    Each parcel holds the other columns, which must be non-null integers, doubles or integer
    arrays. Sorted arrays compress best.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered_batches in batch_by_weight(
            batches, lambda batch: batch.nbytes, _BUFFER_BYTES
        ):
            rows = pa.concat_batches(buffered_batches).sort_by(key)
            keys, offsets = np.unique(rows[key].to_numpy(), return_index=True)
            rows = rows.drop_columns(key)
            parcels = [
                _serialize_rows(rows[start:end])
                for start, end in zip(offsets, [*offsets[1:], len(rows)])
            ]
            yield pa.record_batch(
                [keys, pa.array(parcels, pa.binary())], [key, "parcel"]
            )

    return df.mapInArrow(pack_partition, f"{key} int, parcel binary")


def unpack(parcels: Iterable[bytes], n_parts: int | None = None) -> list[np.ndarray]:
    """Deserialize parcels into concatenated int64 arrays, optionally only the first ``n_parts``.

    A scalar column yields one part; view doubles as float64. An array column yields two, its
    lengths and deltas; see decode_array_values.
    """
    parts_per_parcel = (islice(_parts(parcel), n_parts) for parcel in parcels)
    return [np.concatenate(parts) for parts in zip(*parts_per_parcel)]


def decode_array_values(lengths: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Decode an array column's flattened values from the lengths and deltas returned by unpack."""
    prefix_sums = np.append(0, np.cumsum(deltas))
    return prefix_sums[1:] - np.repeat(
        prefix_sums[np.cumsum(lengths) - lengths], lengths
    )


def unpacked_bytes(parcel: bytes) -> int:
    """Return a parcel's uncompressed size, which is also an upper bound on its value count."""
    return int.from_bytes(parcel[:8], "little")


def batch_by_weight(
    items: Iterable, weight_fn: Callable, target_weight: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch as soon as it reaches ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    parts = []
    for column in rows.columns:
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().to_numpy()
            values = column.flatten().to_numpy()
            start_offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
            deltas = np.diff(values.astype(np.int64), prepend=0)
            deltas[start_offsets] = values[start_offsets]
            parts += [lengths, deltas]
        elif pa.types.is_float64(column.type):
            parts.append(column.to_numpy().view(np.int64))
        else:
            parts.append(column.to_numpy())

    # Split into byte planes: bytes of equal significance are similar, and high ones mostly unused.
    header, byte_planes = [len(parts)], []
    for part in parts:
        words = part.astype("<u8")
        byte_width = max(1, (int(words.max(initial=0)).bit_length() + 7) // 8)
        header += [len(words), byte_width]
        byte_planes.append(
            words.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.copy().tobytes()
        )
    data = b"".join([np.array(header, "<i8").tobytes(), *byte_planes])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _parts(parcel: bytes) -> Iterator[np.ndarray]:
    data = pa.decompress(parcel[8:], unpacked_bytes(parcel), "zstd", asbytes=True)
    header = np.frombuffer(data, "<i8", 2 * int.from_bytes(data[:8], "little"), 8)
    offset = 8 + header.nbytes
    for n_values, byte_width in header.reshape(-1, 2).tolist():
        words = np.zeros((n_values, 8), np.uint8)
        for byte_index in range(byte_width):
            words[:, byte_index] = np.frombuffer(data, np.uint8, n_values, offset)
            offset += n_values
        yield words.view("<i8").ravel()
