"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed on executors."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    shiftrightunsigned,
    xxhash64,
)

MAX_BITS = 2**28
_BITS_PER_HASH = 256
# Each probe derives its bit index by right-shifting the hash by one of these amounts.
_SHIFTS = (0, 18, 36)


def broadcast_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a filter of at most 32 MB. Overfilling it only adds false positives."""
    [hash_column] = hashes.columns
    n_bits = min(MAX_BITS, 2 ** (max(expected_items, 1) * _BITS_PER_HASH).bit_length())
    probes = [
        shiftrightunsigned(hash_column, shift).bitwiseAND(n_bits - 1)
        for shift in _SHIFTS
    ]
    nonzero_words = (
        hashes.select(explode(array(*probes)).alias("bit"))
        .groupBy(expr("bit DIV 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def might_contain(key: Column, keys: DataFrame) -> Column:
    """Test whether ``key`` may be in the single-column DataFrame ``keys``, which is scanned twice.

    False positives are rare and there are no false negatives. Use it as a prefilter so that only
    candidate rows go through a join or shuffle.
    """
    bloom_filter = broadcast_bloom_filter(
        keys.select(xxhash64(*keys.columns).alias("hash")), keys.count()
    )

    @arrow_udf("boolean")
    def is_candidate(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(bloom_filter.value, hashes.to_numpy())] = True
        return pa.array(mask)

    return is_candidate(xxhash64(key))


def probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
    for shift in _SHIFTS:
        bit_index = hashes >> shift & (8 * len(bits) - 1)
        hits = np.flatnonzero(
            bits[bit_index >> 3] >> (bit_index & 7).astype(np.uint8) & 1
        )
        hashes, indices = hashes[hits], indices[hits]
    return indices
