"""Test that packing and unpacking rows is lossless."""

import numpy as np

from filmloom.operators.parcels import decode_array_values, pack_by_key, unpack


def test_pack_unpack_round_trip_preserves_extreme_values_and_arrays(spark):
    rows = [
        (0, -(2**63), -0.25, [2**63 - 1, -(2**63), 5]),
        (0, 2**63 - 1, 1e300, []),
        (0, 256, 0.0, [1, 2, 70_000]),
        (7, 0, 0.0, []),
    ]
    df = spark.createDataFrame(
        rows, "key int, id bigint, score double, codes array<bigint>"
    )
    actual = []
    for key, payload in pack_by_key(df.coalesce(2), "key").collect():
        ids, scores, lengths, deltas = unpack([payload])
        arrays = np.split(decode_array_values(lengths, deltas), np.cumsum(lengths)[:-1])
        actual += zip([key] * len(ids), ids, scores.view(np.float64), map(list, arrays))
    assert sorted(actual) == sorted(rows)
