import random

import numpy as np
import pytest
import xxhash

from filmloom.llm.span_hashes import xxh64_spans


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_all_span_hashes_match_xxhash_library(seed):
    data = random.Random(seed).randbytes(90)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends)
    ]
    assert xxh64_spans(data, starts, ends, seed).tolist() == expected


def test_empty_input_returns_no_hashes():
    empty_offsets = np.zeros(0, np.int32)
    assert len(xxh64_spans(b"", empty_offsets, empty_offsets, 42)) == 0
