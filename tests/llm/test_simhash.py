import random

import numpy as np
import pytest
import xxhash

from filmloom.llm.bit_slices import find_pairs_within_radius
from filmloom.llm.queries import find_near_duplicates
from filmloom.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    near_duplicate_groups,
)
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    split_ascii_words,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = split_ascii_words(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(codes, radius):
    """Map each distinct unsigned code to the set of codes in its connected component."""
    components = {code: {code} for code in codes}
    for a in components:
        for b in components:
            if (a ^ b).bit_count() <= radius and components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components([code for _, code in fingerprints], 2)
    rows_with_id = [(n, code) for n, code in fingerprints if n is not None]
    return [
        (
            doc_id,
            code,
            min(
                (n for n, other in rows_with_id if other in components[code]),
                default=None,
            ),
        )
        for doc_id, code in fingerprints
    ]


def signed(code):
    return code - (code >> 63 << 64)


def random_walks(n_walks, n_steps, seed):
    rng, codes = random.Random(seed), []
    for _ in range(n_walks):
        code = rng.getrandbits(64)
        for _ in range(n_steps):
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3]))
            )
            codes.append(code)
    return codes


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_popcount(radius):
    codes = random_walks(3, 100, radius) * 2
    ends = np.repeat([1, 64, 70, 600], [1, 63, 6, 530])
    batches = find_pairs_within_radius(np.array(codes, np.uint64), ends, radius)
    expected = [
        (i, j)
        for i in range(600)
        for j in range(i + 1, ends[i])
        if (codes[i] ^ codes[j]).bit_count() <= radius
    ]
    assert expected and [pair for batch in batches for pair in zip(*batch)] == expected


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    dense_codes = [0xABCD << 48 | n for n in random.Random(0).sample(range(2**13), 150)]
    codes = dense_codes + random_walks(4, 30, 0)
    df = make_dataframe(
        spark, [(signed(code),) for code in codes], "fingerprint bigint"
    )
    roots = [
        (signed(c), min(map(signed, members)))
        for c, members in reference_components(codes, 2).items()
    ]
    actual = find_connected_components(df, 2, max_bucket=8, links_per_task=60)
    assert_same_rows(actual, [(code, root) for code, root in roots if code != root])


def test_groups_and_deduplicates_edge_case_rows(spark, as_if_huge):
    text = generate_text(3000, 0)
    rows = [
        (5, text),
        (3, text.upper()),
        (4, text + " more"),
        (6, text),
        *edge_case_documents(),
    ]
    docs = make_dataframe(spark, rows)
    groups = reference_groups(rows)
    assert_same_rows(
        near_duplicate_groups(docs), [(n, signed(c), g) for n, c, g in groups]
    )

    deduplicated_df = drop_near_duplicates(docs)
    components = reference_components([code for _, code, _ in groups], 2)
    min_doc_ids = {min(components[code]): group for _, code, group in groups}
    assert deduplicated_df.columns == docs.columns and len(min_doc_ids) < len(rows) - 4
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in min_doc_ids.values()]
    )


def test_empty_table_returns_no_groups(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).count() == 0


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    groups = reference_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(doc_id, f"{code:016x}", group) for doc_id, code, group in groups]
    assert_same_rows(find_near_duplicates(spark, sample_dir), expected)
