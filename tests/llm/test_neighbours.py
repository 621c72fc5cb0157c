import math

import numpy as np
import pytest

from filmloom.llm.code_probes import assign_join_cells, guaranteed_radius
from filmloom.llm.multi_index import MultiIndex
from filmloom.llm.neighbours import build_index, learn_rotation, nearest_neighbours
from filmloom.llm.queries import find_similar_vectors
from tests.llm.samples import make_dataframe, read_stored_rows
from tests.support import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, rows, query_ids, k):
    """Return recall@k, asserting that scores are true cosine similarities in rank order."""
    ids = [n for n, _ in rows]
    matrix = np.array([vector for _, vector in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, matrix @ matrix[ids.index(query_id)]))
        nearest = sorted(set(ids) - {query_id}, key=lambda n: (-cosines[n], n))
        _, ranks, neighbour_ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(neighbour_ids) == [n for n in nearest if n in neighbour_ids]
        assert scores == pytest.approx([cosines[n] for n in neighbour_ids], abs=1e-12)
        hits += len(set(neighbour_ids) & set(nearest[:k]))
    return hits / len(results)


def test_probing_retrieves_exactly_the_codes_within_each_radius():
    codes = np.random.default_rng(7).integers(0, 2**64, 2000, np.uint64)
    codes[:64] = codes[0] ^ (codes[64:128] >> np.arange(64, dtype=np.uint64))
    distances = np.bitwise_count(codes ^ codes[63])
    seen = []
    for radius, rows, actual_distances in MultiIndex(codes).rings(codes[63]):
        seen += rows.tolist()
        assert sorted(seen) == np.flatnonzero(distances <= radius).tolist()
        assert np.array_equal(actual_distances, distances[rows])
    assert len(seen) == len(codes)


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20, 64)).repeat(30, axis=0) + rng.normal(
        0, 0.3, (600, 64)
    )
    learned = learn_rotation(points)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert learned.T @ learned == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(points @ learned).sum() > 1.1 * np.abs(points @ random_rotation).sum()


@pytest.mark.parametrize("dimensions, offset", [(12, 0.0), (200, 0.5)])
def test_recall_across_multiple_shards_and_blocks(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(offset, 1, (40, dimensions)).repeat(30, axis=0)
    rows = list(enumerate((centres + rng.normal(0, 0.7, centres.shape)).tolist()))
    index = build_index(
        make_dataframe(spark, rows, VECTOR_SCHEMA), max_training_rows=300
    )
    queries = make_dataframe(spark, rows[::20], VECTOR_SCHEMA)
    actual = rows_of(
        nearest_neighbours(index, queries, 5, shard_rows=400, block_queries=25)
    )
    assert compute_recall(actual, rows, range(0, 1200, 20), 5) >= 0.9


@pytest.mark.parametrize("probe_bits", [0, 2])
def test_close_codes_share_join_cell_and_unmatched_codes_are_pruned(
    spark, as_if_huge, probe_bits
):
    bits = np.random.default_rng(3).integers(0, 2**64, (5, 400), np.uint64)
    codes = bits[0, :100].repeat(4) ^ np.bitwise_and.reduce(bits[1:])
    close_indices = np.argwhere(
        np.bitwise_count(codes[::7, None] ^ codes) <= guaranteed_radius(probe_bits)
    )
    signed = codes.view(np.int64).tolist()
    join_sides = (
        make_dataframe(spark, [(c,) for c in values], "code bigint")
        for values in (signed, signed[::7])
    )
    cells = {}
    for is_query, code, cell in rows_of(
        assign_join_cells(*join_sides, probe_bits, 1000)
    ):
        cells.setdefault((is_query, code), set()).add(cell)

    pairs = [
        ((True, signed[7 * query]), (False, signed[row]))
        for query, row in close_indices
    ]
    assert all(cells[query] & cells[row] for query, row in pairs)
    assert set(cells) == {side for pair in pairs for side in pair}
    assert max(len(cells[row]) for _, row in pairs) <= 4


def test_tight_clusters_are_resolved_without_scanning_all_shards(spark, monkeypatch):
    monkeypatch.delattr("filmloom.llm.neighbours._Search.everywhere")
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(100, 64)).repeat(10, axis=0)
    rows = list(enumerate((centres + rng.normal(0, 0.12, centres.shape)).tolist()))
    index = build_index(make_dataframe(spark, rows, VECTOR_SCHEMA))
    queries = make_dataframe(spark, rows[::20], VECTOR_SCHEMA)
    actual = rows_of(nearest_neighbours(index, queries, 5, shard_rows=500))
    assert compute_recall(actual, rows, range(0, 1000, 20), 5) >= 0.95


def test_splits_large_duplicate_group_and_breaks_ties_by_id(spark, as_if_huge):
    embeddings = np.random.default_rng(5).normal(size=(40, 16)).tolist()
    vectors = make_dataframe(
        spark, list(enumerate([embeddings[0]] * 80 + embeddings[1:])), VECTOR_SCHEMA
    )
    queries = vectors.filter("vec_id IN (0, 1, 79)")
    actual = nearest_neighbours(
        build_index(vectors), queries, 2, shard_rows=30, block_queries=2
    )
    expected = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (79, 1, 0), (79, 2, 1)]
    assert_same_rows(actual.drop("score"), expected)


def test_handles_ties_and_invalid_vectors(spark):
    valid_rows = [
        (3, [2.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-3.0, 4.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = make_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    index = build_index(vectors)
    actual = nearest_neighbours(index, vectors.filter("vec_id NOT IN (1, 2)"), 5)
    neighbours_of_3 = [(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, -0.6)]
    assert_same_rows(actual, neighbours_of_3 + [(4, n, n, -0.6) for n in (1, 2, 3)])
    assert_same_rows(
        nearest_neighbours(index, vectors.filter("vec_id = 3"), 1), neighbours_of_3[:1]
    )


def test_queries_only_match_vectors_of_same_dimension(spark):
    rows = [(n, [1.0, float(n)]) for n in range(3)] + [
        (7, [0.0, 3.0, 4.0]),
        (8, [0.0, 0.0, 2.0]),
    ]
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA)
    actual = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id IN (0, 7)"), 5
    )
    assert_same_rows(actual, [(0, 1, 1, 0.5**0.5), (0, 2, 2, 0.2**0.5), (7, 1, 8, 0.8)])


def test_empty_index_returns_no_neighbours(spark):
    queries = make_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(
            build_index(make_dataframe(spark, [], VECTOR_SCHEMA)), queries, 5
        ).count()
        == 0
    )


def test_recall_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [n for n, _ in rows if n % 50 == 0]
    assert (
        compute_recall(
            rows_of(find_similar_vectors(spark, sample_dir)), rows, query_ids, 5
        )
        >= 0.9
    )
