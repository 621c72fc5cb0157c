"""Per-task linear algebra for one step of alternating least squares (ALS).

A user's or film's factor vector is its bias followed by its latent factors (``taste``). When
fitting one side, each rating's regression inputs (``evidence``) are the other side's latent factors
followed by the residual: the rating minus the global mean and the other side's bias. Multiple
ratings are aggregated into normal equations, stored as a lower triangle and a right-hand side.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from filmloom.operators.parcels import unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 4
BIAS_PENALTY = 3.0
FACTOR_PENALTY = 15.0

N_FACTORS = RANK + 1
# Each normal equation term is the product of two entries of [1, *latent factors, residual].
LOWER_TRIANGLE_INDICES = [(i, j) for i in range(N_FACTORS) for j in range(i + 1)]
LOWER_TRIANGLE_INDICES += [(i, N_FACTORS) for i in range(N_FACTORS)]

_ROWS_PER_BATCH = 50_000


def solve_ridge(term_sums: np.ndarray) -> np.ndarray:
    """Solve the ridge normal equations in each row of ``term_sums`` and return the factors."""
    rows, columns = np.tril_indices(N_FACTORS)
    gram_matrices = np.empty((len(term_sums), N_FACTORS, N_FACTORS))
    gram_matrices[:, rows, columns] = gram_matrices[:, columns, rows] = term_sums[
        :, :-N_FACTORS
    ]
    gram_matrices += np.diag([BIAS_PENALTY] + [FACTOR_PENALTY] * RANK)
    return np.linalg.solve(gram_matrices, term_sums[:, -N_FACTORS:, None])[:, :, 0]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def user_factors(
    mean: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the users in a block and yield their user_id, n_ratings, bias and taste."""
    for user_ids, factors, user_idx, _, _ in _RatingBlock(batches).fit_users(mean):
        columns = [
            user_ids,
            np.bincount(user_idx),
            factors[:, 0],
            to_list_array(factors[:, 1:]),
        ]
        yield pa.record_batch(columns, ["user_id", "n_ratings", "bias", "taste"])


def film_evidence(
    mean: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the users in a block and yield the regression inputs for each film.

    A film's inputs are pre-aggregated into normal equation terms when that is more compact.
    """

    def to_batches(
        movie_ids: np.ndarray, counts: np.ndarray, evidence: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(movie_ids), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            columns = [
                movie_ids[row_slice],
                counts[row_slice],
                to_list_array(evidence[:, row_slice].T),
            ]
            yield pa.record_batch(columns, ["movie_id", "n", "evidence"])

    block = _RatingBlock(batches)
    is_aggregated = block.counts * N_FACTORS >= len(LOWER_TRIANGLE_INDICES)
    film_slots = np.cumsum(is_aggregated, dtype=np.int32) - 1
    term_sums = np.zeros((len(LOWER_TRIANGLE_INDICES), is_aggregated.sum()))
    for _, factors, user_idx, film_idx, ratings in block.fit_users(mean):
        agg_mask = is_aggregated[film_idx]
        rating_slots = film_slots[film_idx[agg_mask]]
        terms = _normal_equation_terms(
            _build_regression_inputs(factors[user_idx[agg_mask]], ratings[agg_mask])
        )
        for totals, term in zip(term_sums, terms):
            np.add.at(totals, rating_slots, term)
        movie_ids = block.films[film_idx[~agg_mask]]
        raw_inputs = _build_regression_inputs(
            factors[user_idx[~agg_mask]], ratings[~agg_mask]
        )
        yield from to_batches(movie_ids, np.ones_like(movie_ids), raw_inputs)
    yield from to_batches(
        block.films[is_aggregated], block.counts[is_aggregated], term_sums
    )


def _build_regression_inputs(
    fixed_factors: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    """Build one input column per rating from ``fixed_factors``, which has one row per rating."""
    return np.stack([*fixed_factors.T[1:], ratings - fixed_factors[:, 0]])


def _normal_equation_terms(inputs: np.ndarray) -> Iterator[np.ndarray]:
    with_intercept = [np.ones(inputs.shape[1]), *inputs]
    return (with_intercept[i] * with_intercept[j] for i, j in LOWER_TRIANGLE_INDICES)


class _RatingBlock:
    """Packed ratings for a block of users, plus each rated film's count and factors in id order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._chunks = defaultdict(list)
        film_batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in batches:
            for row in batch.select(["chunk", "parcel"]).drop_null().to_pylist():
                self._chunks[row["chunk"]].append(row["parcel"])
            movie_ids, counts, factors = (
                batch.select(["movie_id", "n", "factors"]).drop_null().columns
            )
            film_batches.append(
                (movie_ids.to_numpy(), counts.to_numpy(), factors.flatten().to_numpy())
            )
        self.films, self.counts, factors = map(np.concatenate, zip(*film_batches))
        self._factors = factors.reshape(-1, N_FACTORS)

    def fit_users(self, mean: float) -> Iterator[tuple[np.ndarray, ...]]:
        """Fit user factors one chunk at a time.

        Yields the user ids, their factors, and each rating's user index, film index and
        mean-centred value.
        """
        for parcels in self._chunks.values():
            user_ids, movie_ids, ratings = unpack(parcels)
            film_order = np.argsort(movie_ids)
            unique_user_ids, user_idx = np.unique(user_ids, return_inverse=True)
            user_idx, film_idx = user_idx[film_order], np.searchsorted(
                self.films, movie_ids[film_order]
            )
            ratings = ratings.view(np.float64)[film_order] - mean
            terms = _normal_equation_terms(
                _build_regression_inputs(self._factors[film_idx], ratings)
            )
            term_sums = np.stack(
                [np.bincount(user_idx, term) for term in terms], axis=1
            )
            yield unique_user_ids, solve_ridge(term_sums), user_idx, film_idx, ratings
