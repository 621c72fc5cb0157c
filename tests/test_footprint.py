"""Tests for the shuffle, storage and memory usage of expensive jobs. All ratings are synthetic."""

import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from filmloom.models import tastes
from filmloom.models.evaluation import hold_out_last_ratings
from filmloom.models.recommendations import recommend_to_active_users
from filmloom.operators import skew
from filmloom.operators.pair_counts import count_pairs
from filmloom.operators.parcels import pack_by_key
from filmloom.operators.skew import HOT_KEY_SETTING
from filmloom.plans.catalogue import rating_summary
from filmloom.plans.networks import similar_films
from filmloom.workspace import stage
from tests.support import (
    assert_same_rows,
    rows_of,
    settings,
    make_source_df,
    task_metrics,
)

N_RATINGS = 200_000


def generate_ratings(spark, n_ratings, ratings_per_user, n_films):
    return spark.range(n_ratings).selectExpr(
        f"id div {ratings_per_user} AS user_id",
        f"pmod(xxhash64(id), {n_films}) AS movie_id",
        "(1 + pmod(xxhash64(id, 1), 10)) / 2 AS rating",
        "id AS epoch_seconds",
    )


@pytest.fixture
def measure(spark, tmp_path):
    """Run a job and return its task metrics, disabling auto-broadcast to simulate large tables."""

    def run(job):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            with task_metrics(spark, tmp_path / "log") as metrics:
                job().write.format("noop").mode("overwrite").save()
        return metrics

    return run


def total_bytes_written(metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task["Disk Bytes Spilled"]
        + task["Output Metrics"]["Bytes Written"]
        for task in metrics
    )


def test_recommendation_does_not_shuffle_factors_with_ratings(spark, measure):
    ratings = stage(generate_ratings(spark, N_RATINGS, 8, 2_000))
    metrics = measure(lambda: recommend_to_active_users(ratings).report)
    assert total_bytes_written(metrics) < 120 * N_RATINGS


def test_prediction_does_not_shuffle_factors_with_ratings(spark, measure):
    ratings = stage(generate_ratings(spark, N_RATINGS, 8, 2_000))
    metrics = measure(lambda: tastes.predict_last_ratings(ratings).report)
    assert total_bytes_written(metrics) < 100 * N_RATINGS


@pytest.mark.parametrize("hot_key_rows", [6, 100_000])
def test_prediction_uses_user_factors_with_exactly_five_rated_films(
    spark, hot_key_rows
):
    rows = [(1, film, 5.0, None) for film in range(5)] + [(1, 4, 1.0, None)]
    rows += [(2, film, 1.0, 9 - film) for film in range(5)]
    rows += [(3, film % 4, 3.0, film) for film in range(7)]
    ratings = stage(make_source_df(spark, "ratings", rows))
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        training, held_out = hold_out_last_ratings(ratings)
        predictions = tastes.predict_last_ratings(ratings).predictions
    assert_same_rows(held_out, [(1, 4, 5.0), (2, 0, 1.0)])
    assert training.count() == 12
    assert_same_rows(predictions, tastes.fit_als(training).predict(held_out))


@pytest.mark.parametrize("hot_key_rows", [25, 100_000])
def test_blocked_als_matches_numpy_reference(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(tastes, "RATINGS_PER_BLOCK", 300)
    monkeypatch.setattr(tastes, "RATINGS_PER_CHUNK", 80)
    ratings_df = generate_ratings(spark, 2_000, 6, 70).selectExpr(
        "IF(user_id < 40, -1 - user_id % 2, user_id) AS user_id",
        "(movie_id - 9) * 1000000007 AS movie_id",
        "rating",
    )
    training = stage(ratings_df.dropDuplicates(["user_id", "movie_id"]))
    ratings = rows_of(training)
    mean = np.mean([rating for _, _, rating in ratings])
    by_user = defaultdict(dict)
    by_film = defaultdict(dict)
    for user, film, rating in ratings:
        by_user[user][film] = by_film[film][user] = rating - mean

    def solve_factors(ratings_by_key, fixed_factors):
        factors = {}
        for key, scores in ratings_by_key.items():
            features = np.array(
                [[1, *fixed_factors[other_id][1:]] for other_id in scores]
            )
            residuals = [
                score - fixed_factors[other_id][0] for other_id, score in scores.items()
            ]
            normal_matrix = features.T @ features + np.diag([3, 15, 15, 15, 15])
            factors[key] = np.linalg.solve(
                normal_matrix, features.T @ residuals
            ).tolist()
        return factors

    noise = [xxhash64("movie_id", lit(i)) / 2.0**64 for i in range(4)]
    film_factors = {
        film: [sum(by_film[film].values()) / (len(by_film[film]) + 3), *factors]
        for film, *factors in rows_of(training.select("movie_id", *noise))
    }
    for _ in range(2):
        film_factors = solve_factors(by_film, solve_factors(by_user, film_factors))
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        model = tastes.fit_als(training)
    cases = (model.films, by_film, film_factors), (
        model.users,
        by_user,
        solve_factors(by_user, film_factors),
    )
    for actual, ratings_by_key, expected in cases:
        assert_same_rows(
            [(*row[:3], *row.taste) for row in actual.collect()],
            [
                (key, len(ratings_by_key[key]), *factors)
                for key, factors in expected.items()
            ],
        )


def test_pair_count_memory_is_independent_of_group_count_for_few_items(spark):
    codes = "sequence(0, 19)"
    tiles = spark.range(0, 5_000, 1, 1).selectExpr(
        "0 AS block",
        f"{codes} AS anchors",
        "array_repeat(1, 20) AS needed",
        f"{codes} AS partners",
    )
    batches = pack_by_key(tiles, "block").toArrow().to_batches()

    def measure_peak_bytes(n_copies):
        tracemalloc.start()
        try:
            output_batches = list(
                count_pairs(20, 1, 2_000_000, iter(batches * n_copies))
            )
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        rows = [
            tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
        ]
        assert rows == [
            (*pair, 5_000 * n_copies) for pair in combinations(range(20), 2)
        ]
        return peak

    assert measure_peak_bytes(60) < 1.2 * measure_peak_bytes(6)


def test_similar_films_writes_bounded_bytes_per_rating(spark, measure):
    ratings = stage(generate_ratings(spark, N_RATINGS, 25, 10_000))
    assert total_bytes_written(measure(lambda: similar_films(ratings))) < 70 * N_RATINGS


def test_distinct_user_count_uses_bounded_task_memory(spark, measure, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100_000)
    # Single skewed file: one film has half of the rows, and each of its users appears twice.
    ratings = spark.range(0, 3_000_000, 1, 1).selectExpr(
        "IF(id % 2 = 0, id % 1500000, id) AS user_id",
        "IF(id % 2 = 0, 0, id % 1000) AS movie_id",
        "3D AS rating",
    )
    films = spark.createDataFrame(
        [(0, "A"), (1, "B"), (2, "C")], "kaggle_id bigint, title string"
    )
    ratings, summaries = stage(ratings), []

    def summarize():
        summaries.append(
            rating_summary(films, ratings).select("title", "n_ratings", "n_users")
        )
        return summaries[0]

    assert (
        max(task["Peak Execution Memory"] for task in measure(summarize)) < 300 * 2**20
    )
    assert_same_rows(
        summaries[0], [("A", 1_500_000, 750_000), ("B", 3_000, 3_000), ("C", 0, 0)]
    )
