"""Learn latent factors from ratings by alternating least squares (ALS) with user and film biases.

MLlib's ALS supports only 32-bit ids and keeps all ratings of a film in one task. Here users are
hash-partitioned into blocks of bounded size, whose ratings are packed once. Each block receives
its films' factors once, fits its users one chunk at a time, and emits partial statistics per film.
Factors are therefore never shuffled per rating, and even a popular film costs one row per block.
Hot users that would overload a chunk are fitted with a join and a regular aggregation instead.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from filmloom.functions.scores import SCORES
from filmloom.models import least_squares
from filmloom.models.evaluation import (
    ACTIVE_USER_MIN_FILMS,
    EvaluationResult,
    hold_out_last_ratings,
)
from filmloom.models.least_squares import (
    BIAS_PENALTY,
    N_FACTORS,
    LOWER_TRIANGLE_INDICES,
    RANK,
    to_list_array,
    solve_ridge,
)
from filmloom.operators.parcels import pack_by_key
from filmloom.operators.skew import find_hot_keys, is_hot_key, lookup_join, task_count
from filmloom.plans.ratings import RATING_KEY
from filmloom.workspace import stage

ITERATIONS = 2
RATINGS_PER_BLOCK = 20_000_000
RATINGS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class TasteModel:
    """An ALS model that predicts ``mean`` plus both biases plus the dot product of the factors.

    ``users`` and ``films`` each hold an id, ``n_ratings``, ``bias`` and the factor vector ``taste``.
    """

    mean: float
    users: DataFrame
    films: DataFrame

    def for_active_users(self) -> "TasteModel":
        """Return a copy without users who have too few training ratings to have had one held out."""
        return replace(
            self, users=self.users.filter(col("n_ratings") >= ACTIVE_USER_MIN_FILMS - 1)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, treating cold-start users and films as average."""
        scored = pairs
        for key, df in zip(RATING_KEY, (self.users, self.films)):
            factors = df.select(key, struct("bias", "taste").alias(f"_{key}"))
            scored = lookup_join(scored, factors, key, "left", spread_by=RATING_KEY)
        dot_product = " + ".join(
            f"_user_id.taste[{i}] * _movie_id.taste[{i}]" for i in range(RANK)
        )
        terms = ("_user_id.bias", "_movie_id.bias", dot_product)
        score = expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + self.mean
        clamped_score = least(greatest(score, lit(SCORES[0])), lit(SCORES[-1]))
        return scored.select(*pairs.columns, clamped_score.alias("predicted_rating"))


def fit_als(training: DataFrame, iterations: int = ITERATIONS) -> TasteModel:
    """Fit the ALS model. ``training`` must be materialized and unique by user and film."""
    n_ratings, mean = training.agg(
        count("*"), coalesce(avg("rating"), lit(0.0))
    ).first()
    n_blocks = task_count(training.sparkSession, n_ratings, RATINGS_PER_BLOCK)
    n_chunks = task_count(training.sparkSession, n_ratings, RATINGS_PER_CHUNK)
    hot_users = find_hot_keys(training, "user_id")
    is_hot = is_hot_key("user_id", hot_users)

    chunked = training.withColumn(
        "chunk", when(~is_hot, pmod(F.hash("user_id"), n_chunks))
    )
    block = col("chunk") % n_blocks
    non_hot_ratings = chunked.filter(~is_hot).select(
        "chunk", *RATING_KEY, col("rating").cast("double")
    )
    packed_ratings = stage(pack_by_key(non_hot_ratings, "chunk")).withColumn(
        "block", block
    )
    block_film_stats = stage(
        chunked.withColumn("block", block)
        .repartition(n_blocks, "block", "movie_id")
        .groupBy("block", "movie_id")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )

    def map_blocks(films: DataFrame, block_fn: Callable, schema: str) -> DataFrame:
        factors = films.select(
            "movie_id", concat(array("bias"), "taste").alias("factors")
        )
        block_factors = (
            block_film_stats.filter("block IS NOT NULL")
            .drop("total")
            .join(factors, "movie_id")
        )
        blocks = packed_ratings.unionByName(block_factors, allowMissingColumns=True)
        blocks = blocks.repartitionById(n_blocks, "block").sortWithinPartitions(
            "movie_id", "chunk"
        )
        return blocks.mapInArrow(partial(block_fn, mean), schema)

    def compute_hot_user_stats(
        key: str, fixed_factors: DataFrame, join_key: str
    ) -> DataFrame:
        observation = concat("taste", array(col("rating") - mean - col("bias")))
        hot_ratings = training.filter(is_hot).join(fixed_factors, join_key)
        return hot_ratings.select(key, lit(1).alias("n"), observation.alias("evidence"))

    def fit_hot_users(films: DataFrame) -> DataFrame:
        return _fit_factors(
            compute_hot_user_stats("user_id", films, "movie_id"), "user_id"
        )

    initial_factors = [xxhash64("movie_id", lit(i)) / 2.0**64 for i in range(RANK)]
    films = block_film_stats.groupBy("movie_id").agg(
        ((F.sum("total") - F.sum("n") * mean) / (F.sum("n") + BIAS_PENALTY)).alias(
            "bias"
        ),
        array(*initial_factors).alias("taste"),
    )
    for _ in range(iterations):
        schema = "movie_id bigint, n bigint, evidence array<double>"
        partial_stats = map_blocks(films, least_squares.film_evidence, schema)
        if hot_users:
            hot_user_factors = broadcast(stage(fit_hot_users(films)))
            partial_stats = partial_stats.unionByName(
                compute_hot_user_stats("movie_id", hot_user_factors, "user_id")
            )
        films = stage(
            _fit_factors(partial_stats.repartition(n_blocks, "movie_id"), "movie_id")
        )

    schema = "user_id bigint, n_ratings bigint, bias double, taste array<double>"
    users = map_blocks(films, least_squares.user_factors, schema)
    if hot_users:
        users = users.unionByName(fit_hot_users(films))
    return TasteModel(mean, stage(users), films)


def _fit_factors(partial_stats: DataFrame, key: str) -> DataFrame:
    """Fit each key's bias and factors from partial statistics covering ``n`` ratings per row."""
    inputs = ["1D", *(f"evidence[{i}]" for i in range(N_FACTORS))]
    terms = [
        f"sum(IF(n = 1, {inputs[i]} * {inputs[j]}, evidence[{flat_index}]))"
        for flat_index, (i, j) in enumerate(LOWER_TRIANGLE_INDICES)
    ]
    return (
        partial_stats.groupBy(key)
        .agg(
            F.sum("n").alias("n_ratings"),
            expr(f"array({', '.join(terms)})").alias("sums"),
        )
        .withColumn("solution", _solve_ridge(col("sums")))
        .selectExpr(
            key,
            "n_ratings",
            "solution[0] AS bias",
            f"slice(solution, 2, {RANK}) AS taste",
        )
    )


def _solve_ridge(sums: Column) -> Column:
    """Solve ridge systems, each packed as its lower triangle followed by its right-hand side."""

    @arrow_udf("array<double>")
    def solve_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            solve_ridge(
                batch.flatten()
                .to_numpy()
                .reshape(len(batch), len(LOWER_TRIANGLE_INDICES))
            )
        )

    return solve_batch(sums)


def predict_last_ratings(ratings: DataFrame) -> EvaluationResult:
    """Predict each active user's most recent rating from all the other ratings."""
    training, held_out = hold_out_last_ratings(ratings)
    model = fit_als(training)
    predictions = stage(model.for_active_users().predict(held_out))

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("rating"), 2)))

    report = predictions.agg(
        count("*").alias("n_held_out"),
        compute_rmse(col("predicted_rating")).alias("rmse"),
        compute_rmse(lit(model.mean)).alias("baseline_rmse"),
    )
    return EvaluationResult(predictions, report)
