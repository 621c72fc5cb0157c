"""Adjust film ratings for user rating bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from filmloom.operators.skew import find_hot_keys, lookup_join
from filmloom.plans.ratings import RATING_KEY, filter_valid
from filmloom.workspace import materialize


def adjust_for_user_bias(
    ratings: DataFrame, iterations: int = 5, damping: float = 10
) -> DataFrame:
    """Return each film's raw and bias-adjusted mean, fitting film and user biases alternately.

    Each bias is shrunk towards zero as if there were ``damping`` extra ratings with zero residual.
    """
    aggregations = [count("*").alias("n"), F.sum("rating").alias("total")]
    pair_totals = materialize(
        filter_valid(ratings).groupBy(*RATING_KEY).agg(*aggregations)
    )
    global_mean = pair_totals.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    hot_keys = {key: find_hot_keys(pair_totals, key) for key in RATING_KEY}

    def fit_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        residual = F.sum(col("total") - col("n") * (col("bias") + global_mean))
        return with_other_bias.groupBy(key).agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            (residual / (F.sum("n") + damping)).alias("bias"),
        )

    def join_biases(biases: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            pair_totals,
            biases.select(key, "bias"),
            key,
            spread_by=RATING_KEY,
            hot=hot_keys[key],
        )

    # A single plan for all iterations lets Spark shuffle once per join key and reuse the exchange.
    film_biases = fit_biases("movie_id", pair_totals.withColumn("bias", lit(0.0)))
    for _ in range(iterations - 1):
        user_biases = fit_biases("user_id", join_biases(film_biases, "movie_id"))
        film_biases = fit_biases("movie_id", join_biases(user_biases, "user_id"))
    return film_biases.withColumn("adjusted_rating", col("bias") + global_mean).drop(
        "bias"
    )
