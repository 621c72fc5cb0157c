"""Train/test splits for evaluating each model against a naive baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, when

from filmloom.operators.skew import ROWS_PER_TASK, find_hot_keys, is_hot_key, task_count
from filmloom.plans.ratings import RATING_KEY, get_latest_ratings, filter_valid
from filmloom.workspace import stage

TEST_SPLIT_MODULUS = 5
ACTIVE_USER_MIN_FILMS = 5


class EvaluationResult(NamedTuple):
    """A model's predictions and a single-row report of metrics on the held-out data."""

    predictions: DataFrame
    report: DataFrame


def assign_film_split(has_label: Column) -> Column:
    """Split labelled films 80/20 into 'train' and 'test'; mark unlabelled films 'unknown'."""
    labelled_split = when(col("kaggle_id") % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return when(has_label, labelled_split).otherwise("unknown")


def hold_out_last_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated ratings into train and test, holding out each active user's latest one."""
    n_tasks = task_count(ratings.sparkSession, ratings.count(), ROWS_PER_TASK)
    hot_users = find_hot_keys(filter_valid(ratings), "user_id")
    is_hot = is_hot_key("user_id", hot_users)
    recency_key = struct("epoch_seconds", "movie_id")
    user_aggs = {"last": F.max(recency_key), "n_films": count("*")}

    # Deduplication and the window share a single shuffle on user_id.
    user_window = Window.partitionBy("user_id")
    latest_ratings = get_latest_ratings(
        ratings.filter(~is_hot).repartition(n_tasks, "user_id")
    ).withColumns({name: expr.over(user_window) for name, expr in user_aggs.items()})
    if hot_users:
        hot_ratings = get_latest_ratings(ratings.filter(is_hot))
        hot_user_stats = hot_ratings.groupBy("user_id").agg(
            *(expr.alias(name) for name, expr in user_aggs.items())
        )
        latest_ratings = latest_ratings.unionByName(
            hot_ratings.join(broadcast(hot_user_stats), "user_id")
        )
    is_held_out = (recency_key == col("last")) & (
        col("n_films") >= ACTIVE_USER_MIN_FILMS
    )
    flagged_ratings = stage(
        latest_ratings.select(*RATING_KEY, "rating", is_held_out.alias("held_out"))
    )
    training = flagged_ratings.filter("NOT held_out").drop("held_out")
    return training, stage(flagged_ratings.filter("held_out").drop("held_out"))
