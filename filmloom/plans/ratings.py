"""Clean, validate and aggregate ratings.

This is by far the largest table and may be heavily skewed by film or user, so every plan here
starts with a map-side partial aggregation.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from filmloom.functions import scores
from filmloom.functions.dates import epoch_to_date, epoch_to_timestamp
from filmloom.functions.scores import SCORE_COLUMNS
from filmloom.operators import pivot
from filmloom.operators.reshape import aggregate_rows
from filmloom.operators.skew import find_hot_keys_by_count, lookup_join
from filmloom.workspace import materialize, stage

RATING_KEY = ("user_id", "movie_id")
TRAILING_MONTHS = 12


def with_rated_at(ratings: DataFrame) -> DataFrame:
    """Replace epoch_seconds with the timezone-naive timestamp ``rated_at``."""
    rated_at = epoch_to_timestamp(col("epoch_seconds"))
    return ratings.withColumn("rated_at", rated_at).drop("epoch_seconds")


def filter_by_score(ratings: DataFrame, score: float) -> DataFrame:
    """Keep ratings with exactly the given score."""
    return ratings.filter(col("rating") == score)


def filter_valid(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user_id, a movie_id and one of the ten valid scores."""
    return ratings.filter(scores.has_both_ids() & scores.is_valid_score())


def filter_valid_with_time(ratings: DataFrame) -> DataFrame:
    """Keep valid rows that also have a plausible timestamp."""
    return filter_valid(ratings).filter(scores.has_valid_timestamp())


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film.

    Null timestamps sort earliest, and ties are broken by the highest score.
    """
    latest = F.max(struct("epoch_seconds", "rating")).alias("winner")
    deduplicated = filter_valid(ratings).groupBy(*RATING_KEY).agg(latest)
    return deduplicated.select(*RATING_KEY, "winner.rating", "winner.epoch_seconds")


def score_counts(ratings: DataFrame) -> DataFrame:
    """Count each film's valid ratings at each of the ten scores."""
    return (
        filter_valid(ratings).groupBy("movie_id").agg(*scores.score_count_aggregates())
    )


def counts_by_film_and_score(ratings: DataFrame) -> DataFrame:
    """Count ratings with a non-null user_id per film and score, including off-scale scores."""
    scored = ratings.dropna(subset=["movie_id", "rating"])
    return scored.groupBy("movie_id", "rating").agg(count("user_id").alias("n_ratings"))


def count_pivots(ratings: DataFrame, table: str) -> Iterator[tuple[str, DataFrame]]:
    """Pivot counts_by_film_and_score to a column per observed score, in named column groups."""
    counts = materialize(counts_by_film_and_score(ratings))
    for name, pivot_values in pivot.iter_pivot_value_groups(
        counts.select("rating"), table
    ):
        columns = {scores.score_column_name(score): score for score in pivot_values}
        yield name, pivot.pivot_wider(
            counts, "movie_id", "rating", "n_ratings", columns
        )


def on_standard_scale(wide: DataFrame) -> DataFrame:
    """Conform a count_pivots result to the ten score columns, summing the rest as other_scores."""
    score_cols = [name for name in wide.columns if name != "movie_id"]
    off_scale_cols = [name for name in score_cols if name not in SCORE_COLUMNS]
    null_bigint = lit(None).cast("bigint")
    other_scores = aggregate(
        array(null_bigint, *off_scale_cols),
        null_bigint,
        lambda acc, n: coalesce(acc + n, acc, n),
    )
    return wide.select(
        "movie_id",
        *(
            name if name in score_cols else null_bigint.alias(name)
            for name in SCORE_COLUMNS
        ),
        other_scores.alias("other_scores"),
    )


def quality_checks(ratings: DataFrame) -> DataFrame:
    """Count failing rows per check: nulls, invalid scores and timestamps, and duplicates."""
    rating_key = when(scores.has_both_ids(), struct(*RATING_KEY))
    distinct_counts = ratings.distinct().agg(
        struct(count("*").alias("rows"), count_distinct(rating_key).alias("pairs"))
    )
    check_conditions = {
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "null_rating": isnull("rating"),
        "null_time": isnull("epoch_seconds"),
        "off_scale": ~scores.is_valid_score(),
        "bad_time": ~scores.has_valid_timestamp(),
        "repeated_row": lit(True),
        "repeated_pair": scores.has_both_ids(),
    }
    counts = {
        name: {"n_rows": count("*"), "n_suspects": count_if(condition)}
        for name, condition in check_conditions.items()
    }
    n_distinct = (
        when(col("check_name") == "repeated_row", col("different.rows"))
        .when(col("check_name") == "repeated_pair", col("different.pairs"))
        .otherwise(0)
    )
    return (
        aggregate_rows(ratings, "check_name", counts)
        .withColumn("different", distinct_counts.scalar())
        .select(
            "check_name", "n_rows", (col("n_suspects") - n_distinct).alias("n_failed")
        )
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute monthly rating, user and new user counts, and mean and trailing mean scores."""
    month = trunc(epoch_to_date(col("epoch_seconds")), "month")
    user_months = (
        filter_valid_with_time(ratings)
        .groupBy("user_id", month.alias("month"))
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    # A user has at most one row per month in the valid range, so window partitions stay small.
    is_new = col("month") == F.min("month").over(Window.partitionBy("user_id"))
    monthly_totals = (
        user_months.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_users"),
            count_if("is_new").alias("n_new_users"),
            F.sum("total").alias("total"),
        )
    )
    # Explode each month into every trailing window that includes it.
    lagged = monthly_totals.withColumn(
        "lag", explode(lit(list(range(TRAILING_MONTHS))))
    )
    mean = (col("total") / col("n_ratings")).alias("mean_rating")
    month_stats = when(
        col("lag") == 0, struct("n_ratings", "n_users", "n_new_users", mean)
    )
    return (
        lagged.groupBy(add_months("month", col("lag")).alias("month_start"))
        .agg(
            F.max(month_stats).alias("own"),
            (F.sum("total") / F.sum("n_ratings")).alias("trailing_mean"),
        )
        .filter("own IS NOT NULL")
        .select("month_start", "own.*", "trailing_mean")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating statistics and expected rating from their films' mean scores."""
    valid_ratings = filter_valid(ratings)
    film_stats = stage(
        valid_ratings.groupBy("movie_id").agg(
            avg("rating").alias("film_mean"), count("*").alias("n")
        )
    )
    hot_ids = find_hot_keys_by_count(film_stats, "movie_id", "n")
    pair_counts = valid_ratings.groupBy(*RATING_KEY).agg(
        *scores.score_count_aggregates()
    )
    joined = lookup_join(
        pair_counts, film_stats, "movie_id", spread_by=["user_id"], hot=hot_ids
    )
    user_totals = joined.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in SCORE_COLUMNS),
        count("*").alias("n_films"),
        F.sum(scores.number_of_scores() * col("film_mean")).alias("expected_total"),
    )
    metrics = {
        "n_ratings": scores.number_of_scores(),
        "mean_rating": scores.mean_score(),
    }
    return user_totals.withColumns(metrics).select(
        "user_id",
        "n_ratings",
        "n_films",
        "mean_rating",
        scores.score_stddev("mean_rating").alias("std_rating"),
        (col("expected_total") / col("n_ratings")).alias("expected_rating"),
        scores.most_frequent_score().alias("usual_rating"),
    )
