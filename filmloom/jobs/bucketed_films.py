"""Film tables bucketed by film id, for workloads that join them repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from filmloom.functions import scores
from filmloom.functions.dates import epoch_to_date
from filmloom.operators.reconcile import with_suffixes
from filmloom.plans import movies
from filmloom.schemas import MOVIE_COLUMNS
from filmloom.sinks.buckets import BucketedPair


def write_bucketed_sources(
    wiki_films: DataFrame, metadata: DataFrame, folder: str
) -> BucketedPair:
    """Write both cleaned sources bucketed by imdb_id, so merge rules are cheap to iterate on."""
    catalogue = metadata.withColumnRenamed("id", "kaggle_id")
    films, catalogue = with_suffixes(
        wiki_films, catalogue, "imdb_id", movies.SOURCE_SUFFIXES
    )
    return BucketedPair.create(
        folder, catalogue, films, "imdb_id", spread_by=["row_no"]
    )


def reconcile_sources(sources: BucketedPair) -> DataFrame:
    """Join the bucketed sources and reconcile them into movies."""
    return movies.reconcile_movies(sources.join())


def write_bucketed_ratings(
    films: DataFrame, ratings: DataFrame, folder: str
) -> BucketedPair:
    """Write movies and their ratings bucketed by kaggle_id."""
    keyed_ratings = ratings.withColumnRenamed("movie_id", "kaggle_id")
    return BucketedPair.create(
        folder,
        keyed_ratings,
        movies.select_movie_columns(films),
        "kaggle_id",
        spread_by=["user_id", "epoch_seconds"],
    )


def with_rating_counts(movie_ratings: BucketedPair) -> DataFrame:
    """Return each stored movie with its count of valid ratings per score."""
    score_conditions = {
        name: isnotnull("user_id") & (col("rating") == score)
        for name, score in zip(scores.SCORE_COLUMNS, scores.SCORES)
    }
    return movie_ratings.with_counts(score_conditions).select(
        *MOVIE_COLUMNS, *score_conditions
    )


def find_movies_rated_before_release(movie_ratings: BucketedPair) -> DataFrame:
    """Return movies with valid pre-release ratings, with rating counts and the first rating date.

    Many such ratings suggest a wrong release date, or an id that maps to another film in ratings.
    """
    rating_date = epoch_to_date(col("epoch_seconds"))
    is_valid = (
        isnotnull("user_id") & scores.is_valid_score() & scores.has_valid_timestamp()
    )
    return (
        movie_ratings.join()
        .filter(is_valid)
        .groupBy("kaggle_id", "release_date")
        .agg(
            count("*").alias("n_ratings"),
            count_if(rating_date < col("release_date")).alias("n_early"),
            F.min(rating_date).alias("first_rated"),
        )
        .filter("n_early > 0")
    )
