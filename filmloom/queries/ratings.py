"""Queries on the ratings table."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.jobs import score_tables
from filmloom.operators import profile
from filmloom.plans import networks, ratings, sketches
from filmloom.queries.film_data import FilmData, create_warehouse


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with epoch seconds converted to timestamps."""
    return ratings.with_rated_at(FilmData(spark, data_dir).ratings)


def ratings_at_score(
    spark: SparkSession, data_dir: str, score: float = 1.5
) -> DataFrame:
    """Return all ratings with the given score."""
    return ratings.filter_by_score(FilmData(spark, data_dir).ratings, score)


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the scores."""
    summary_df = profile.describe(FilmData(spark, data_dir).ratings, "rating")
    return summary_df.withColumnsRenamed(
        {c: f"{c}_rating" for c in ("mean", "std", "min", "max")}
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in ten equal-width bins between the minimum and maximum score."""
    histogram_df = profile.histogram(FilmData(spark, data_dir).ratings, "rating")
    return histogram_df.withColumnRenamed("n_values", "n_ratings")


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by film and score."""
    return ratings.counts_by_film_and_score(FilmData(spark, data_dir).ratings)


def rating_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-film counts pivoted by observed score and read back the ten standard scores."""
    warehouse = create_warehouse(spark)
    tables = score_tables.store_count_pivot(
        FilmData(spark, data_dir).ratings, warehouse
    )
    return score_tables.read_on_standard_scale(warehouse, tables)


def rating_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ratings and ratings with nulls, invalid scores or invalid timestamps."""
    return ratings.quality_checks(FilmData(spark, data_dir).ratings)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, user count and mean score per month."""
    return ratings.monthly_trend(FilmData(spark, data_dir).ratings)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's rating activity and how their scores compare with film averages."""
    return ratings.user_profiles(FilmData(spark, data_dir).ratings)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar films for each film, ranked by audience overlap."""
    return networks.similar_films(FilmData(spark, data_dir).ratings)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per film and overall."""
    return sketches.distinct_raters(FilmData(spark, data_dir).ratings)


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: films estimated to account for a large share of all ratings."""
    return sketches.most_rated_films(FilmData(spark, data_dir).ratings)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the rating timestamps and numeric metadata columns."""
    data = FilmData(spark, data_dir)
    return sketches.column_quantiles(data.metadata, data.ratings)
