"""Link tables and analytical reports derived from the movies table."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.plans import catalogue, networks
from filmloom.queries.film_data import FilmData


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a link table of each film's genres, companies, countries, languages and collection."""
    return catalogue.film_attributes(FilmData(spark, data_dir).distinct_movies)


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cast and crew credits with one row per film, role and person."""
    return catalogue.film_credits(FilmData(spark, data_dir).distinct_movies)


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating mean, median and spread, plus a damped mean for small samples."""
    data = FilmData(spark, data_dir)
    return catalogue.rating_summary(data.distinct_movies, data.ratings)


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films in each genre."""
    data = FilmData(spark, data_dir)
    return catalogue.top_by_genre(data.distinct_movies, data.ratings)


def genre_decade_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue and median return by genre and decade, with subtotals."""
    return catalogue.genre_decade_financials(FilmData(spark, data_dir).distinct_movies)


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film with its director's previous films."""
    data = FilmData(spark, data_dir)
    return catalogue.director_track_record(data.distinct_movies, data.ratings)


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film count, revenue and market share by production company and year."""
    return catalogue.company_performance(FilmData(spark, data_dir).distinct_movies)


def ratings_by_film_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating counts and scores by years since release."""
    data = FilmData(spark, data_dir)
    return catalogue.ratings_by_film_age(data.distinct_movies, data.ratings)


def cast_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank actors by centrality in the co-star graph."""
    return networks.cast_influence(FilmData(spark, data_dir).distinct_movies)
