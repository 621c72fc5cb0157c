"""Queries that build the movies table and check consistency between its two sources."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators import profile
from filmloom.operators.reshape import labelled_union
from filmloom.operators.skew import find_hot_keys
from filmloom.plans import audit, comparison, linkage, movies
from filmloom.queries.film_data import FilmData
from filmloom.sources.tables import read_table


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table: join both sources, drop false matches and reconcile columns."""
    return movies.select_movie_columns(FilmData(spark, data_dir).movies)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies table with each film's rating count per score."""
    data = FilmData(spark, data_dir)
    return movies.with_rating_counts(
        data.movies, data.ratings, find_hot_keys(data.metadata, "id")
    )


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies table deduplicated by kaggle_id."""
    return FilmData(spark, data_dir).distinct_movies


def join_film_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined films with both sources' values for the seven overlapping columns."""
    return comparison.select_compared_columns(FilmData(spark, data_dir).joined)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined films whose titles differ between the sources."""
    return comparison.title_mismatches(FilmData(spark, data_dir).joined)


def missing_titles_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing titles and dates in joined films, and whether the other source has them."""
    return comparison.missing_titles_and_dates(FilmData(spark, data_dir).joined)


def wrong_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined pairs whose release dates indicate a false match."""
    return comparison.wrong_matches(FilmData(spark, data_dir).joined)


def source_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of wiki values against metadata values for the joined films."""
    return comparison.value_grid_counts(FilmData(spark, data_dir).joined)


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by language value in each source."""
    data = FilmData(spark, data_dir)
    return comparison.language_counts(data.film_records, data.metadata)


def production_company_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the production companies that both sources list for each movie."""
    return comparison.company_agreement(FilmData(spark, data_dir).joined)


def source_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source agreement on runtime, budget and revenue, and values filled from the wiki."""
    return comparison.reconciliation_report(FilmData(spark, data_dir).joined)


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each film source."""
    sources = (
        read_table(spark, data_dir, name) for name in ("wiki_records", "film_metadata")
    )
    return audit.preview(*sources)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each pipeline stage."""
    data = FilmData(spark, data_dir)
    return audit.stage_row_counts(data.raw_records, data.raw_metadata, data.ratings)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and null count of each column in the metadata, ratings and movies tables."""
    data = FilmData(spark, data_dir)
    tables = {
        "film_metadata": data.raw_metadata,
        "ratings": data.ratings,
        "movies": movies.select_movie_columns(data.movies),
    }
    profiles = {name: profile.null_profile(df) for name, df in tables.items()}
    return labelled_union("table_name", profiles)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per column of the movies table to identify constant columns."""
    movies_df = FilmData(spark, data_dir).movies.drop("row_no")
    return profile.distinct_counts_per_column(movies.round_to_whole_dollars(movies_df))


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films from either source that are dropped by the join."""
    data = FilmData(spark, data_dir)
    return audit.unmatched_films(data.film_records, data.metadata)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated ids with no matching movie, and the stage at which the lookup fails."""
    data = FilmData(spark, data_dir)
    return audit.orphan_ratings(data.wiki_films, data.metadata, data.ratings)


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match records dropped by the id join to candidate metadata rows by title and year."""
    data = FilmData(spark, data_dir)
    return linkage.title_match_candidates(data.film_records, data.metadata)


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wiki records and metadata rows connected by shared ids and page URLs."""
    data = FilmData(spark, data_dir)
    return linkage.identity_clusters(data.film_records, data.metadata)
