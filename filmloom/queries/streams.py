"""Queries that run a streaming job over the available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.plans.wiki import FREE_TEXT_KEYS
from filmloom.queries.film_data import FilmData, create_warehouse
from filmloom.sources.tables import stream_table
from filmloom.streaming import films, ratings


def stream_load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of rating files, loading each line exactly once, and summarise each file."""
    files_stream = stream_table(spark, data_dir, "rating_files")
    warehouse = create_warehouse(spark)
    ratings.load_rating_files(files_stream, warehouse).awaitTermination()
    return ratings.summarise_files(warehouse.read("rating_lines"))


def stream_movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each film's rating count per score from the ratings stream."""
    ratings_stream = stream_table(spark, data_dir, "ratings")
    warehouse = create_warehouse(spark)
    movies_df = FilmData(spark, data_dir).distinct_movies
    ratings.count_scores(movies_df, ratings_stream, warehouse).awaitTermination()
    return ratings.read_scores(warehouse)


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rating totals, updating them for late-arriving rows."""
    ratings_stream = stream_table(spark, data_dir, "ratings")
    warehouse = create_warehouse(spark)
    ratings.total_by_day(ratings_stream, warehouse).awaitTermination()
    return warehouse.read("daily_ratings")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ratings stream into per-user sessions."""
    ratings_stream = stream_table(spark, data_dir, "ratings")
    warehouse = create_warehouse(spark)
    ratings.track_sessions(ratings_stream, warehouse).awaitTermination()
    return ratings.read_sessions(warehouse)


def stream_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the wiki stream, keeping each film's first record in file order."""
    records_stream = stream_table(spark, data_dir, "wiki_records")
    warehouse = create_warehouse(spark)
    films.clean_wiki_films(records_stream, warehouse).awaitTermination()
    return warehouse.read("wiki_films").select(
        "record_no", "imdb_id", "title", *FREE_TEXT_KEYS, "director", "n_records"
    )


def stream_build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the movies table from the wiki and metadata streams."""
    source_streams = [
        stream_table(spark, data_dir, name)
        for name in ("wiki_records", "film_metadata")
    ]
    warehouse = create_warehouse(spark)
    films.build_movies(*source_streams, warehouse).awaitTermination()
    return warehouse.read("live_movies")
