"""Streaming jobs that maintain tables from incoming ratings.

These jobs use no watermark, because ratings can arrive years late and some have invalid timestamps.
A watermark would drop late ratings, and one far-future timestamp would make it drop all the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from filmloom.functions.dates import epoch_to_date
from filmloom.functions.scores import SCORE_COLUMNS
from filmloom.jobs.rating_loads import load_new_files
from filmloom.operators.layout import range_partition_by
from filmloom.plans.ratings import score_counts, filter_valid_with_time
from filmloom.plans.sessions import (
    sessionize,
    aggregate_by_time_bucket,
    find_affected_sessions,
)
from filmloom.schemas import RATINGS
from filmloom.sinks.warehouse import Transaction, Warehouse
from filmloom.streaming.runner import start_stream
from filmloom.workspace import stage

LOW_SCORE_MAX = 2.0
HIGH_SCORE_MIN = 4.0


def load_rating_files(
    files: DataFrame, warehouse: Warehouse, **trigger
) -> StreamingQuery:
    """Append valid lines from incoming files to ``rating_lines`` and quarantine the rest.

    Files already bulk loaded are skipped. Each batch's rows are recorded in the load history.
    """
    return start_stream(files, warehouse, "rating_lines", load_new_files, **trigger)


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's row count, non-null rating count, distinct film count and time range."""
    return lines.groupBy("file_no").agg(
        count("*").alias("n_rows"),
        count("rating").alias("n_rated"),
        count_distinct("movie_id").alias("n_films"),
        F.min("epoch_seconds").alias("first_epoch"),
        F.max("epoch_seconds").alias("last_epoch"),
    )


def count_scores(
    films: DataFrame, ratings: DataFrame, warehouse: Warehouse, **trigger
) -> StreamingQuery:
    """Maintain ``film_scores``, each film's rating count per score, for use by read_scores.

    ``films`` has one row per kaggle_id and is only read on the first run, into ``scored_films``.
    Each micro-batch upserts only the changed counts, without reading any table.
    """
    if not warehouse.snapshot().has_table("scored_films"):
        empty_ratings = warehouse.spark.createDataFrame([], RATINGS).limit(0)
        with warehouse.transaction() as changes:
            changes.create(
                "scored_films", films.select("kaggle_id", "imdb_id", "title")
            )
            changes.create("film_scores", score_counts(empty_ratings))

    def upsert_counts(totals: DataFrame, changes: Transaction) -> None:
        changes.upsert("film_scores", totals, ["movie_id"])

    return start_stream(
        score_counts(ratings), warehouse, "film_scores", upsert_counts, **trigger
    )


def read_scores(warehouse: Warehouse) -> DataFrame:
    """Return each film with its current score counts, filling in zeros for unrated films."""
    snapshot = warehouse.snapshot()
    counts = snapshot.read("film_scores").withColumnRenamed("movie_id", "kaggle_id")
    return (
        snapshot.read("scored_films")
        .join(counts, "kaggle_id", "left")
        .fillna(0, SCORE_COLUMNS)
    )


def total_by_day(ratings: DataFrame, warehouse: Warehouse, **trigger) -> StreamingQuery:
    """Maintain ``daily_ratings``, aggregated by rating date. State holds one row per valid date."""
    daily_totals = (
        filter_valid_with_time(ratings)
        .groupBy(epoch_to_date(col("epoch_seconds")).alias("rating_date"))
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") <= LOW_SCORE_MAX).alias("n_low"),
            count_if(col("rating") >= HIGH_SCORE_MIN).alias("n_high"),
        )
    )

    def upsert_totals(changed_days: DataFrame, changes: Transaction) -> None:
        changes.upsert("daily_ratings", changed_days, ["rating_date"])

    return start_stream(
        daily_totals, warehouse, "daily_ratings", upsert_totals, **trigger
    )


def track_sessions(
    ratings: DataFrame, warehouse: Warehouse, **trigger
) -> StreamingQuery:
    """Maintain per-user sessions in ``rating_sessions``. Late ratings may extend or merge sessions.

    Sessions are stored in time order, and a batch reads and rewrites only those near its ratings.
    """

    def build_sessions(intervals: DataFrame) -> DataFrame:
        return range_partition_by("first_epoch", sessionize(intervals), "user_id")

    def merge_sessions(batch: DataFrame, changes: Transaction) -> None:
        buckets = aggregate_by_time_bucket(batch)
        if not changes.has_table("rating_sessions"):
            changes.create("rating_sessions", build_sessions(buckets))
            return
        buckets = stage(buckets)
        affected_sessions = stage(
            find_affected_sessions(changes.read("rating_sessions"), buckets)
        )
        replaced_keys = affected_sessions.select("user_id", "first_epoch")
        merged_sessions = build_sessions(affected_sessions.unionByName(buckets))
        changes.replace_groups(
            "rating_sessions", replaced_keys, merged_sessions, keys_repeat=False
        )

    return start_stream(
        ratings, warehouse, "rating_sessions", merge_sessions, **trigger
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions with their mean rating."""
    mean = col("rating_sum") / col("n_ratings")
    return (
        warehouse.read("rating_sessions")
        .withColumn("mean_rating", mean)
        .drop("rating_sum")
    )
