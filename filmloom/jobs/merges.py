"""Idempotent merges of incoming data into warehouse tables. Only changed keys are written."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from filmloom.operators.dedup import keep_first
from filmloom.operators.layout import range_partition_by
from filmloom.plans import movies
from filmloom.plans.metadata import CLEAN_COLUMNS
from filmloom.plans.ratings import RATING_KEY, get_latest_ratings
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.warehouse import Warehouse
from filmloom.workspace import materialize, stage


def overwrite_metadata(metadata: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Overwrite the ``metadata`` table with the earliest clean row per id."""
    earliest_rows = keep_first(metadata.filter("id IS NOT NULL"), ["id"], ["row_no"])
    initial_rows = earliest_rows.select(*CLEAN_COLUMNS, lit("kept").alias("origin"))
    with warehouse.transaction() as changes:
        changes.replace("metadata", range_partition_by("id", initial_rows))
    return changes.reports


def merge_metadata(delivered: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Upsert the latest clean row per id from ``delivered`` into ``metadata``.

    ``origin`` is set to 'replaced' for ids from the initial load and 'inserted' otherwise.
    """
    latest_rows = stage(
        keep_first(delivered.filter("id IS NOT NULL"), ["id"], [desc("row_no")])
    )
    origin = when(col("origin") != "inserted", "replaced").otherwise("inserted")
    with warehouse.transaction() as changes:
        existing = changes.look_up("metadata", latest_rows.select("id")).select(
            "id", "origin"
        )
        merged = latest_rows.join(existing, "id", "left").select(
            *CLEAN_COLUMNS, origin.alias("origin")
        )
        changes.upsert("metadata", range_partition_by("id", merged), ["id"])
    return changes.reports


def merge_latest_ratings(ratings: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Merge into ``current_ratings``, keeping the latest valid rating per user and film."""
    with warehouse.transaction() as changes:
        changes.keep_greatest(
            "current_ratings",
            get_latest_ratings(ratings),
            RATING_KEY,
            ["epoch_seconds", "rating"],
        )
    return changes.reports


def merge_movies(delivered: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """For each incoming ``imdb_id``, replace all its rows in ``movies`` with its incoming rows."""
    rows = materialize(movies.select_movie_columns(delivered))
    with warehouse.transaction() as changes:
        changes.replace_groups("movies", rows.select("imdb_id"), rows)
    return changes.reports
