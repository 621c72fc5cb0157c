"""Streaming jobs that maintain film tables from incoming infobox records and metadata rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from filmloom.operators.layout import range_partition_by
from filmloom.operators.skew import repartition_small_input
from filmloom.plans import movies, wiki
from filmloom.plans.metadata import clean_metadata
from filmloom.sinks.warehouse import Transaction, Warehouse
from filmloom.sources.json_records import parse_records
from filmloom.streaming.runner import start_stream
from filmloom.workspace import stage


def clean_wiki_films(
    raw_records: DataFrame, warehouse: Warehouse, **trigger
) -> StreamingQuery:
    """Maintain ``wiki_films``: the cleaned record with the lowest record_no for each imdb_id."""
    films = wiki.parse_film_fields(wiki.select_films(parse_records(raw_records).rows))
    deduplicated = wiki.deduplicate_films_with_counts(films.select(*wiki.FILM_COLUMNS))

    def upsert_films(changed_films: DataFrame, changes: Transaction) -> None:
        changes.upsert("wiki_films", changed_films, ["imdb_id"])

    return start_stream(
        deduplicated, warehouse, "wiki_films", upsert_films, large_state=True, **trigger
    )


def _apply_film_batch(batch: DataFrame, changes: Transaction) -> None:
    """Add movies for new metadata rows, and rebuild those whose film record is new or replaced."""
    raw_records = batch.filter("record IS NOT NULL").select("record.*")
    parsed = parse_records(repartition_small_input(raw_records, "record_no"))
    new_films = wiki.clean_films(wiki.select_films(parsed.rows)).filter(
        "imdb_id IS NOT NULL"
    )
    new_metadata = clean_metadata(batch.select("row.*")).filter("imdb_id IS NOT NULL")

    def join_and_reconcile(films: DataFrame, metadata: DataFrame) -> DataFrame:
        return movies.reconcile_movies(movies.join_sources(films, metadata)).drop(
            "video"
        )

    if not changes.has_table("live_movies"):
        changes.create("arrived_films", range_partition_by("imdb_id", new_films))
        changes.create(
            "arrived_metadata", range_partition_by("imdb_id", new_metadata, "row_no")
        )
        stored_sources = changes.read("arrived_films"), changes.read("arrived_metadata")
        changes.create("live_movies", join_and_reconcile(*stored_sources))
        return

    new_films = stage(new_films)
    new_metadata = stage(new_metadata)
    existing_films = changes.look_up("arrived_films", new_films.select("imdb_id"))
    existing_films = existing_films.selectExpr("imdb_id", "record_no AS holder")
    candidates = new_films.join(existing_films, "imdb_id", "left")
    film_upserts = stage(
        candidates.filter("holder IS NULL OR record_no < holder").drop("holder")
    )
    changed_ids = film_upserts.select("imdb_id")
    existing_metadata = changes.look_up("arrived_metadata", changed_ids)
    changes.upsert(
        "arrived_films", range_partition_by("imdb_id", film_upserts), ["imdb_id"]
    )
    changes.append(
        "arrived_metadata", range_partition_by("imdb_id", new_metadata, "row_no")
    )
    matched_films = changes.look_up(
        "arrived_films", changed_ids.union(new_metadata.select("imdb_id"))
    )
    reconciled = join_and_reconcile(
        matched_films, existing_metadata.unionByName(new_metadata)
    )
    changes.replace_groups("live_movies", changed_ids, reconciled)


def build_movies(
    raw_records: DataFrame, raw_metadata: DataFrame, warehouse: Warehouse, **trigger
) -> StreamingQuery:
    """Maintain ``live_movies`` as the reconciliation of all data received so far.

    A late record with a lower record_no requires a retraction, which stream-stream joins do not
    support. Both sides of the join are therefore retained indefinitely in warehouse tables.
    """
    combined = raw_records.select(struct("*").alias("record")).unionByName(
        raw_metadata.select(struct("*").alias("row")), allowMissingColumns=True
    )
    return start_stream(
        combined, warehouse, "live_movies", _apply_film_batch, **trigger
    )
