"""Queries that ingest files, load tables and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom.jobs import (
    bucketed_films,
    film_database,
    folder_loads,
    history,
    merges,
    rating_loads,
    record_tables,
)
from filmloom.operators.reshape import labelled_union
from filmloom.operators.skew import find_hot_keys
from filmloom.plans import deliveries, drift, movies, wiki
from filmloom.queries.film_data import FilmData, create_warehouse
from filmloom.sinks import exports
from filmloom.sources.json_arrays import parse_array_files, read_array_files
from filmloom.sources.json_records import summarise_records
from filmloom.sources.metadata_csv import MetadataFolderReader, parse_metadata_files
from filmloom.sources.rating_csv import parse_rating_files
from filmloom.workspace import new_folder, side_by_side

_READERS = {
    "wiki_files": parse_array_files,
    "metadata_files": parse_metadata_files,
    "rating_files": parse_rating_files,
}


def _export_to_temp_folder(files: DataFrame) -> str:
    """Export archived deliveries to a new folder as their original files and return its path."""
    folder = new_folder(files.sparkSession, "deliveries")
    exports.export_deliveries(files, folder)
    return folder


def refresh_film_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from source files and return the movies with their stored ratings."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    paths = [new_folder(spark, source) for source in ("wiki", "metadata", "ratings")]
    with side_by_side(spark) as submit:
        submit(exports.export_records, data.raw_records, paths[0])
        submit(exports.export_metadata, data.raw_metadata, paths[1])
        submit(exports.export_ratings, data.ratings, paths[2])
    # Exports write nulls as empty fields, so a title such as "NA" must not be parsed as null.
    film_database.refresh(*paths, warehouse, json_lines=True, missing_tokens=())
    return film_database.movies_with_stored_ratings(warehouse)


def first_load_film_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies and ratings into an empty target and reconcile the loaded and stored rows."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    reports = film_database.run_initial_load(data.movies, data.ratings, warehouse)
    return film_database.verify_load(warehouse, reports)


def movies_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table with rating counts using only the delivered files."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    with side_by_side(spark) as submit:
        futures = [
            submit(_export_to_temp_folder, data.files(table)) for table in _READERS
        ]
    film_database.build_from_folders(
        *(future.result() for future in futures), warehouse
    )
    return warehouse.read("movies_with_ratings")


def read_wiki_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each valid record in the delivered JSON files and quarantine the rejects."""
    folder = _export_to_temp_folder(FilmData(spark, data_dir).files("wiki_files"))
    parsed = read_array_files(spark, folder)
    create_warehouse(spark, wiki_quarantine=parsed.rejects)
    return summarise_records(parsed.rows, ["file_no", "element_no"])


def load_wiki_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarise all records in one JSON array file, flagging those kept by cleaning."""
    folder = new_folder(spark, "wiki")
    warehouse = create_warehouse(spark)
    exports.export_record_array(FilmData(spark, data_dir).raw_records, folder)
    record_tables.load_record_array(folder, warehouse)
    records_df = warehouse.read("wiki_records")
    deduplicated_df = wiki.deduplicate_films(wiki.select_films(records_df))
    kept_flags_df = deduplicated_df.select("record_no", lit(True).alias("kept"))
    summary_df = summarise_records(records_df, ["record_no"]).join(
        kept_flags_df, "record_no", "left"
    )
    return summary_df.fillna(False, ["kept"]).withColumnRenamed(
        "record_no", "element_no"
    )


def read_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered metadata files, mapping columns by header, and quarantine the rejects."""
    folder = _export_to_temp_folder(FilmData(spark, data_dir).files("metadata_files"))
    parsed = MetadataFolderReader(spark, folder).parse()
    create_warehouse(spark, metadata_quarantine=parsed.rejects)
    return parsed.rows.drop("file_name")


def bulk_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the delivered rating files into a table, one row per line, and return it."""
    warehouse = create_warehouse(spark)
    rating_loads.bulk_load(
        _export_to_temp_folder(FilmData(spark, data_dir).files("rating_files")),
        warehouse,
    )
    return warehouse.read("rating_lines")


def bulk_load_film_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load the delivered wiki and metadata files and audit each against its stored rows."""
    data = FilmData(spark, data_dir)

    def load_and_audit(table: str) -> DataFrame:
        load_args = (
            _export_to_temp_folder(data.files(table)),
            folder_loads.FEEDS[table],
            create_warehouse(spark),
        )
        folder_loads.load_folder(*load_args)
        return folder_loads.audit_folder(*load_args).drop("file_name", "rejection")

    with side_by_side(spark) as submit:
        futures = {table: submit(load_and_audit, table) for table in folder_loads.FEEDS}
    return labelled_union(
        "source_table", {table: future.result() for table, future in futures.items()}
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each delivered file, including any rejection reason."""
    data = FilmData(spark, data_dir)
    validation_results = {}
    for table, parse in _READERS.items():
        files_df = data.files(table)
        validation_results[table] = deliveries.validate_files(files_df, parse(files_df))
    return labelled_union("source_table", validation_results)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivery report and return each file's acceptance status, counts and resends."""
    warehouse = create_warehouse(
        spark, delivery_report=delivery_report(spark, data_dir)
    )
    return warehouse.read("delivery_report").drop("rejection")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in nulls, text formats and types between the current and delivered films."""
    data = FilmData(spark, data_dir)
    elements_df = parse_array_files(data.files("wiki_files")).stored().rows
    metadata_df = parse_metadata_files(data.files("metadata_files")).stored().rows
    return drift.compare_sources(
        drift.Sources(data.film_records, data.raw_metadata),
        drift.Sources(
            deliveries.delivered_film_records(elements_df),
            deliveries.with_row_numbers(metadata_df),
        ),
    )


def append_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered ratings once per file name and return the row count change per film."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark, ratings=data.ratings)
    before_df = warehouse.read("ratings")
    appended_df = rating_loads.append_deliveries(data.files("rating_files"), warehouse)
    return rating_loads.compare_row_counts_by_film(
        before_df, appended_df, warehouse.read("ratings")
    )


def replace_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ratings table with delivered ratings, truncate it and summarise each stage."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark, ratings=data.ratings)
    snapshots = {"before": warehouse.read("ratings")}
    with warehouse.transaction() as txn:
        txn.replace(
            "ratings", data.delivered_ratings.select(*rating_loads.RATING_COLUMNS)
        )
    snapshots["replaced"] = warehouse.read("ratings")
    with warehouse.transaction() as txn:
        txn.clear("ratings")
    snapshots["cleared"] = warehouse.read("ratings")
    summaries = {
        stage: rating_loads.summarize_ratings_table(df)
        for stage, df in snapshots.items()
    }
    return labelled_union("stage", summaries)


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered metadata by id and return the updated table."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    merges.overwrite_metadata(data.metadata, warehouse)
    merges.merge_metadata(data.delivered_metadata, warehouse)
    return warehouse.read("metadata")


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 metadata history, with the files that opened and closed each version."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    history.initialize_history(data.metadata, warehouse)
    history.upsert_history(data.delivered_metadata, warehouse)
    return warehouse.read(history.HISTORY_TABLE)


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings and return the latest rating per user and film."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark)
    merges.merge_latest_ratings(data.ratings, warehouse)
    merges.merge_latest_ratings(data.delivered_ratings, warehouse)
    return warehouse.read("current_ratings")


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered films and return the updated movies table."""
    data = FilmData(spark, data_dir)
    warehouse = create_warehouse(spark, movies=movies.select_movie_columns(data.movies))
    merges.merge_movies(data.delivered_movies, warehouse)
    return warehouse.read("movies")


def movies_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the deliveries would insert or update, with the changed columns."""
    data = FilmData(spark, data_dir)
    hot_keys = find_hot_keys(data.metadata, "imdb_id")
    return movies.detect_changes(data.movies, data.delivered_movies, hot_keys)


def bucketed_movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with rating counts, using bucketed tables to avoid shuffles in the joins."""
    data = FilmData(spark, data_dir)
    folder = new_folder(spark, "buckets")
    bucketed_sources = bucketed_films.write_bucketed_sources(
        data.wiki_films, data.metadata, f"{folder}/sources"
    )
    movies_df = bucketed_films.reconcile_sources(bucketed_sources)
    bucketed_ratings = bucketed_films.write_bucketed_ratings(
        movies_df, data.ratings, f"{folder}/rated"
    )
    return bucketed_films.with_rating_counts(bucketed_ratings)


def rated_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films rated before their release date, which indicates an incorrect date or match."""
    data = FilmData(spark, data_dir)
    folder = new_folder(spark, "buckets")
    bucketed_ratings = bucketed_films.write_bucketed_ratings(
        data.distinct_movies, data.ratings, folder
    )
    return bucketed_films.find_movies_rated_before_release(bucketed_ratings)
