"""Queries on the scraped infobox records."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.jobs import record_tables
from filmloom.operators import records
from filmloom.plans import wiki
from filmloom.queries.film_data import FilmData, create_warehouse


def wiki_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record key with its frequency and value types."""
    return records.key_inventory(FilmData(spark, data_dir).records.rows, "record_no")


def wiki_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records as a wide table with one column per key and return its non-null cells."""
    warehouse = create_warehouse(spark)
    record_tables.store_wide_table(FilmData(spark, data_dir).records.rows, warehouse)
    records_df = record_tables.read_as_records(warehouse, "wiki_wide")
    return records.explode_cells(records_df, ["record_no"])


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film records with their film ids and quarantine malformed records."""
    data = FilmData(spark, data_dir)
    create_warehouse(spark, wiki_quarantine=data.records.rejects)
    return data.film_records.drop("record")


def alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film record's titles in other languages and romanisations."""
    merged_df = wiki.merge_keys(FilmData(spark, data_dir).film_records)
    return records.explode_cells(merged_df, ["record_no"], source="alt_titles")


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge synonymous keys and explode each film record into one row per cell."""
    merged_df = wiki.merge_keys(FilmData(spark, data_dir).film_records)
    return records.explode_cells(merged_df, ["record_no"])


def dedup_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by film id, returning each film's first record and its record count."""
    films_df = FilmData(spark, data_dir).film_records
    return wiki.deduplicate_films_with_counts(
        films_df.select("record_no", "imdb_id", "url", "title")
    )


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are at least 90% null, store the films and report all column densities."""
    warehouse = create_warehouse(spark)
    record_tables.store_dense_table(FilmData(spark, data_dir).film_records, warehouse)
    return warehouse.read("wiki_column_density")


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-string money, date and duration cells with their flattened values."""
    return wiki.non_string_cells(FilmData(spark, data_dir).film_records)


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse box office strings into dollar amounts."""
    return wiki.box_office_trace(FilmData(spark, data_dir).film_records)


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse budget strings into dollar amounts, using the upper bound of a range."""
    return wiki.budget_trace(FilmData(spark, data_dir).film_records)


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release date strings into dates."""
    return wiki.release_date_trace(FilmData(spark, data_dir).film_records)


def refine_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the day for release dates that the standard formats truncate to a month or year."""
    return wiki.refined_release_dates(FilmData(spark, data_dir).film_records)


def parse_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse running time strings into minutes."""
    return wiki.running_time_trace(FilmData(spark, data_dir).film_records)


def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money, date and duration strings that match each known format."""
    return wiki.format_coverage(FilmData(spark, data_dir).film_records)


def unmatched_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money, date and duration strings that match no known format."""
    return wiki.unmatched_formats(FilmData(spark, data_dir).film_records)


def wiki_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount and date that would fail parsing in strict mode."""
    return wiki.parse_failures(FilmData(spark, data_dir).film_records)


def clean_wiki_movies(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store one typed row per film with titles and dense extra columns; return the fixed columns.

    Invalid amounts and dates become null. If ``strict`` is set, raise before writing instead.
    """
    films_df = FilmData(spark, data_dir).film_records
    if strict:
        wiki.require_parsable(films_df)
    cleaned_df = wiki.clean_films_with_extras(films_df)
    return (
        create_warehouse(spark, wiki_films=cleaned_df)
        .read("wiki_films")
        .select(*wiki.FILM_COLUMNS)
    )
