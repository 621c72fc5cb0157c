"""Queries on the metadata catalogue."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators.profile import infer_types
from filmloom.plans import metadata
from filmloom.queries.film_data import FilmData, create_warehouse
from filmloom.schemas import METADATA_COLUMNS


def clean_metadata(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return typed non-adult rows. Quarantine rows that fail casting, or raise if ``strict``."""
    validated = FilmData(spark, data_dir).checked_metadata
    if strict:
        validated.require_all_good()
    create_warehouse(spark, metadata_quarantine=validated.rejects)
    return validated.rows


def infer_metadata_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each string column's narrowest type and count the values castable to each type."""
    return infer_types(FilmData(spark, data_dir).raw_metadata, METADATA_COLUMNS)


def metadata_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the adult and video flags by frequency."""
    return metadata.flag_counts(FilmData(spark, data_dir).raw_metadata)


def metadata_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose adult flag indicates a split row or shifted columns."""
    return metadata.corrupt_rows(FilmData(spark, data_dir).raw_metadata)


def repair_torn_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble rows split at the overview column, recovering their title, date and revenue."""
    return metadata.repair_split_rows(FilmData(spark, data_dir).raw_metadata)


def metadata_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would fail a strict cast."""
    return metadata.cast_failures(FilmData(spark, data_dir).raw_metadata)


def duplicate_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that cause join fan-out."""
    return metadata.duplicate_keys(FilmData(spark, data_dir).metadata)
