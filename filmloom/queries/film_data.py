"""Source tables in a data directory and the cleaned DataFrames shared by most queries."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators.checked import Checked
from filmloom.operators.skew import repartition_small_input
from filmloom.plans import deliveries, movies, wiki
from filmloom.plans.metadata import check_metadata
from filmloom.sinks.warehouse import Warehouse
from filmloom.sources.json_arrays import parse_array_files
from filmloom.sources.json_records import parse_records
from filmloom.sources.metadata_csv import parse_metadata_files
from filmloom.sources.rating_csv import parse_rating_files
from filmloom.sources.tables import read_table
from filmloom.workspace import new_folder

log = logging.getLogger(__name__)


class FilmData:
    """Lazy DataFrames over a data directory. Each plan is built once and evaluated on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def raw_records(self) -> DataFrame:
        records_df = read_table(self._spark, self._data_dir, "wiki_records")
        return repartition_small_input(records_df, "record_no")

    @cached_property
    def raw_metadata(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "film_metadata")

    @cached_property
    def ratings(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "ratings")

    def files(self, table: str) -> DataFrame:
        """Read one of the three tables of delivered files."""
        return repartition_small_input(
            read_table(self._spark, self._data_dir, table), "file_no"
        )

    @cached_property
    def records(self) -> Checked:
        return parse_records(self.raw_records)

    @cached_property
    def film_records(self) -> DataFrame:
        return wiki.select_films(self.records.rows)

    @cached_property
    def wiki_films(self) -> DataFrame:
        return wiki.clean_films(self.film_records)

    @cached_property
    def checked_metadata(self) -> Checked:
        return check_metadata(self.raw_metadata)

    @cached_property
    def metadata(self) -> DataFrame:
        return self.checked_metadata.rows

    @cached_property
    def joined(self) -> DataFrame:
        return movies.join_sources(self.wiki_films, self.metadata)

    @cached_property
    def movies(self) -> DataFrame:
        return movies.reconcile_movies(self.joined)

    @cached_property
    def distinct_movies(self) -> DataFrame:
        return movies.distinct_movies(self.movies)

    @cached_property
    def delivered_metadata(self) -> DataFrame:
        parsed_df = parse_metadata_files(self.files("metadata_files")).rows
        return deliveries.delivered_metadata(parsed_df).rows

    @cached_property
    def delivered_movies(self) -> DataFrame:
        elements_df = parse_array_files(self.files("wiki_files")).rows
        return deliveries.delivered_movies(elements_df, self.delivered_metadata)

    @cached_property
    def delivered_ratings(self) -> DataFrame:
        return parse_rating_files(self.files("rating_files")).rows


def create_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Create a warehouse in a new shared workspace directory, seeded with the given tables."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    log.info("writing tables to %s", warehouse.root)
    if tables:
        with warehouse.transaction() as txn:
            for name, df in tables.items():
                txn.create(name, df)
    return warehouse
