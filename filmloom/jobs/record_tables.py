"""Store schemaless records as tables with schemas inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
)

from filmloom.operators import records
from filmloom.operators.checked import BadInputError
from filmloom.operators.pivot import iter_pivot_value_groups
from filmloom.operators.reshape import union_all
from filmloom.plans import wiki
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.warehouse import Warehouse
from filmloom.sources.folders import list_folder
from filmloom.sources.json_arrays import read_array_files
from filmloom.workspace import scratch_scope, stage


def _build_column_key_mapping(
    spark: SparkSession, table_name: str, column_to_key: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame mapping each column of a table to its original record key."""
    names, keys = (
        lit(list(values)).cast("array<string>")
        for values in (column_to_key, column_to_key.values())
    )
    pairs = explode(map_from_arrays(names, keys)).alias("column_name", "key_name")
    return spark.range(0, 1, 1, 1).select(lit(table_name).alias("table_name"), pairs)


def store_wide_table(parsed: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Write ``wiki_wide`` with one row per record and one variant column per distinct key.

    Columns that do not fit in one table overflow into ``wiki_wide_2`` and so on.
    ``wiki_wide_columns`` maps each key to its table and column.
    """
    parsed = stage(parsed.select("record_no", "record"))
    key_mappings = []
    with warehouse.transaction() as changes:
        for table_name, keys in iter_pivot_value_groups(
            records.discover_keys(parsed), "wiki_wide"
        ):
            column_to_key = records.name_columns(keys, taken=["record_no"])
            changes.replace(
                table_name,
                records.records_to_table(parsed, column_to_key),
                new_columns=True,
            )
            key_mappings.append(
                _build_column_key_mapping(warehouse.spark, table_name, column_to_key)
            )
        changes.replace("wiki_wide_columns", union_all(*key_mappings), new_columns=True)
    return changes.reports


def read_as_records(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table stored by this module back as records with their original keys."""
    snapshot = warehouse.snapshot()
    key_mapping = snapshot.read(f"{table_name}_columns")

    def read_column_group(group_table: str) -> DataFrame:
        group_df = snapshot.read(group_table)
        group_mapping = key_mapping.filter(col("table_name") == group_table)
        column_to_key = dict(
            group_mapping.drop("table_name").take(len(group_df.columns))
        )
        return records.table_to_records(group_df, column_to_key)

    group_tables = {table_name, *key_mapping.agg(collect_set("table_name")).first()[0]}
    if len(group_tables) == 1:
        return read_column_group(table_name)
    entries = flatten(collect_list(map_entries("record")))
    partial_records = union_all(*map(read_column_group, sorted(group_tables)))
    return partial_records.groupBy("record_no").agg(
        map_from_entries(entries).alias("record")
    )


def load_record_array(path: str, warehouse: Warehouse) -> list[LoadReport]:
    """Load a single JSON array file of any size into ``wiki_records`` for the wiki cleaning step.

    ``record_no`` is each object's position in the array. ``wiki_quarantine`` is overwritten with
    the non-object elements. A file that is not one complete array is quarantined as a whole,
    leaving the existing records unchanged.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as changes:
        parsed = read_array_files(warehouse.spark, path)
        n_files = list_folder(warehouse.spark, path).count()
        if n_files != 1:
            raise BadInputError(f"{path} has to be one file, not {n_files}")
        is_valid_file = parsed.rejects.filter("element_no IS NULL").isEmpty()
        changes.replace("wiki_quarantine", parsed.rejects)
        if is_valid_file or not changes.has_table("wiki_records"):
            valid_records = parsed.rows.selectExpr("element_no AS record_no", "record")
            changes.replace("wiki_records", valid_records)
    return changes.reports


def store_dense_table(films: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Write each film's first record to ``wiki_dense``, dropping sparse columns.

    The null counts used to select the columns are written to ``wiki_column_density``.
    """
    with warehouse.transaction() as changes:
        changes.replace("wiki_column_density", wiki.column_density(films))
        dense_df, column_to_key = wiki.dense_table(
            films, changes.read("wiki_column_density")
        )
        changes.replace("wiki_dense", dense_df, new_columns=True)
        key_mapping = _build_column_key_mapping(
            warehouse.spark, "wiki_dense", column_to_key
        )
        changes.replace("wiki_dense_columns", key_mapping, new_columns=True)
    return changes.reports
