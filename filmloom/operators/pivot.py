"""Dynamic pivots, whose output columns depend on the data."""

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, struct

from filmloom.schemas import SchemaError

MAX_COLUMNS_SETTING = "spark.sql.pivotMaxValues"
# Spark query planning and Parquet buffering are slow for tables wider than this.
COLUMNS_PER_GROUP = 1_000


def collect_pivot_values(df: DataFrame) -> list:
    """Collect the sorted distinct values of a single-column DataFrame for use as pivot columns.

    Raises SchemaError if they exceed Spark's pivot limit, so the list is always small and never
    truncated. Use iter_pivot_value_groups if dirty input could exceed the limit.
    """
    limit = int(df.sparkSession.conf.get(MAX_COLUMNS_SETTING))
    pivot_values = _take_smallest_distinct(df, limit + 1)
    if len(pivot_values) > limit:
        raise SchemaError(
            f"the table would need over {limit} columns; see {MAX_COLUMNS_SETTING}"
        )
    return pivot_values


def iter_pivot_value_groups(df: DataFrame, table: str) -> Iterator[tuple[str, list]]:
    """Yield a single-column DataFrame's sorted distinct values in groups that each fit one table.

    The groups are named ``table``, ``table_2`` and so on, and the first is yielded even if empty.
    Each group requires a scan of ``df``, which must not contain nulls.
    """
    group_size = min(
        COLUMNS_PER_GROUP, int(df.sparkSession.conf.get(MAX_COLUMNS_SETTING))
    )
    pivot_values = _take_smallest_distinct(df, group_size + 1)
    group_no = 1
    yield table, pivot_values[:group_size]
    while len(pivot_values) > group_size:
        pivot_values = _take_smallest_distinct(
            df.filter(df[0] >= pivot_values[group_size]), group_size + 1
        )
        group_no = group_no + 1
        yield f"{table}_{group_no}", pivot_values[:group_size]


def _take_smallest_distinct(df: DataFrame, n: int) -> list:
    return [row[0] for row in df.distinct().orderBy(*df.columns).take(n)]


def pivot_wider(
    df: DataFrame,
    index_column: str,
    pivot_column: str,
    value_column: str,
    columns: Mapping[str, Any],
) -> DataFrame:
    """Pivot from one row per index and pivot value to one column per entry of ``columns``.

    ``columns`` maps output names to the values of one group from iter_pivot_value_groups. Missing
    cells are null, and an index with no input row for any of these columns is omitted.
    """
    pivot_values = list(columns.values())
    filtered_df = df.filter(
        col(pivot_column).between(pivot_values[0], pivot_values[-1])
        if pivot_values
        else lit(False)
    )
    value_map = map_from_entries(
        collect_list(struct(pivot_column, value_column))
    ).alias("cells")
    output_columns = (
        col("cells")[pivot_value].alias(name) for name, pivot_value in columns.items()
    )
    return (
        filtered_df.groupBy(index_column)
        .agg(value_map)
        .select(index_column, *output_columns)
    )
