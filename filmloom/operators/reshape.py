"""Operators that reshape DataFrames, columns and aggregates into labelled rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    stack,
    struct,
    to_json,
)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters that reference it.

    Spark pushes a filter below a projection by inlining the column's expression once per
    reference. Filters on a generator's output are not pushed down, so the value is wrapped in one.
    """
    return df.withColumn(name, explode(array(value)))


def constant_rows(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create one row per value, used to make empty groups appear in an aggregation."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def labelled_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build an array with one struct per entry: its name as ``label_col``, then its fields."""
    return array(
        *(
            struct(lit(name).alias(label_col), *(v.alias(k) for k, v in fields.items()))
            for name, fields in rows.items()
        )
    )


def aggregate_rows(
    df: DataFrame, label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute labelled rows of aggregates in a single pass, emitting them even for empty input."""
    return df.agg(labelled_rows(label_col, rows).alias("rows")).select(inline("rows"))


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to column_name and a string ``value``. Equal values produce equal strings."""
    dtypes = dict(df.dtypes)

    def to_string(name: str) -> Column:
        if dtypes[name].startswith(("array", "struct", "map")):
            return to_json(name)
        # Adding zero normalizes -0.0 to 0.0.
        return (col(name) + 0.0 if dtypes[name] == "double" else col(name)).cast(
            "string"
        )

    stack_args = [arg for name in columns for arg in (lit(name), to_string(name))]
    return df.select(
        *carry, stack(lit(len(columns)), *stack_args).alias("column_name", "value")
    )
