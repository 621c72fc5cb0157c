"""Deduplication and top-N-per-group operators that prune rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the group limit map-side first, so even a heavily skewed group shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(col("rank_no") <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row. Null keys form their own group."""
    return top_per_group(df, keys, order_by, 1).drop("rank_no")


def keep_first_and_count(
    df: DataFrame, key: str, order_col: str, count_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, and the key's row count.

    ``order_col`` must be unique. This is a plain aggregation, so it also runs incrementally on a
    stream.
    """
    first_values = [
        min_by(name, order_col).alias(name) for name in df.columns if name != key
    ]
    return (
        df.groupBy(key)
        .agg(*first_values, count("*").alias(count_col))
        .select(*df.columns, count_col)
    )
