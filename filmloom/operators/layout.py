"""Cluster stored rows by key so that lookups can use Parquet statistics for data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

MAX_LISTED_KEYS = 256


def range_partition_by(key: str, df: DataFrame, *spread_by: str) -> DataFrame:
    """Range-partition and sort by ``key`` so each output file and page covers its own key range.

    For skewed keys, ``spread_by`` lets the rows of a hot key span several files.
    """
    return df.repartitionByRange(key, *spread_by).sortWithinPartitions(key)


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches at least the keys in a single-column DataFrame.

    Small key sets use equality checks and large ones use a min/max range. The range can match
    extra rows, so a join is still needed for an exact result.
    """
    [key] = keys_df.columns
    key_rows = keys_df.dropna().distinct().take(MAX_LISTED_KEYS + 1)
    if len(key_rows) <= MAX_LISTED_KEYS:
        return any_of([col(key) == row[0] for row in key_rows])
    return col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since a long chain can overflow the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
