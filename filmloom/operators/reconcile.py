"""Join two sources that describe the same entities and reconcile their differences."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    least,
    lit,
    size,
    sort_array,
    when,
)

from filmloom.operators.reshape import unpivot_as_text
from filmloom.operators.skew import lookup_join


def join_with_suffixes(
    lookup_df: DataFrame,
    df: DataFrame,
    key: str,
    suffixes: tuple[str, str],
    position: str,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``, in which keys may repeat.

    Non-key columns present on both sides get their side's suffix. Null keys never match.
    ``position`` is a column that uniquely identifies the rows of ``df``.
    """
    lookup_df, df = with_suffixes(lookup_df, df, key, suffixes)
    return lookup_join(
        df.filter(col(key).isNotNull()), lookup_df, key, spread_by=[position]
    )


def with_suffixes(
    left_df: DataFrame, right_df: DataFrame, key: str, suffixes: tuple[str, str]
) -> list[DataFrame]:
    """Return both DataFrames, each with its suffix added to the shared non-key column names."""
    shared_columns = (set(left_df.columns) & set(right_df.columns)) - {key}
    return [
        side.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for side, suffix in zip((left_df, right_df), suffixes)
    ]


def drop_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def mismatches(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Return the rows where the two columns differ or either is null."""
    return drop_rows_where(df, col(left_column) == col(right_column))


def fill_zeros(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace 0, the sentinel for unknown, with the fallback column's value, then drop that column.

    The fallback is used even if it is null, and a null in the primary column stays null.
    """
    filled_columns = {
        primary: when(col(primary) == 0, col(fallback)).otherwise(col(primary))
        for primary, fallback in fallbacks.items()
    }
    return df.withColumns(filled_columns).drop(*fallbacks.values())


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the change kind, changed columns, and old and new row counts per key of ``new_df``.

    A column has changed if its set of values differs. Rows are never joined, so the cost stays
    linear even when a key has duplicates on both sides.
    """
    combined_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    is_new = col("_is_new")
    is_key = col("column_name") == key
    value_counts_df = (
        unpivot_as_text(combined_df, new_df.columns, carry=[key, "_is_new"])
        .groupBy(key, "column_name", "value")
        .agg(count_if(~is_new).alias("n_old"), count_if(is_new).alias("n_new"))
    )
    changed_column = when(least("n_old", "n_new") == 0, col("column_name"))
    diff_df = value_counts_df.groupBy(key).agg(
        sort_array(collect_set(changed_column)).alias("differing"),
        *(
            F.max(when(is_key, col(count_column))).alias(count_column)
            for count_column in ("n_old", "n_new")
        ),
    )
    exists_in_old = col("n_old") > 0
    change_kind = (
        when(~exists_in_old, "new")
        .when(size("differing") > 0, "changed")
        .otherwise("same")
    )
    return diff_df.filter("n_new > 0").select(
        key,
        change_kind.alias("change_kind"),
        when(exists_in_old, col("differing"))
        .otherwise(array())
        .alias("changed_columns"),
        "n_old",
        "n_new",
    )
