"""Store per-film rating counts pivoted by score, for any number of distinct scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from filmloom.operators.reshape import union_all
from filmloom.plans import ratings as rating_plans
from filmloom.sinks.warehouse import Warehouse


def store_count_pivot(ratings: DataFrame, warehouse: Warehouse) -> list[str]:
    """Write ``rating_pivot``, overflowing into ``rating_pivot_2`` etc.; return the table names."""
    with warehouse.transaction() as changes:
        for table_name, pivot_df in rating_plans.count_pivots(ratings, "rating_pivot"):
            changes.replace(table_name, pivot_df, new_columns=True)
    return [report.table_name for report in changes.reports]


def read_on_standard_scale(warehouse: Warehouse, table_names: list[str]) -> DataFrame:
    """Read a stored pivot as one row per film.

    Each row has counts for the ten standard scores, a total for all other scores, and the number
    of score columns in the pivot.
    """
    pivot_dfs = [warehouse.read(name) for name in table_names]
    counts = union_all(*map(rating_plans.on_standard_scale, pivot_dfs))
    if len(pivot_dfs) > 1:
        counts = counts.groupBy("movie_id").agg(
            *(F.sum(c).alias(c) for c in counts.columns[1:])
        )
    n_score_columns = sum(len(df.columns) - 1 for df in pivot_dfs)
    return counts.withColumn("n_score_columns", lit(n_score_columns).cast("bigint"))
