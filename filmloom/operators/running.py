"""Running totals and exact quantiles for groups of any size.

A window function processes an entire group in one task. These operators range-partition the rows
evenly instead, apply the window within each partition and merge in the carryover from earlier ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from filmloom.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. The ordering must have no ties.

    Each column ``c`` in ``sums`` adds ``c_before`` and the group's ``c_total``, treating nulls
    as 0. Each column in ``maxima`` adds ``c_before``, which is null if there is no preceding value.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )
    local_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    with_local_aggs = partitioned.withColumns(
        _window_aggregates(local_window, sums, maxima)
    )

    def add_carryover(name: str) -> Column:
        return coalesce(name, lit(0)) + coalesce(f"_carried.{name}", lit(0))

    final_aggs = {f"{c}_before": add_carryover(f"{c}_before") for c in sums}
    final_aggs |= {
        f"{c}_total": coalesce(f"_carried.{c}_total", f"{c}_total", lit(0))
        for c in sums
    }
    final_aggs |= {
        f"{c}_before": greatest(f"{c}_before", f"_carried.{c}_before") for c in maxima
    }
    return (
        with_local_aggs.join(
            broadcast(_partition_carryover(partitioned, sums, maxima)),
            ["_group", "_range"],
            "left",
        )
        .withColumns(final_aggs)
        .drop("_group", "_range", "_carried")
    )


def _window_aggregates(
    window, sums: Sequence[str], maxima: Sequence[str]
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {f"{c}_before": F.sum(c).over(preceding_frame) for c in sums}
        | {f"{c}_total": F.sum(c).over(full_frame) for c in sums}
        | {f"{c}_before": F.max(c).over(preceding_frame) for c in maxima}
    )


def _partition_carryover(
    partitioned: DataFrame, sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Compute the per-partition carryover for groups that span multiple range partitions.

    Only a partition's first and last groups can cross a boundary, so each yields at most two rows.
    """
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in maxima)
    )
    group_window = Window.partitionBy("_group")
    carryover_aggs = _window_aggregates(group_window.orderBy("_range"), sums, maxima)
    return (
        subtotals.withColumns(
            carryover_aggs | {"_ranges": count("*").over(group_window)}
        )
        .filter("_ranges > 1")
        .select("_group", "_range", struct(*carryover_aggs).alias("_carried"))
    )


def with_value_positions(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's position in its group's sort order, for use with exact_quantile.

    ``value_counts`` has one row per group and distinct ``value``, with its frequency in
    ``weight``. Rows with weight 0 do not occupy a position.
    """
    return with_running_aggregates(value_counts, keys, ["value"], sums=["weight"])


def exact_quantile(quantile: float) -> Column:
    """Aggregate a with_value_positions group to the value interpolated at quantile * (n - 1)."""
    start = col("weight_before")
    position = (col("weight_total") - 1) * quantile
    low, high = (
        F.max(when((start <= index) & (index < start + col("weight")), col("value")))
        for index in (floor(position), ceil(position))
    )
    fraction = F.max(position - floor(position))
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)
