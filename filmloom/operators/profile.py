"""Data profiling summaries for exploring a table before writing rules for it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    isnull,
    length,
    lit,
    nanvl,
    percentile,
    sqrt,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from filmloom.functions.casts import DECIMAL, ISO_DATE, INTEGER, is_finite
from filmloom.operators.reshape import constant_rows, labelled_rows, unpivot_as_text
from filmloom.operators.running import (
    exact_quantile,
    with_running_aggregates,
    with_value_positions,
)
from filmloom.schemas import quoted
from filmloom.workspace import materialize

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and its total, missing (null or NaN) and non-missing counts."""
    summaries = []
    for name, data_type in df.dtypes:
        value = nanvl(name, lit(None)) if data_type in ("float", "double") else name
        summaries += [lit(name), lit(data_type), count(value)]
    stacked = stack(lit(len(df.columns)), *summaries).alias(
        "column_name", "data_type", "n_filled"
    )
    return df.select(count("*").alias("n_rows"), stacked).selectExpr(
        "column_name", "data_type", "n_rows", "n_rows - n_filled AS n_null", "n_filled"
    )


def column_extremes(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, and numeric minimum and maximum.

    Booleans are converted to 0 or 1, dates to days since 1970-01-01, and strings to their lengths.
    """
    summaries = []
    for name, data_type in df.dtypes:
        to_numeric = {"date": unix_date, "string": length}.get(
            data_type, lambda value: value
        )
        numeric_value = to_numeric(col(quoted(name))).cast("double")
        n_null = count_if(isnull(quoted(name)))
        summaries += [lit(name), lit(data_type), count("*"), n_null]
        summaries += [F.min(numeric_value), F.max(numeric_value)]
    output_columns = (
        "column_name",
        "data_type",
        "n_rows",
        "n_null",
        "least_value",
        "greatest_value",
    )
    return df.select(stack(lit(len(df.columns)), *summaries).alias(*output_columns))


def distinct_counts_per_column(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, including null, and whether it is constant."""
    column_names_df = constant_rows(
        df.sparkSession, "column_name", df.columns
    ).withColumn("n", lit(0))
    distinct_df = (
        unpivot_as_text(df, df.columns)
        .distinct()
        .select("column_name", lit(1).alias("n"))
    )
    return (
        distinct_df.unionByName(column_names_df)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_distinct"))
        .withColumn("is_constant", col("n_distinct") == 1)
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values that parse as each type and infer each string column's narrowest type."""
    value = col("value")
    column_names_df = constant_rows(df.sparkSession, "column_name", columns)
    counts_df = (
        unpivot_as_text(df, columns)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(value != "").alias("n_values"),
            count_if(INTEGER.fits("value")).alias("n_whole"),
            count_if(DECIMAL.fits("value")).alias("n_decimal"),
            count_if(ISO_DATE.fits("value")).alias("n_date"),
            count_if(value.isin("True", "False")).alias("n_boolean"),
        )
    )
    inferred_type_sql = """
        CASE n_values
            WHEN 0 THEN 'string'
            WHEN n_boolean THEN 'boolean'
            WHEN n_whole THEN 'bigint'
            WHEN n_decimal THEN 'double'
            WHEN n_date THEN 'date'
            ELSE 'string'
        END
    """
    return counts_df.withColumn("inferred_type", expr(inferred_type_sql))


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each value's ``n_rows`` and its ``rank_no`` by descending frequency, per group."""
    counts_df = df.groupBy(*keys, column).agg(
        count("*").alias("n_rows"), lit(1).alias("values")
    )
    ranked_df = with_running_aggregates(
        counts_df, keys, [desc("n_rows"), column], sums=["values"]
    )
    return ranked_df.select(
        *keys, column, "n_rows", (col("values_before") + 1).alias("rank_no")
    )


def describe(df: DataFrame, column: str, values_per_task: int = 100_000) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of a column's finite values.

    Spark's built-in percentile collects all distinct values in one task, so it is only used when
    there are at most ``values_per_task`` of them.
    """
    value, weight = col("value"), col("weight")
    finite_df = df.select(col(column).alias("value")).filter(is_finite(value))
    counts_df = materialize(finite_df.groupBy("value").agg(count("*").alias("weight")))
    n_distinct, mean = counts_df.agg(
        count("*"), F.sum(value * weight) / F.sum(weight)
    ).first()
    if n_distinct <= values_per_task:
        quartiles = [
            percentile(value, probability, weight)
            for probability in _QUARTILES.values()
        ]
    else:
        counts_df = with_value_positions(counts_df, keys=[])
        quartiles = [exact_quantile(probability) for probability in _QUARTILES.values()]
    mean = lit(mean).cast("double")
    variance = try_divide(F.sum(weight * F.pow(value - mean, 2)), F.sum(weight) - 1)
    return counts_df.agg(
        coalesce(F.sum(weight), lit(0)).alias("n_values"),
        mean.alias("mean"),
        sqrt(variance).alias("std"),
        F.min(value).alias("min"),
        *(quartile.alias(name) for name, quartile in zip(_QUARTILES, quartiles)),
        F.max(value).alias("max"),
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count the finite values in equal-width bins; only the last bin includes its upper edge.

    If all values are equal, the bins span a range of width 1 centered on that value.
    """
    value = col(column)
    finite_df = df.filter(is_finite(value))
    min_value, max_value = finite_df.agg(F.min(value), F.max(value)).first()
    # Use exact fractions to avoid rounding errors in the bin edges and overflow in the range.
    low, high = Fraction(min_value or 0), Fraction(max_value or 0)
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    edges = [float(low + (high - low) * i / bins) for i in range(bins + 1)]
    counts_at_or_above = [count_if(value >= edge) for edge in edges[:-1]] + [lit(0)]
    bin_structs = [
        struct(
            lit(i + 1).alias("bin_no"),
            lit(edges[i]).alias("lower_edge"),
            lit(edges[i + 1]).alias("upper_edge"),
            (counts_at_or_above[i] - counts_at_or_above[i + 1]).alias("n_values"),
        )
        for i in range(bins)
    ]
    bins_df = finite_df.agg(when(count("*") > 0, array(*bin_structs)).alias("bins"))
    return bins_df.select(inline("bins"))


@dataclass(frozen=True)
class Grid:
    """A 2D grid of square bins of a given width. Rows with a null ``x`` or ``y`` are excluded."""

    x: Column
    y: Column
    width: float


def grid_counts(
    df: DataFrame, label_column: str, grids: Mapping[str, Grid]
) -> DataFrame:
    """Count the rows in each non-empty bin of each grid, for scatter plots of data of any size."""

    def get_bin_index(value: Column, width: float) -> Column:
        scaled = value / float(width)
        return when((scaled >= -(2.0**63)) & (scaled < 2.0**63), floor(scaled))

    bins_by_grid = {
        name: {
            "x_cell": get_bin_index(grid.x, grid.width),
            "y_cell": get_bin_index(grid.y, grid.width),
        }
        for name, grid in grids.items()
    }
    binned_df = df.select(inline(labelled_rows(label_column, bins_by_grid))).dropna()
    return binned_df.groupBy(label_column, "x_cell", "y_cell").agg(
        count("*").alias("n_rows")
    )
