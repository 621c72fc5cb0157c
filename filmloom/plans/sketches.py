"""Single-pass approximate aggregations for very large inputs, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from filmloom.functions.scores import has_both_ids
from filmloom.operators.reshape import aggregate_rows

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
FILM_MEASURES = ("budget", "revenue", "runtime", "popularity")
HEAVY_HITTER_SHARE = 0.0015

_RANK_ACCURACY = 2_000
_HLL_LOG_REGISTERS = 14
_MAX_TRACKED_FILMS = 10_000


def column_quantiles(metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate quantiles of rating times and positive film measures, within 0.05% rank error."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]

    def compute_quantiles(df: DataFrame, columns: dict) -> DataFrame:
        aggregates = {
            name: {
                "n_values": count(column),
                "values": percentile_approx(
                    column.cast("double"), probabilities, _RANK_ACCURACY
                ),
            }
            for name, column in columns.items()
        }
        return aggregate_rows(df, "column_name", aggregates)

    positive_measures = {name: when(col(name) > 0, col(name)) for name in FILM_MEASURES}
    time_quantiles = compute_quantiles(ratings, {"epoch_seconds": col("epoch_seconds")})
    values_by_percent = map_from_arrays(lit(list(QUANTILE_PERCENTS)), "values")
    return (
        time_quantiles.unionByName(compute_quantiles(metadata, positive_measures))
        .select("*", explode(values_by_percent).alias("quantile_pct", "approx_value"))
        .select("column_name", "quantile_pct", "n_values", "approx_value")
    )


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per film, with a grand total under a null movie_id."""
    user_sketch = hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("raters")
    per_film = (
        ratings.filter(has_both_ids())
        .groupBy("movie_id")
        .agg(count("*").alias("n"), user_sketch)
    )
    overall = per_film.agg(
        F.sum("n").alias("n"), hll_union_agg("raters").alias("raters")
    )
    return per_film.unionByName(overall, allowMissingColumns=True).selectExpr(
        "movie_id",
        "coalesce(n, 0) AS n_rows",
        "hll_sketch_estimate(raters) AS approx_users",
    )


def most_rated_films(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Estimate which films have at least ``min_share`` of ratings, within 0.03% of the total."""
    candidates = expr(
        f"approx_top_k(movie_id, {_MAX_TRACKED_FILMS}, {_MAX_TRACKED_FILMS})"
    )
    sketch = ratings.filter("movie_id IS NOT NULL").agg(
        candidates.alias("candidates"), count("*").alias("n_total")
    )
    return sketch.select(
        inline("candidates").alias("movie_id", "approx_rows"), "n_total"
    ).filter(col("approx_rows") >= col("n_total") * min_share)
