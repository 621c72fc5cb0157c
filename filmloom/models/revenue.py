"""Estimate revenues missing from both sources with a linear regression on log revenue."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    year,
)

from filmloom.functions.casts import is_finite
from filmloom.functions.names import extract_distinct_names
from filmloom.models.evaluation import EvaluationResult, assign_film_split
from filmloom.workspace import materialize

GENRE_FEATURES = 64
RIDGE_PENALTY = 0.001

# Log amounts are clamped to this magnitude so that exp() stays finite and positive.
_LOG_LIMIT = 700.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def _feature_columns() -> dict[str, Column]:
    """Build zero-imputed features, with indicators that let the model learn its own fill values."""
    raw_features = {
        "log_budget": log("budget"),
        "log_runtime": log("runtime"),
        "log_popularity": log1p("popularity"),
        "log_votes": log1p("vote_count"),
        "mean_vote": when(col("vote_average").between(0, 10), col("vote_average")),
        "decades": _clamp((year("release_date") - 2000) / 10, -12, 12),
    }
    features = {}
    for name, value in raw_features.items():
        features[name] = when(is_finite(value), value).otherwise(0.0)
        features[f"{name}_known"] = when(is_finite(value), 1.0).otherwise(0.0)
    # Interaction terms let popularity and votes carry more weight when the budget is missing.
    for name in ("log_popularity", "log_votes"):
        features[f"{name}_alone"] = features[name] * (1 - features["log_budget_known"])
    return features


def estimate_revenue(films: DataFrame) -> EvaluationResult:
    """Fit on the 'train' split, predict every film's revenue and evaluate on the 'test' split."""
    feature_cols = _feature_columns()
    examples = materialize(
        films.select(
            "kaggle_id",
            assign_film_split(col("revenue") > 0).alias("data_split"),
            "revenue",
            _clamp(log("revenue"), -_LOG_LIMIT, _LOG_LIMIT).alias("label"),
            coalesce(extract_distinct_names(col("genres")), array()).alias("genres"),
            *(value.alias(name) for name, value in feature_cols.items()),
        )
    )
    genre_hasher = HashingTF(
        inputCol="genres", outputCol="genre_flags", numFeatures=GENRE_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*feature_cols, "genre_flags"], outputCol="features"
    )
    features = assembler.transform(genre_hasher.transform(examples))
    training = features.filter("data_split = 'train'")

    mean_label, min_label, max_label = training.agg(
        avg("label"), F.min("label"), F.max("label")
    ).first()
    baseline = lit(mean_label).cast("double")
    if min_label == max_label:
        scored = examples.withColumn("prediction", baseline)
    else:
        model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(training)
        clamped_prediction = _clamp(col("prediction"), min_label, max_label)
        scored = model.transform(features).withColumn("prediction", clamped_prediction)

    report = scored.filter("data_split = 'test'").agg(
        count("*").alias("n_test"),
        avg(F.abs(col("prediction") - col("label"))).alias("log_error"),
        avg(F.abs(baseline - col("label"))).alias("baseline_log_error"),
    )
    predicted = exp("prediction").alias("predicted_revenue")
    return EvaluationResult(
        scored.select("kaggle_id", "data_split", "revenue", predicted), report
    )
