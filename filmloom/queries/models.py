"""Queries that train and apply machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from filmloom.models.biases import adjust_for_user_bias
from filmloom.models.evaluation import EvaluationResult
from filmloom.models.genres import predict_genres
from filmloom.models.rating_shapes import cluster_films
from filmloom.models.recommendations import recommend_to_active_users
from filmloom.models.revenue import estimate_revenue
from filmloom.models.source_matches import score_matches
from filmloom.models.synonym_keys import suggest_synonyms
from filmloom.models.tastes import predict_last_ratings
from filmloom.plans.wiki import SYNONYMS
from filmloom.queries.film_data import FilmData, create_warehouse

log = logging.getLogger(__name__)


def _report_evaluation(model_name: str, evaluation: EvaluationResult) -> DataFrame:
    """Store and log the model and baseline metrics, then return the model's predictions."""
    warehouse = create_warehouse(
        evaluation.report.sparkSession, model_report=evaluation.report
    )
    log.info(
        "%s model: %s", model_name, warehouse.read("model_report").first().asDict()
    )
    return evaluation.predictions


def rating_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's mean rating, adjusted for user bias."""
    return adjust_for_user_bias(FilmData(spark, data_dir).ratings)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's most recent rating, which is held out from training."""
    return _report_evaluation(
        "rating", predict_last_ratings(FilmData(spark, data_dir).ratings)
    )


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten films to each active user, excluding films they have already rated."""
    return _report_evaluation(
        "recommendation", recommend_to_active_users(FilmData(spark, data_dir).ratings)
    )


def cluster_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign films to five clusters by rating distribution, such as mostly high or mostly low."""
    return cluster_films(FilmData(spark, data_dir).ratings)


def estimate_unknown_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's revenue from its other numeric features."""
    return _report_evaluation(
        "revenue", estimate_revenue(FilmData(spark, data_dir).distinct_movies)
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's primary genre from its overview and tagline."""
    return _report_evaluation(
        "genre", predict_genres(FilmData(spark, data_dir).distinct_movies)
    )


def score_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each joined pair's match likelihood to detect false matches the date rule misses."""
    return score_matches(FilmData(spark, data_dir).joined)


def suggest_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pairs of film record keys that are likely synonyms."""
    return suggest_synonyms(FilmData(spark, data_dir).film_records, SYNONYMS)
