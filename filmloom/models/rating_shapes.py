"""Cluster films by their rating distribution using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    get,
    lit,
    nullif,
    sqrt,
    when,
    zip_with,
)

from filmloom.functions import scores
from filmloom.functions.scores import SCORE_COLUMNS
from filmloom.plans.ratings import score_counts
from filmloom.workspace import materialize

MAX_ITERATIONS = 50
CENTRE_TOLERANCE = 1e-3


def _distance_to(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _collect_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one row per cluster with its centroid, sorted by the cluster's lowest movie_id."""
    centroid = array(*(avg(col("profile")[i]) for i in range(len(SCORE_COLUMNS))))
    summary = assignments.groupBy("cluster").agg(
        F.min("movie_id").alias("first_film"),
        centroid.alias("centre"),
        nullif(F.max("profile"), F.min("profile")).alias("spare_profile"),
    )
    return sorted(summary.collect(), key=lambda cluster: cluster.first_film)


def cluster_films(ratings: DataFrame, k: int = 5, min_ratings: int = 20) -> DataFrame:
    """Group films with at least ``min_ratings`` ratings into ``k`` clusters by score distribution."""
    proportions = array(*(col(name) / col("n_ratings") for name in SCORE_COLUMNS))
    film_profiles = materialize(
        score_counts(ratings)
        .withColumn("n_ratings", scores.number_of_scores())
        .filter(col("n_ratings") >= min_ratings)
        .select("movie_id", "n_ratings", proportions.alias("profile"))
    )
    assignments = film_profiles.withColumn("cluster", lit(0))
    if film_profiles.count() > k:
        features = film_profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=k, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE, seed=1)
        assignments = (
            kmeans.setPredictionCol("cluster").fit(features).transform(features)
        )

    # K-means may leave clusters empty. Fill each with a profile from a cluster that has several.
    clusters = _collect_clusters(assignments)
    while len(clusters) < k and (
        spare_profiles := [c.spare_profile for c in clusters if c.spare_profile]
    ):
        new_label = when(col("profile") == lit(spare_profiles[0]), -len(clusters))
        assignments = assignments.withColumn(
            "cluster", new_label.otherwise(col("cluster"))
        )
        clusters = _collect_clusters(assignments)

    labels = lit([cluster.cluster for cluster in clusters]).cast("array<int>")
    centroids = lit([cluster.centre for cluster in clusters]).cast(
        "array<array<double>>"
    )
    cluster_no = array_position(labels, col("cluster")).cast("int")
    distance = _distance_to(get(centroids, cluster_no - 1)).alias("centre_distance")
    return assignments.select(
        "movie_id", "n_ratings", cluster_no.alias("cluster_no"), distance
    )
