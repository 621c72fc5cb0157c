"""Test models against held-out data and brute-force results, and sketches against exact values."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, when

from filmloom.functions.scores import SCORES
from filmloom.models import recommendations
from filmloom.models.evaluation import hold_out_last_ratings
from filmloom.models.genres import predict_genres
from filmloom.models.rating_shapes import cluster_films
from filmloom.models.revenue import estimate_revenue
from filmloom.models.source_matches import score_matches
from filmloom.models.synonym_keys import suggest_synonyms
from filmloom.models.tastes import TasteModel, predict_last_ratings
from filmloom.plans import sketches
from filmloom.plans.ratings import score_counts
from filmloom.plans.wiki import SYNONYMS
from filmloom.queries.film_data import FilmData
from filmloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_metadata_entry,
    make_wiki_record,
    metadata_rows,
    record_rows,
    rows_of,
    make_source_df,
    write_tables,
)


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return FilmData(spark, sample_dir)


@pytest.fixture(scope="module")
def films(data):
    return materialize(data.distinct_movies)


def test_rating_predictions_beat_mean_baseline_without_label_leakage(data):
    predictions_df, report_df = predict_last_ratings(data.ratings)
    metrics = report_df.first()
    assert metrics.n_held_out > 1_000 and metrics.rmse < 0.85 * metrics.baseline_rmse
    assert all(0.5 <= row.predicted_rating <= 5 for row in predictions_df.collect())

    overrides_df = predictions_df.select(
        "user_id", "movie_id", lit(0.5).alias("changed")
    )
    perturbed_df = data.ratings.join(
        overrides_df, ["user_id", "movie_id"], "left"
    ).withColumn(
        "rating", when(col("rating").isin(*SCORES), coalesce("changed", "rating"))
    )
    rerun_df = predict_last_ratings(perturbed_df).predictions
    assert_same_rows(rerun_df.drop("rating"), predictions_df.drop("rating"))


def test_recommend_returns_top_scoring_unrated_films(spark, as_if_huge):
    rng = random.Random(3)

    def make_factors(key):
        return (
            key,
            rng.randrange(1, 40),
            rng.gauss(0, 0.3),
            [rng.gauss(0, 0.5) for _ in range(4)],
        )

    users, items = [make_factors(n) for n in range(30)], [
        make_factors(2**40 + n) for n in range(60)
    ]
    items += [(-film, *rest) for film, *rest in items[:20]]
    ids = [film[0] for film in items]
    rated = {
        (u[0], film)
        for u in users
        for film in rng.sample(ids, rng.choice([0, 9, 78, 80]))
    }
    expected = []
    for user, _, user_bias, user_factors in users:
        scores = {
            film: 3
            + user_bias
            + item_bias
            + np.dot(user_factors, item_factors)
            + 1.5 * np.log(n)
            for film, n, item_bias, item_factors in items
            if (user, film) not in rated
        }
        top_films = sorted(scores, key=lambda film: (-scores[film], film))[:3]
        expected += [
            (user, rank, film, scores[film]) for rank, film in enumerate(top_films, 1)
        ]

    schema_suffix = "bigint, n_ratings bigint, bias double, taste array<double>"
    model = TasteModel(
        3.0,
        spark.createDataFrame(users, f"user_id {schema_suffix}"),
        spark.createDataFrame(items, f"movie_id {schema_suffix}"),
    )
    rated_df = spark.createDataFrame(list(rated), "user_id bigint, movie_id bigint")
    assert_same_rows(
        recommendations.recommend(model, model.users, rated_df, 3, 8), expected
    )


def test_reported_hit_rates_match_brute_force(data):
    recommended_df, report_df = recommendations.recommend_to_active_users(data.ratings)
    training, held_out = map(rows_of, hold_out_last_ratings(data.ratings))
    rated = {(user, film) for user, film, _ in training}
    recommended = set(rows_of(recommended_df.select("user_id", "movie_id")))
    assert len(recommended) == 10 * len(held_out) and not recommended & rated

    counts = Counter(film for _, film in rated)
    popular_films = sorted(counts, key=lambda film: (-counts[film], film))
    hits = [(user, film) in recommended for user, film, _ in held_out]
    baseline_hits = [
        film
        in [candidate for candidate in popular_films if (user, candidate) not in rated][
            :10
        ]
        for user, film, _ in held_out
    ]
    assert_same_rows(
        report_df, [(len(held_out), np.mean(hits), np.mean(baseline_hits))]
    )
    assert np.mean(hits) > 0.8 * np.mean(baseline_hits)


def with_test_films_changed(films_df, column, value_sql):
    return films_df.withColumn(
        column, expr(f"IF(kaggle_id % 5 = 0, {value_sql}, {column})")
    )


def test_revenue_estimates_beat_mean_baseline_without_label_leakage(films):
    predictions_df, report_df = estimate_revenue(films)
    metrics = report_df.first()
    assert metrics.n_test >= 50 and metrics.log_error < 0.7 * metrics.baseline_log_error
    assert all(0 < row.predicted_revenue < 1e12 for row in predictions_df.collect())
    rerun_df = estimate_revenue(
        with_test_films_changed(films, "revenue", "revenue * 9")
    ).predictions
    assert_same_rows(rerun_df.drop("revenue"), predictions_df.drop("revenue"))


def test_genre_predictions_beat_majority_baseline_without_label_leakage(films):
    predictions_df, report_df = predict_genres(films)
    metrics = report_df.first()
    assert metrics.n_test >= 50 and metrics.accuracy > metrics.baseline_accuracy + 0.3
    rerun = predict_genres(
        with_test_films_changed(films, "genres", "production_countries")
    )
    columns = ("kaggle_id", "predicted_genre")
    assert_same_rows(
        rerun.predictions.select(*columns), predictions_df.select(*columns)
    )


def test_genre_model_does_not_truncate_labels_or_vocabulary(spark):
    # Each genre's unique token is rarer than 70,000 others, which are each shared by three genres.
    filler_sql = (
        "array_join(transform(sequence(1, 700), n -> 'w' || n || 'x' || id % 100), ' ')"
    )
    synthetic_df = spark.range(600).selectExpr(
        "id * 5 + int(id < 300) AS kaggle_id",
        """concat("[{'id': 1, 'name': 'G", id % 300, "'}]") AS genres""",
        f"IF(id < 300, {filler_sql}, NULL) AS overview",
        "'own' || id % 300 AS tagline",
    )
    assert predict_genres(synthetic_df).report.first()[:2] == (300, 1.0)


@pytest.mark.parametrize("model", [estimate_revenue, predict_genres])
@pytest.mark.parametrize("n_train", [0, 1, 3])
def test_models_handle_empty_and_tiny_training_sets(films, model, n_train):
    train_df = films.filter(
        "kaggle_id % 5 != 0 AND revenue > 0 AND genres LIKE '%name%'"
    )
    df = (
        train_df.orderBy("kaggle_id")
        .limit(n_train)
        .union(films.filter("kaggle_id % 5 = 0"))
    )
    no_text_df = df.withColumns(
        dict.fromkeys(["overview", "tagline"], lit(None).cast("string"))
    )
    assert {row[-1] is None for row in model(no_text_df).predictions.collect()} == {
        n_train == 0
    }


def test_clusters_are_compact_and_converged(data):
    counts = {row[0]: row[1:] for row in rows_of(score_counts(data.ratings))}
    rows = sorted(rows_of(cluster_films(data.ratings)))
    assert [row[0] for row in rows] == sorted(
        film for film in counts if sum(counts[film]) >= 20
    )
    profiles = np.array([np.divide(counts[film], n) for film, n, _, _ in rows])
    labels = np.array([row[2] - 1 for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose(assigned_distances, [row[3] for row in rows])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("scores", [[1.0, 5.0, 1.0, 3.0], [1.0, 5.0, 1.0, 3.0] * 3])
def test_fewer_distinct_profiles_than_k_yields_one_cluster_per_profile(spark, scores):
    rows = [
        (user, film, score, 1)
        for film, score in enumerate(scores)
        for user in range(20)
    ]
    actual = cluster_films(make_source_df(spark, "ratings", rows))
    labels = {1.0: 1, 5.0: 2, 3.0: 3}
    assert_same_rows(
        actual, [(film, 20, labels[score], 0.0) for film, score in enumerate(scores)]
    )


def test_match_scores_flag_remakes_missed_by_date_rule(spark, tmp_path):
    original_years = {0: 1950, 1: 1955, 2: 1980, 3: 1985}
    records, entries = [], []
    for n in range(100):
        infobox = {
            "Release date": "2005",
            "Running time": "100 min",
            "Budget": "$9 million",
        }
        records.append(make_wiki_record(n, infobox))
        entry = {
            "release_date": "2005-06-01",
            "runtime": str(100 + n % 4),
            "budget": "9000000",
        }
        if n in original_years:
            entry = {
                "release_date": f"{original_years[n]}-06-01",
                "runtime": "70",
                "budget": "8000",
            }
        entries.append(
            make_metadata_entry(n, **entry) | ({"title": "Retitled"} if n > 94 else {})
        )
    data_dir = write_tables(
        tmp_path,
        wiki_records=record_rows(records),
        film_metadata=metadata_rows(entries, start=0),
    )
    flagged_df = score_matches(FilmData(spark, data_dir).joined).filter("is_suspect")
    date_rule_flags = dict(rows_of(flagged_df.select("row_no", "fails_date_rule")))
    assert date_rule_flags == {0: True, 1: True, 2: False, 3: False}


def test_suggest_synonyms_finds_known_synonyms_and_new_spellings(data):
    suggestions = suggest_synonyms(data.records.rows, SYNONYMS).collect()
    is_merged = {
        (row.key_name, row.other_key_name): row.already_merged for row in suggestions
    }
    assert is_merged["Length", "Running time"] and is_merged["Directed by", "Director"]
    assert is_merged["Box Office", "Box office"] is False
    unrelated_pairs = {
        ("Country", "Language"),
        ("Starring", "url"),
        ("Box office", "Budget"),
    }
    assert not unrelated_pairs & set(is_merged)
    recalled_keys = {
        key for pair, is_known in is_merged.items() if is_known for key in pair
    }
    known_keys = {key for keys in SYNONYMS.values() for key in keys}
    assert len(known_keys & recalled_keys) >= 0.8 * len(known_keys)


def test_approx_distinct_raters_are_within_tolerance(data):
    raters = defaultdict(list)
    for user, film in rows_of(data.ratings.select("user_id", "movie_id").dropna()):
        raters[film].append(user)
        raters[None].append(user)
    estimates = rows_of(sketches.distinct_raters(data.ratings))
    assert {film: n for film, n, _ in estimates} == {
        film: len(ids) for film, ids in raters.items()
    }
    for film, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(raters[film])), rel=0.03, abs=2)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_sql = "IF(id % 3 = 0, -1, IF(id % 300 = 1, -2, IF(id % 1500 = 2, -3, id)))"
    actual = sketches.most_rated_films(
        spark.range(300_000).selectExpr(f"{id_sql} AS movie_id")
    )
    counts = dict(rows_of(actual.drop("n_total")))
    assert counts == pytest.approx({-1: 100_000, -2: 1_000}, abs=100)


def test_approx_quantiles_are_within_rank_tolerance(data):
    source_dfs = {
        name: data.metadata.filter(f"{name} > 0") for name in sketches.FILM_MEASURES
    }
    source_dfs["epoch_seconds"] = data.ratings
    arrays = {
        name: np.ravel(rows_of(df.select(name).dropna()))
        for name, df in source_dfs.items()
    }
    estimates = rows_of(sketches.column_quantiles(data.metadata, data.ratings))
    assert len(estimates) == 25
    for name, percent, n_values, estimate in estimates:
        values = arrays[name]
        rank = percent / 100 * n_values
        tol = n_values / 1_000 + 1
        assert n_values == len(values) and estimate in values
        assert (
            np.sum(values < estimate) <= rank + tol
            and np.sum(values <= estimate) >= rank - tol
        )
