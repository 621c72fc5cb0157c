"""Predict a film's main genre from its overview and tagline using naive Bayes.

The model is a sparse table of observed (word, genre) pairs, so neither the vocabulary size nor the
number of genres is capped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    log1p,
    lower,
    size,
    split,
    struct,
)

from filmloom.functions.names import extract_distinct_names
from filmloom.models.evaluation import EvaluationResult, assign_film_split
from filmloom.operators.dedup import keep_first
from filmloom.operators.skew import lookup_join
from filmloom.workspace import materialize, stage

SMOOTHING = 0.5


def predict_genres(films: DataFrame) -> EvaluationResult:
    """Fit on the 'train' split, predict every film's genre and evaluate on the 'test' split."""
    text = lower(concat_ws(" ", "overview", "tagline"))
    # Add an empty-string token so that every film joins to every genre, even if it has no text.
    words = array_union(split(text, r"[^\p{L}\p{M}\p{N}]+"), array(lit("")))
    main_genre = get(extract_distinct_names(col("genres")), 0)
    examples = materialize(
        films.select("kaggle_id", main_genre.alias("genre"), words.alias("words"))
    ).withColumn("data_split", assign_film_split(col("genre").isNotNull()))
    training = examples.filter("data_split = 'train'")

    majority_class = (
        training.groupBy("genre").count().orderBy(desc("count"), "genre").first()
    )
    baseline = lit(majority_class.genre if majority_class else None).cast("string")
    predictions = examples.join(
        stage(_predict_top_genre(training, examples)), "kaggle_id", "left"
    )

    report = predictions.filter("data_split = 'test'").agg(
        count("*").alias("n_test"),
        avg((col("genre") == col("predicted_genre")).cast("int")).alias("accuracy"),
        avg((col("genre") == baseline).cast("int")).alias("baseline_accuracy"),
    )
    return EvaluationResult(
        predictions.select("kaggle_id", "data_split", "genre", "predicted_genre"),
        report,
    )


def _predict_top_genre(training: DataFrame, films: DataFrame) -> DataFrame:
    """Return each film's highest-scoring genre as ``predicted_genre``.

    Each in-vocabulary word starts with the genre's log-likelihood for an unseen word. Only observed
    (word, genre) pairs are then joined, each adding its gain over that default.
    """
    grouped_pairs = training.select("genre", explode("words").alias("word")).groupBy(
        "word", "genre"
    )
    gain = struct("genre", log1p(col("count") / SMOOTHING).alias("gain"))
    vocabulary = stage(
        grouped_pairs.count().groupBy("word").agg(collect_list(gain).alias("gains"))
    )
    smoothed_word_count = F.sum(size("words")) + SMOOTHING * vocabulary.count()
    genre_stats = training.groupBy("genre").agg(
        log(count("*")).alias("prior"),
        log(SMOOTHING / smoothed_word_count).alias("if_unseen"),
    )

    film_words = films.select("kaggle_id", explode("words").alias("word"))
    known_words = lookup_join(film_words, vocabulary, "word", spread_by=["kaggle_id"])
    known_word_counts = known_words.groupBy("kaggle_id").agg(
        count("*").alias("n_known")
    )
    gains = known_words.select("kaggle_id", inline("gains")).groupBy(
        "kaggle_id", "genre"
    )
    gains = stage(
        gains.agg(F.sum("gain").alias("gain")).join(known_word_counts, "kaggle_id")
    )
    candidates = lookup_join(gains, genre_stats, "genre", spread_by=["kaggle_id"])
    # Round so that floating-point summation order does not affect tie-breaking.
    score = expr("round(prior + n_known * if_unseen + gain, 8)")
    top_genres = keep_first(candidates, ["kaggle_id"], [score.desc(), "genre"])
    return top_genres.selectExpr("kaggle_id", "genre AS predicted_genre")
