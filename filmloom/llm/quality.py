"""Score document quality from text features and site-level priors.

A logistic regression model scores each text on character classes, word lengths and repetition.
Its log-odds, minus those of the labels' base rate, give the document's log-likelihood ratio. This
updates a site prior estimated by hierarchical empirical Bayes: a path's rate of good documents is
shrunk toward the host rate, and the host rate toward the corpus rate. The shrinkage strength at
each level is estimated from all documents by analysis of variance, so sites that are sparse, or
that do not differ, fall back to the parent level.
"""

import math
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    tanh,
    to_json,
)

from filmloom.llm import ragged
from filmloom.llm.corpus import (
    bounded_sample,
    content_hash,
    long_id,
    split_documents,
    sanitized_text,
)
from filmloom.llm.words import (
    hash_ngrams,
    hash_words,
    to_space_delimited_bytes,
    slice_text_batches,
)
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(mark for mark in punctuation if mark not in _PROSE_MARKS)
_CHARACTER_KINDS = [
    bytes(chr(byte) in char_class for byte in range(256))
    for char_class in (ascii_uppercase, digits, _PROSE_MARKS, _SYMBOLS, "\n")
]
# Each feature is modelled as a piecewise linear function with knots at these quantiles.
_HINGE_KNOTS = (0.0, 0.25, 0.75)
_RIDGE_PENALTY = 1.0
# Minimum and maximum strength of a site's prior, as document pseudo-counts.
_PRIOR_STRENGTHS = (2.0, 1e12)


class TextModel(NamedTuple):
    """Logistic model with log-odds ``intercept + sum(weights * max(features - bends, 0))``.

    ``bends`` holds the hinge knots, and ``base_log_odds`` is the log-odds of the labels' base rate.
    """

    bends: np.ndarray
    weights: np.ndarray
    intercept: float
    base_log_odds: float

    def log_odds(self, features_col: str) -> Column:
        terms = [
            f"{weight:.17e} * greatest({features_col}[{idx[1]}] - {self.bends[idx]:.17e}, 0)"
            for idx, weight in np.ndenumerate(self.weights)
        ]
        return expr(" + ".join([f"{self.intercept:.17e}", *terms]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Compute ``quality``, the probability that a document is good, and a ``keep`` flag per row.

    ``host`` and ``path`` name the columns identifying a document's site and site section.
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The text model is fitted on a sample of at
    most ``max_training_rows`` labelled documents; site rates use all documents. The result also
    includes ``text_probability`` and the leave-one-out ``host_rate`` and ``path_rate``.

    Null text is treated as empty, texts are not truncated, and a null host or path forms its own
    group. Every row is scored, including duplicates. Null labels are ignored and conflicting ones
    averaged. Unless both classes are labelled, every row scores 0.5. The threshold is inclusive,
    and empty input returns no rows.
    """

    def featurize(batches):
        for rows in slice_text_batches(batches):
            features = extract_text_features(rows["text"])
            lists = ragged.as_lists(
                features.ravel(), np.full(len(rows), features.shape[1])
            )
            yield rows.drop_columns("text").append_column("features", lists)

    site = _key(host, path)
    texts = docs.select(
        long_id(),
        content_hash(site),
        _key(host).alias("host"),
        site.alias("site"),
        sanitized_text(),
    )
    schema = "doc_id bigint, content_hash bigint, host string, site string, features array<float>"
    features_df = stage(texts.mapInArrow(featurize, schema))
    model = _fit_text_model(features_df, labels, max_training_rows)

    scored = features_df.withColumn("log_odds", model.log_odds("features")).drop(
        "features"
    )
    scored = _with_site_rates(scored.withColumn("p", _logistic(col("log_odds"))))
    prior = least(greatest("path_rate", lit(1e-9)), lit(1 - 1e-9))
    quality = _logistic(
        col("log_odds") - model.base_log_odds + log(prior / (1 - prior))
    )
    return scored.withColumn("quality", F.round(quality, 9)).select(
        "doc_id",
        (col("quality") >= threshold).alias("keep"),
        "quality",
        col("p").alias("text_probability"),
        "host_rate",
        "path_rate",
        "content_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that score_quality keeps, preserving all columns."""
    rejected = score_quality(docs, labels, host, path, threshold).filter(~col("keep"))
    accepted, _ = split_documents(docs, rejected, content_hash(_key(host, path)))
    return accepted


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, smoothing ratios to avoid extreme values for short texts."""
    data, offsets = to_space_delimited_bytes(texts)
    n_bytes = np.diff(offsets)
    words = hash_words(texts)
    char_masks = [
        np.frombuffer(data.translate(table), np.uint8) for table in _CHARACTER_KINDS
    ]
    char_counts = [ragged.segment_sums(mask, n_bytes, np.int32) for mask in char_masks]

    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[ragged.start_offsets(words.lengths)[words.lengths > 0]] = False
    word_masks = words.sizes <= 3, words.sizes > 12, repeats_previous
    word_counts = [ragged.segment_sums(mask, words.lengths) for mask in word_masks]
    word_counts += [
        _count_repeated_hashes(words.hashes, words.lengths),
        _count_repeated_hashes(*hash_ngrams(words, 3)),
    ]

    ratios = [n / (n_bytes + 50) for n in char_counts] + [
        n / (words.lengths + 8) for n in word_counts
    ]
    return np.column_stack([np.log(n_bytes), *np.sqrt(ratios)]).astype(np.float32)


def _count_repeated_hashes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(
        ragged.sequence_indices(lengths) << 40 | (hashes >> 24).view(np.int64)
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(lengths))


def _key(*columns: str) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))


def _logistic(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _fit_text_model(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextModel:
    """Fit a ridge logistic regression using Newton's method."""
    valid_labels = labels.select(long_id(), col("quality").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("good"))
    features = features_df.select("doc_id", "features")
    examples = lookup_join(features, mean_labels, "doc_id", spread_by=["features"])
    sample = bounded_sample(examples, max_rows).toArrow()
    y = sample["good"].to_numpy()
    if not 0 < y.sum() < len(y):
        return TextModel(np.zeros((0, 0)), np.zeros((0, 0)), 0.0, 0.0)

    values = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    values = values.reshape(len(y), 1, -1)
    knots = np.quantile(values[:, 0], _HINGE_KNOTS, axis=0)
    basis = np.maximum(values - knots, 0).reshape(len(y), -1)
    mean = basis.mean(axis=0)
    scale = basis.std(axis=0) + 0.02
    design = np.column_stack([(basis - mean) / scale, np.ones(len(y))])
    penalty = np.append(np.full(len(mean), _RIDGE_PENALTY), 1e-3)
    beta = np.zeros(len(mean) + 1)
    for _ in range(100):
        p = (1 + np.tanh(design @ beta / 2)) / 2
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty * beta)
        beta += step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            break
    weights = beta[:-1] / scale
    base_log_odds = math.log(y.mean() / (1 - y.mean()))
    return TextModel(
        knots, weights.reshape(knots.shape), beta[-1] - weights @ mean, base_log_odds
    )


def _with_site_rates(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means of ``p`` for each row's host and path."""
    path_stats = stage(
        scored.groupBy("host", "site").agg(
            expr("double(count(*)) AS n"),
            expr("sum(p) AS good"),
            expr("sum(p * p) AS raw"),
        )
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(
            expr("sum(n) AS host_n"),
            expr("sum(good) AS host_good"),
            expr("sum(raw) AS raw"),
            expr("count(*) AS paths"),
            expr("sum(good * good / n) AS by_path"),
            expr("sum(n * n) / sum(n) AS path_size"),
        )
    )
    total = host_stats.selectExpr(
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "count(*) AS hosts",
        "sum(host_good * host_good / host_n) AS by_host",
        "sum(host_n * host_n) / sum(host_n) AS host_size",
    ).first()

    def estimate_strength(
        n_groups: int, n_parents: int, group_ss: float, parent_ss: float, size: float
    ) -> float:
        """Estimate prior strength as the within/between variance ratio, from sums of squares."""
        if not n_parents < n_groups < total.host_n:
            return _PRIOR_STRENGTHS[1]
        within = max(total.raw - group_ss, 0) / (total.host_n - n_groups)
        between = (group_ss - parent_ss - (n_groups - n_parents) * within) / (
            total.host_n - size
        )
        return (
            float(np.clip(within / between, *_PRIOR_STRENGTHS))
            if between > 1e-12
            else _PRIOR_STRENGTHS[1]
        )

    corpus_rate, host_strength, path_strength = 0.5, *_PRIOR_STRENGTHS
    if total.hosts:
        corpus_rate = total.host_good / total.host_n
        corpus_ss = corpus_rate * total.host_good
        host_strength = estimate_strength(
            total.hosts, 1, total.by_host, corpus_ss, total.host_size
        )
        path_strength = estimate_strength(
            total.paths, total.hosts, total.by_path, total.by_host, total.path_size
        )

    def shrink_rate(
        sum_col: str, count_col: str, prior: Column, strength: float
    ) -> Column:
        return (col(sum_col) - col("p") + prior * strength) / (
            col(count_col) - 1 + strength
        )

    host_totals = host_stats.select("host", "host_n", "host_good")
    site_stats = stage(
        lookup_join(path_stats, host_totals, "host", spread_by=["site"]).drop(
            "host", "raw"
        )
    )
    return (
        lookup_join(
            scored.drop("host"),
            site_stats,
            "site",
            spread_by=["doc_id", "content_hash"],
        )
        .withColumn(
            "host_rate",
            shrink_rate("host_good", "host_n", lit(corpus_rate), host_strength),
        )
        .withColumn(
            "path_rate", shrink_rate("good", "n", col("host_rate"), path_strength)
        )
    )
