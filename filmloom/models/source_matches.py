"""Estimate each joined pair's match probability with the Fellegi-Sunter record linkage model.

Each pair is reduced to an agreement pattern over five fields. Spark counts the patterns, and
expectation-maximisation uses the counts to estimate the distribution of agreement levels among
matches and non-matches. The only labels are the pairs that the date rule rejects as non-matches.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    map_from_arrays,
    nullif,
    try_element_at,
    when,
)

from filmloom.functions.names import normalize_title
from filmloom.plans.comparison import COMPARED_COLUMNS
from filmloom.plans.movies import is_wrong_match
from filmloom.workspace import materialize

AGREEMENT_LEVELS = ("same", "close", "different")
FIELDS = ("title", "release_date", "runtime", "budget", "revenue")
ITERATIONS = 200

# Priors, as pseudo-counts. They also break the symmetry between the two classes.
_MATCH_PRIOR = np.array([8.0, 1.5, 0.5])
_NON_MATCH_PRIOR = np.array([0.5, 0.5, 2.0])
_CLASS_PRIOR = np.array([19.0, 1.0])


def _agreement_level(distance: Column, max_same: float, max_close: float) -> Column:
    """Map a distance to an agreement level. A null distance stays null and adds no evidence."""
    return (
        when(distance <= max_same, AGREEMENT_LEVELS[0])
        .when(distance <= max_close, AGREEMENT_LEVELS[1])
        .when(distance > max_close, AGREEMENT_LEVELS[2])
    )


def _field_agreement_levels() -> dict[str, Column]:
    def abs_log_ratio(field: str) -> Column:
        left_col, right_col = COMPARED_COLUMNS[field]
        return F.abs(log(left_col) - log(right_col))

    titles = [
        nullif(normalize_title(col(c)), lit("")) for c in COMPARED_COLUMNS["title"]
    ]
    title_distance = levenshtein(*titles) / greatest(*map(length, titles))
    days_apart = F.abs(datediff(*COMPARED_COLUMNS["release_date"]))
    return {
        "title": _agreement_level(title_distance, 0, 0.4),
        "release_date": _agreement_level(days_apart, 366, 4 * 366),
        "runtime": _agreement_level(abs_log_ratio("runtime"), 0.02, 0.1),
        "budget": _agreement_level(abs_log_ratio("budget"), 0.05, 0.5),
        "revenue": _agreement_level(abs_log_ratio("revenue"), 0.05, 0.5),
    }


@dataclass(frozen=True)
class MatchWeights:
    """The prior log-odds of a match, and the log-likelihood ratio per field and agreement level."""

    prior: float
    evidence: np.ndarray


def fit_weights(patterns: DataFrame) -> MatchWeights:
    """Fit match weights by EM on the collected pattern counts (at most 2 * 4 ** 5 rows)."""
    rows = patterns.groupBy(*FIELDS, "fails_date_rule").count().collect()
    shape = (len(rows), len(FIELDS), len(AGREEMENT_LEVELS))
    one_hot = np.reshape(
        [row[f] == level for row in rows for f in FIELDS for level in AGREEMENT_LEVELS],
        shape,
    )
    counts = np.array([row["count"] for row in rows], dtype=float)
    unlabelled = np.array([not row.fails_date_rule for row in rows], dtype=float)

    def estimate_log_probs(class_counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        level_counts = np.tensordot(class_counts, one_hot, 1) + prior
        return np.log(level_counts / level_counts.sum(axis=1, keepdims=True))

    matches = non_matches = np.zeros(len(rows))
    for _ in range(ITERATIONS):
        class_sizes = _CLASS_PRIOR + (matches.sum(), non_matches.sum())
        log_ratios = estimate_log_probs(matches, _MATCH_PRIOR) - estimate_log_probs(
            non_matches, _NON_MATCH_PRIOR
        )
        weights = MatchWeights(
            float(np.log(class_sizes[0] / class_sizes[1])), log_ratios
        )
        log_odds = weights.prior + np.tensordot(one_hot, log_ratios, 2)
        matches = counts * unlabelled / (1 + np.exp(-log_odds))
        non_matches = counts - matches
    return weights


def score_matches(joined: DataFrame) -> DataFrame:
    """Return each joined pair's per-field agreement, match_probability and date rule result.

    ``is_suspect`` flags pairs with a match probability below 0.5.
    """
    id_cols = ("row_no", "record_no", "imdb_id", *COMPARED_COLUMNS["title"])
    patterns = materialize(
        joined.select(
            *id_cols,
            *(level.alias(field) for field, level in _field_agreement_levels().items()),
            is_wrong_match().eqNullSafe(True).alias("fails_date_rule"),
        )
    )
    weights = fit_weights(patterns)
    log_odds = lit(weights.prior)
    for field, level_weights in zip(FIELDS, weights.evidence.tolist()):
        weight = try_element_at(
            map_from_arrays(lit(list(AGREEMENT_LEVELS)), lit(level_weights)), field
        )
        log_odds += coalesce(weight, lit(0.0))
    return patterns.withColumn("match_probability", 1 / (1 + exp(-log_odds))).select(
        *id_cols,
        *(col(field).alias(f"{field}_agreement") for field in FIELDS),
        "match_probability",
        (col("match_probability") < 0.5).alias("is_suspect"),
        "fails_date_rule",
    )
