"""The rating scale, and statistics computed from a ten-bin histogram of scores.

The aggregation state is ten counters per film or user, regardless of the number of ratings, so
exact medians and modes can be computed with an ordinary partial aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SCORES = tuple(half_steps / 2 for half_steps in range(1, 11))
LAST_SECOND_OF_2099 = 4_102_444_799


def score_column_name(score: float) -> str:
    """Return a score's column name, unique for every double: 0.5 becomes rating_0_5."""
    suffix = (
        repr(float(score)).replace(".", "_").replace("-", "minus_").replace("+", "")
    )
    return f"rating_{suffix}"


SCORE_COLUMNS = tuple(score_column_name(score) for score in SCORES)
_SCORE_COLUMN_PAIRS = tuple(zip(SCORES, SCORE_COLUMNS))
_COUNT_SQL = f"({' + '.join(SCORE_COLUMNS)})"
_SUM_SQL = (
    f"({' + '.join(f'{score}D * {name}' for score, name in _SCORE_COLUMN_PAIRS)})"
)


def is_valid_score() -> Column:
    return col("rating").isin(*SCORES)


def has_both_ids() -> Column:
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def has_valid_timestamp() -> Column:
    """Return false for sentinel values such as 0 and -1 and for timestamps in milliseconds."""
    return col("epoch_seconds").between(1, LAST_SECOND_OF_2099)


def score_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count a group's ratings into SCORE_COLUMNS."""
    return [
        expr(f"count_if(rating = {score}D) AS {name}")
        for score, name in _SCORE_COLUMN_PAIRS
    ]


def number_of_scores() -> Column:
    return expr(_COUNT_SQL)


def sum_of_scores() -> Column:
    return expr(_SUM_SQL)


def mean_score() -> Column:
    return expr(f"try_divide({_SUM_SQL}, {_COUNT_SQL})")


def score_stddev(mean_col: str) -> Column:
    """Return the sample standard deviation around ``mean_col``; null for fewer than two scores."""
    sum_of_squares = " + ".join(
        f"{name} * pow({score}D - {mean_col}, 2)" for score, name in _SCORE_COLUMN_PAIRS
    )
    return expr(
        f"CASE WHEN {_COUNT_SQL} > 1 THEN sqrt(({sum_of_squares}) / ({_COUNT_SQL} - 1)) END"
    )


def median_score(count_col: str) -> Column:
    """Return the exact median, given the total count in ``count_col``; null with no scores."""

    def build_median_bound_sql(comparison: str) -> str:
        when_clauses = " ".join(
            f"WHEN 2 * ({' + '.join(SCORE_COLUMNS[:i])}) {comparison} {count_col} THEN {score}D"
            for i, score in enumerate(SCORES, start=1)
        )
        return f"CASE {when_clauses} END"

    return expr(f"({build_median_bound_sql('>=')} + {build_median_bound_sql('>')}) / 2")


def most_frequent_score() -> Column:
    """Return the mode of the scores, choosing the highest score on a tie."""
    count_structs = ", ".join(
        f"struct({name} AS n, {score}D AS score)" for score, name in _SCORE_COLUMN_PAIRS
    )
    return expr(f"greatest({count_structs}).score")
