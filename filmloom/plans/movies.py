"""Reconcile the cleaned wiki films and the cleaned metadata into the movies table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmloom.functions.scores import SCORE_COLUMNS
from filmloom.operators import reconcile
from filmloom.operators.dedup import keep_first
from filmloom.operators.skew import lookup_join
from filmloom.plans.ratings import score_counts
from filmloom.schemas import MOVIE_COLUMNS
from filmloom.workspace import stage

SOURCE_SUFFIXES = ("_wiki", "_kaggle")
# Metadata takes precedence in overlapping columns, but these fall back to the wiki value when 0.
ZERO_FALLBACKS = {
    "runtime": "running_time",
    "budget_kaggle": "budget_wiki",
    "revenue": "box_office",
}
# One film cannot have release dates both before the old cutoff and after the recent cutoff.
OLD_RELEASE_CUTOFF = "1965-01-01"
RECENT_RELEASE_CUTOFF = "1996-01-01"


def join_sources(wiki_films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join each metadata row to its wiki film, suffixing shared columns _wiki and _kaggle."""
    kaggle_films = metadata.withColumnRenamed("id", "kaggle_id")
    return reconcile.join_with_suffixes(
        wiki_films, kaggle_films, "imdb_id", SOURCE_SUFFIXES, position="row_no"
    )


def is_wrong_match() -> Column:
    """Flag a recent wiki film joined to an old metadata film: a remake linking to the original."""
    is_recent_on_wiki = col("release_date_wiki") > RECENT_RELEASE_CUTOFF
    return is_recent_on_wiki & (col("release_date_kaggle") < OLD_RELEASE_CUTOFF)


def drop_wrong_matches(joined: DataFrame) -> DataFrame:
    """Drop known false matches, keeping pairs that a missing date leaves inconclusive."""
    return reconcile.drop_rows_where(joined, is_wrong_match())


def reconcile_movies(joined: DataFrame) -> DataFrame:
    """Return MOVIE_COLUMNS for each valid match, plus row_no and video from its metadata row."""
    reconciled = reconcile.fill_zeros(drop_wrong_matches(joined), ZERO_FALLBACKS)
    renames = {
        c: c.removesuffix("_kaggle")
        for c in reconciled.columns
        if c.endswith("_kaggle")
    }
    renamed = reconciled.withColumnsRenamed(renames | {"url": "wikipedia_url"})
    return renamed.select("row_no", *MOVIE_COLUMNS, "video")


def select_movie_columns(movies: DataFrame) -> DataFrame:
    """Select the columns of the movies table."""
    return movies.select(*MOVIE_COLUMNS)


def distinct_movies(movies: DataFrame) -> DataFrame:
    """Keep the earliest metadata row per non-null kaggle_id to avoid double counting films."""
    return select_movie_columns(
        keep_first(movies.filter("kaggle_id IS NOT NULL"), ["kaggle_id"], ["row_no"])
    )


def with_rating_counts(
    movies: DataFrame, ratings: DataFrame, hot_ids: Sequence | None = None
) -> DataFrame:
    """Add per-score rating counts to each reconciled movie, defaulting to 0.

    Map-side aggregation reduces the ratings to ten counters per film, so the largest table is
    never shuffled or joined. Pass ``hot_ids`` to skip hot key detection on the movies.
    """
    counts = score_counts(ratings).withColumnRenamed("movie_id", "kaggle_id")
    joined = lookup_join(
        movies, counts, "kaggle_id", "left", spread_by=["row_no"], hot=hot_ids
    )
    return joined.select(*MOVIE_COLUMNS, *SCORE_COLUMNS).fillna(0, list(SCORE_COLUMNS))


def round_to_whole_dollars(movies: DataFrame) -> DataFrame:
    """Round the amounts, so that "$8.2 million" equals 8200000 despite floating-point error."""
    return movies.withColumns({name: F.round(name) for name in ("budget", "revenue")})


def detect_changes(
    stored: DataFrame, delivered: DataFrame, hot_ids: Sequence | None = None
) -> DataFrame:
    """Report whether each delivered imdb_id is new or changed, and which columns differ."""
    delivered = stage(select_movie_columns(delivered))
    delivered_ids = delivered.select("imdb_id").distinct()
    affected = lookup_join(
        stored, delivered_ids, "imdb_id", spread_by=["*"], hot=hot_ids
    )
    old, new = (
        round_to_whole_dollars(select_movie_columns(df)) for df in (affected, delivered)
    )
    return reconcile.compare_versions(old, new, "imdb_id")
