"""Bridge tables and business reports on the movies table. All expect one row per kaggle_id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    try_divide,
    when,
    year,
)

from filmloom.functions import names, scores
from filmloom.functions.dates import epoch_to_date
from filmloom.operators.dedup import top_per_group
from filmloom.operators.reshape import labelled_rows
from filmloom.operators.running import (
    exact_quantile,
    with_running_aggregates,
    with_value_positions,
)
from filmloom.operators.skew import SALT, repartition_with_salt
from filmloom.plans.ratings import (
    RATING_KEY,
    score_counts,
    filter_valid,
    filter_valid_with_time,
)
from filmloom.workspace import materialize

ATTRIBUTE_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)
CREDIT_ROLES = (
    "director",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)
# The weighted rating is a Bayesian average that adds this many pseudo-ratings at the overall mean.
PRIOR_RATING_COUNT = 10


def _explode_lists(films: DataFrame, arrays: Mapping[str, Column]) -> DataFrame:
    labelled = labelled_rows(
        "list_name", {name: {"entries": v} for name, v in arrays.items()}
    )
    return films.select("kaggle_id", inline(labelled)).select(
        "kaggle_id", "list_name", posexplode("entries").alias("index", "name")
    )


def _first_positions(entries: DataFrame) -> DataFrame:
    non_empty = entries.filter("name != ''")
    return non_empty.groupBy("kaggle_id", "list_name", "name").agg(F.min("index") + 1)


def film_attributes(
    films: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return one row per film, attribute column and name, with the name's first position."""
    entries = _explode_lists(
        films, {name: names.extract_names(col(name)) for name in columns}
    )
    return _first_positions(entries).toDF(
        "kaggle_id", "column_name", "entry_name", "entry_no"
    )


def film_credits(films: DataFrame, roles: Sequence[str] = CREDIT_ROLES) -> DataFrame:
    """Return one row per film, role and person, with the person's billing order."""
    entries = _explode_lists(films, {role: col(role) for role in roles})
    people = entries.withColumn("name", names.credited_name(col("name")))
    return _first_positions(people).toDF(
        "kaggle_id", "credit_role", "person_name", "billing_no"
    )


def _with_score_statistics(counts: DataFrame) -> DataFrame:
    """Add count, mean, median, stddev and weighted rating to each film's score_counts."""
    counts = materialize(counts.withColumnRenamed("movie_id", "kaggle_id"))
    overall_mean = counts.agg(
        F.sum(scores.sum_of_scores()) / F.sum(scores.number_of_scores())
    )
    smoothed_sum = scores.sum_of_scores() + overall_mean.scalar() * PRIOR_RATING_COUNT
    base_stats = {
        "n_ratings": scores.number_of_scores(),
        "mean_rating": scores.mean_score(),
    }
    return counts.withColumns(base_stats).withColumns(
        {
            "median_rating": scores.median_score("n_ratings"),
            "std_rating": scores.score_stddev("mean_rating"),
            "weighted_rating": smoothed_sum / (col("n_ratings") + PRIOR_RATING_COUNT),
        }
    )


def _score_and_rater_counts(ratings: DataFrame) -> DataFrame:
    """Compute the same counts as score_counts, plus each film's distinct raters as ``n_users``."""
    # Count distinct users by sorting, as count_distinct would keep every score counter per user.
    # All rows for a user and film share a salt, so a hot film's partial counts can be summed.
    previous_user = lag("user_id").over(
        Window.partitionBy("movie_id", SALT).orderBy("user_id")
    )
    partial_counts = (
        repartition_with_salt(
            filter_valid(ratings).select(*RATING_KEY, "rating"), "movie_id", ["user_id"]
        )
        .withColumn("is_first", ~previous_user.eqNullSafe(col("user_id")))
        .groupBy("movie_id", SALT)
        .agg(*scores.score_count_aggregates(), count_if("is_first").alias("n_users"))
    )
    totals = (F.sum(name).alias(name) for name in (*scores.SCORE_COLUMNS, "n_users"))
    return partial_counts.groupBy("movie_id").agg(*totals)


def rating_summary(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each film's rating count, distinct rater count and exact score statistics."""
    rating_stats = _with_score_statistics(_score_and_rater_counts(ratings))
    stat_cols = ("mean_rating", "median_rating", "std_rating", "weighted_rating")
    return (
        films.join(rating_stats, "kaggle_id", "left")
        .select("kaggle_id", "title", "n_ratings", "n_users", *stat_cols)
        .fillna(0, ["n_ratings", "n_users"])
    )


def _genres() -> Column:
    return names.extract_distinct_names(col("genres"))


def top_by_genre(films: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rated films in each genre by weighted rating."""
    rated_films = films.join(_with_score_statistics(score_counts(ratings)), "kaggle_id")
    detail_cols = ("kaggle_id", "title", "n_ratings", "weighted_rating")
    candidates = rated_films.select(explode(_genres()).alias("genre"), *detail_cols)
    top_films = top_per_group(
        candidates, ["genre"], [desc("weighted_rating"), "kaggle_id"], n
    )
    return top_films.select("genre", "rank_no", *detail_cols)


def genre_decade_financials(films: DataFrame) -> DataFrame:
    """Roll up budget, revenue and exact median return by genre and decade, genre, and overall."""
    keys = ["group_level", "genre", "decade_start"]
    decade = (floor(year("release_date") / 10) * 10).cast("int")
    grouping_sets = {
        "genre_decade": {"genre": col("name"), "decade_start": decade},
        "genre": {"genre": col("name"), "decade_start": lit(None)},
        "all": {"genre": lit(None), "decade_start": lit(None)},
    }
    exploded = (
        films.select("*", posexplode_outer(_genres()).alias("index", "name"))
        .select(
            "index",
            "budget",
            "revenue",
            inline(labelled_rows("group_level", grouping_sets)),
        )
        .filter("group_level != 'all' OR coalesce(index, 0) = 0")
    )
    has_financials = (col("budget") > 0) & (col("revenue") > 0)
    return_multiple = when(has_financials, col("revenue") / col("budget"))
    value_counts = exploded.groupBy(*keys, return_multiple.alias("value")).agg(
        count("*").alias("n_films"),
        count_if(has_financials).alias("weight"),
        *(
            F.sum(when(has_financials, col(name))).alias(name)
            for name in ("budget", "revenue")
        ),
    )
    with_positions = with_value_positions(value_counts, keys)
    return with_positions.groupBy(*keys).agg(
        F.sum("n_films").alias("n_films"),
        F.sum("weight").alias("n_priced"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        exact_quantile(0.5).alias("median_return"),
    )


def director_track_record(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each dated film with the count, revenue and ratings of its director's prior films."""
    by_film = filter_valid(ratings).groupBy(col("movie_id").alias("kaggle_id"))
    mean_ratings = by_film.agg(avg("rating").alias("mean_rating"))
    directors = array_distinct(
        array_remove(transform("director", names.credited_name), "")
    )
    director_films = (
        films.filter("release_date IS NOT NULL")
        .join(mean_ratings, "kaggle_id", "left")
        .select(
            explode(directors).alias("person_name"),
            "kaggle_id",
            "release_date",
            "mean_rating",
            greatest("revenue", lit(0.0)).alias("revenue"),
            lit(1).alias("films"),
            col("mean_rating").isNotNull().cast("int").alias("rated_films"),
        )
    )
    running_totals = with_running_aggregates(
        director_films,
        ["person_name"],
        ["release_date", "kaggle_id"],
        sums=["films", "revenue", "mean_rating", "rated_films"],
        maxima=["release_date"],
    )
    return running_totals.select(
        "person_name",
        "kaggle_id",
        (col("films_before") + 1).alias("film_no"),
        "release_date",
        datediff("release_date", "release_date_before").alias("days_since_previous"),
        col("revenue_before").alias("earlier_revenue"),
        "mean_rating",
        try_divide("mean_rating_before", "rated_films_before").alias(
            "earlier_mean_rating"
        ),
    )


def company_performance(films: DataFrame) -> DataFrame:
    """Return film count, evenly allocated revenue and market share per company and year."""
    revenue = when(col("revenue") > 0, col("revenue"))
    # To avoid double counting, only a film's first (or null) company adds it to the yearly total.
    company_years = materialize(
        films.filter("release_date IS NOT NULL")
        .withColumn(
            "companies", names.extract_distinct_names(col("production_companies"))
        )
        .withColumn("portion", try_divide(revenue, array_size("companies")))
        .select("*", posexplode_outer("companies").alias("index", "company"))
        .groupBy("company", year("release_date").alias("release_year"))
        .agg(
            count("*").alias("n_films"),
            coalesce(F.sum("portion"), lit(0.0)).alias("credited_revenue"),
            F.sum(when(coalesce("index", lit(0)) == 0, revenue)).alias("market"),
        )
    )
    # Safe to broadcast: there is one row per year, and years range from 1 to 9999.
    yearly_totals = broadcast(
        company_years.groupBy("release_year").agg(F.sum("market").alias("total"))
    )
    revenue_share = try_divide("credited_revenue", "total").alias("revenue_share")
    return (
        company_years.filter("company IS NOT NULL")
        .join(yearly_totals, "release_year")
        .select("company", "release_year", "n_films", "credited_revenue", revenue_share)
    )


def ratings_by_film_age(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by whole years since release. Pre-release ratings go in bucket -1."""
    # Pre-aggregate to one row per film and day to limit join skew from popular films.
    daily_ratings = (
        filter_valid_with_time(ratings)
        .groupBy("movie_id", epoch_to_date(col("epoch_seconds")).alias("day"))
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    releases = films.selectExpr("kaggle_id AS movie_id", "release_date").dropna()
    age = greatest(floor(datediff("day", "release_date") / 365), lit(-1))
    return (
        daily_ratings.join(releases, "movie_id")
        .groupBy(age.cast("int").alias("age_years"))
        .agg(
            F.sum("n").alias("n_ratings"),
            count_distinct("movie_id").alias("n_films"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
