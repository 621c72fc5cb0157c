"""Audit reports on pipeline inputs and the stages where films and ratings are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from filmloom.functions import cells
from filmloom.operators.records import first_present_value
from filmloom.operators.reshape import aggregate_rows, union_all
from filmloom.operators.skew import lookup_join
from filmloom.plans import movies, wiki
from filmloom.plans.metadata import check_metadata
from filmloom.sources.json_records import parse_records
from filmloom.workspace import materialize


def preview(raw_records: DataFrame, raw_metadata: DataFrame, n: int = 5) -> DataFrame:
    """Return the title and film id or link of each source's first ``n`` rows, valid or not."""
    first_records = parse_records(
        raw_records.orderBy("record_no").limit(n)
    ).items.select(
        "record_no",
        cells.as_string(first_present_value("title")),
        cells.as_string(first_present_value("imdb_link")),
    )
    first_rows = (
        raw_metadata.orderBy("row_no").limit(n).select("row_no", "title", "imdb_id")
    )

    def rank_rows(source_table: str, df: DataFrame) -> DataFrame:
        rows = df.toDF("source_no", "title", "film_ref").select(
            struct("*").alias("row")
        )
        sorted_rows = rows.select(posexplode(sort_array(collect_list("row"))))
        rank_no = (col("pos") + 1).alias("rank_no")
        return sorted_rows.select(
            lit(source_table).alias("source_table"), rank_no, "col.*"
        )

    return rank_rows("wiki_records", first_records).union(
        rank_rows("film_metadata", first_rows)
    )


def stage_row_counts(
    raw_records: DataFrame, raw_metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the rows remaining after each pipeline stage, parsing the records only once."""
    flags = isnull("problem").alias("is_object"), wiki.is_film().alias("is_film")
    record_counts = materialize(
        wiki.parse_film_fields(parse_records(raw_records).items)
        .groupBy(*flags, wiki.extract_imdb_id().alias("imdb_id"))
        .agg(
            count("*").alias("n"),
            min_by("release_date", "record_no").alias("release_date"),
        )
    )
    checked_metadata = check_metadata(raw_metadata)
    joined = movies.join_sources(record_counts.filter("is_film"), checked_metadata.rows)
    row_count = count("*")

    def count_records_where(condition: str) -> Column:
        return expr(f"coalesce(sum(n) FILTER (WHERE {condition}), 0)")

    def count_by_stage(df: DataFrame, **counts: Column) -> DataFrame:
        return aggregate_rows(
            df, "stage", {name: {"n_rows": n} for name, n in counts.items()}
        )

    return union_all(
        count_by_stage(
            record_counts,
            wiki_raw=count_records_where("true"),
            wiki_objects=count_records_where("is_object"),
            wiki_films=count_records_where("is_film"),
            wiki_deduplicated=count_if("is_film"),
        ),
        count_by_stage(raw_metadata, metadata_raw=row_count),
        count_by_stage(
            checked_metadata.items,
            metadata_not_adult=row_count,
            metadata_clean=row_count - count("problem"),
        ),
        count_by_stage(
            joined,
            joined=row_count,
            movies=row_count - count_if(movies.is_wrong_match()),
        ),
        count_by_stage(ratings, ratings=row_count),
    )


def _join_candidates(films: DataFrame) -> DataFrame:
    """Return the first record per imdb_id and all records without one, with title and date."""
    parsed = wiki.parse_film_fields(films).select(
        "record_no", "imdb_id", "title", "release_date"
    )
    fallback_key = when(col("imdb_id").isNull(), col("record_no"))
    first_record = min_by(struct("*"), "record_no").alias("first")
    return parsed.groupBy("imdb_id", fallback_key).agg(first_record).select("first.*")


def unmatched_records(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the film records with no matching imdb_id in the metadata."""
    return _join_candidates(films).join(
        metadata.select("imdb_id").distinct(), "imdb_id", "anti"
    )


def unmatched_films(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the films from either source that the imdb_id join drops, with the reason."""
    candidates = materialize(_join_candidates(films).drop("release_date"))
    unmatched_wiki = lookup_join(
        candidates,
        metadata.select("imdb_id").distinct(),
        "imdb_id",
        "left_anti",
        spread_by=["record_no"],
    )
    wiki_ids = candidates.select("imdb_id").dropna()
    unmatched_metadata = lookup_join(
        metadata, wiki_ids, "imdb_id", "left_anti", spread_by=["row_no"]
    )
    reason = (
        when(col("imdb_id").isNull(), "no_id").otherwise("no_partner").alias("reason")
    )

    def build_report(source: str, unmatched: DataFrame, position_col: str) -> DataFrame:
        source_cols = [
            lit(source).alias("source_name"),
            col(position_col).alias("source_no"),
        ]
        return unmatched.select(*source_cols, "imdb_id", "title", reason)

    return build_report("wiki", unmatched_wiki, "record_no").union(
        build_report("metadata", unmatched_metadata, "row_no")
    )


def orphan_ratings(
    wiki_films: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the rated ids that do not resolve to a movie, with the step where matching fails."""
    metadata_rows = metadata.filter("id IS NOT NULL").selectExpr(
        "row_no", "id AS movie_id", "imdb_id", "release_date AS release_date_kaggle"
    )
    wiki_pages = wiki_films.selectExpr(
        "imdb_id", "record_no", "release_date AS release_date_wiki"
    )
    has_page = col("record_no").isNotNull()
    match_status = (
        lookup_join(metadata_rows, wiki_pages, "imdb_id", "left", spread_by=["row_no"])
        .groupBy("movie_id")
        .agg(
            bool_or(has_page).alias("has_page"),
            bool_or(has_page & ~movies.is_wrong_match().eqNullSafe(True)).alias(
                "has_movie"
            ),
        )
    )
    rating_counts = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    reason = (
        when(isnull("has_page"), "no_metadata")
        .when(col("has_page"), "wrong_match")
        .otherwise("no_wiki_record")
    )
    return (
        rating_counts.join(match_status, "movie_id", "left")
        .filter("has_movie IS NOT TRUE")
        .select("movie_id", reason.alias("reason"), "n_rows", "n_users")
    )
