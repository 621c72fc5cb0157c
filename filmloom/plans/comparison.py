"""Reports that compare the two film sources and support the reconciliation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    inline,
    lit,
    size,
    stddev,
    transform,
    try_divide,
    when,
    year,
)

from filmloom.functions import cells, names
from filmloom.operators import reconcile
from filmloom.operators.profile import Grid, grid_counts
from filmloom.operators.reshape import aggregate_rows, labelled_rows
from filmloom.plans import movies, wiki

# The seven fields present in both sources, mapped to (wiki column, metadata column).
COMPARED_COLUMNS = {
    "title": ("title_wiki", "title_kaggle"),
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
    "release_date": ("release_date_wiki", "release_date_kaggle"),
    "language": ("languages", "original_language"),
    "production_companies": (
        "production_companies_wiki",
        "production_companies_kaggle",
    ),
}
MEASURES = ("runtime", "budget", "revenue")

_TITLES = COMPARED_COLUMNS["title"]
_DATES = COMPARED_COLUMNS["release_date"]


def select_compared_columns(joined: DataFrame) -> DataFrame:
    """Select each joined row's identifiers and the compared columns from both sources."""
    compared_cols = [name for pair in COMPARED_COLUMNS.values() for name in pair]
    return joined.select("row_no", "record_no", "imdb_id", "kaggle_id", *compared_cols)


def title_mismatches(joined: DataFrame) -> DataFrame:
    """Return the joined rows whose titles differ between sources."""
    return reconcile.mismatches(joined, *_TITLES).select("row_no", "imdb_id", *_TITLES)


def wrong_matches(joined: DataFrame) -> DataFrame:
    """Return the joined rows whose release dates indicate two different films."""
    mismatched = joined.filter(movies.is_wrong_match())
    return mismatched.select("row_no", "record_no", "imdb_id", *_TITLES, *_DATES)


def missing_titles_and_dates(joined: DataFrame) -> DataFrame:
    """Return one row per missing title or date, flagging whether the other source has it."""
    has_value = {name: coalesce(name, lit("")) != "" for name in _TITLES}
    has_value |= {name: col(name).isNotNull() for name in _DATES}
    presence_flags = {
        name: {"has_it": has_value[name], "other_has_it": has_value[other_name]}
        for pair in (_TITLES, _DATES)
        for name, other_name in (pair, reversed(pair))
    }
    return (
        joined.select(
            "row_no", "imdb_id", inline(labelled_rows("column_name", presence_flags))
        )
        .filter("NOT has_it")
        .select("row_no", "column_name", "imdb_id", "other_has_it")
    )


def value_grid_counts(joined: DataFrame) -> DataFrame:
    """Compute 2D histograms of wiki values (x) against metadata values (y)."""
    runtimes, budgets, revenues = (
        [coalesce(name, lit(0)) for name in COMPARED_COLUMNS[measure]]
        for measure in MEASURES
    )
    box_office_under_1b = when(col("box_office") < 1e9, col("box_office"))
    grids = {
        "runtime": Grid(*runtimes, width=10),
        "budget": Grid(*budgets, width=1e7),
        "revenue": Grid(*revenues, width=1e8),
        "revenue_zoom": Grid(box_office_under_1b, revenues[1], width=1e7),
        "release_year": Grid(*map(year, _DATES), width=1),
    }
    return grid_counts(joined, "comparison", grids).withColumnRenamed(
        "n_rows", "n_films"
    )


def language_counts(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count valid matches by source and language value, treating each list as a single value."""
    parsed = wiki.parse_film_fields(films).withColumn(
        "kind", cells.kind(wiki.merged_cell("Language"))
    )
    deduplicated = wiki.deduplicate_films(parsed.select(*wiki.FILM_COLUMNS, "kind"))
    language_code = col("original_language")
    languages = {
        "wiki": {"kind": col("kind"), "texts": col("languages")},
        "metadata": {
            "kind": when(language_code.isNull(), "null").otherwise("string"),
            "texts": when(language_code.isNotNull(), array(language_code)),
        },
    }
    return (
        movies.drop_wrong_matches(movies.join_sources(deduplicated, metadata))
        .select(inline(labelled_rows("source_name", languages)))
        .groupBy("source_name", "kind", "texts")
        .agg(count("*").alias("n_films"))
    )


def company_agreement(joined: DataFrame) -> DataFrame:
    """For each valid match, count the production companies in each source and in both.

    Name comparison ignores case, punctuation and citation marks.
    """

    def normalize_names(companies: Column) -> Column:
        credited_names = transform(companies, names.credited_name)
        normalized = transform(credited_names, names.letters_and_digits)
        return coalesce(array_distinct(array_remove(normalized, "")), array())

    wiki_col, metadata_col = map(col, COMPARED_COLUMNS["production_companies"])
    company_lists = {
        "wiki": normalize_names(wiki_col),
        "metadata": normalize_names(names.extract_names(metadata_col)),
    }
    return (
        movies.drop_wrong_matches(joined)
        .withColumns(company_lists)
        .select(
            "row_no",
            "imdb_id",
            size("wiki").alias("n_wiki"),
            size("metadata").alias("n_metadata"),
            size(array_intersect("wiki", "metadata")).alias("n_common"),
        )
    )


def _agreement_metrics(wiki_value: Column, metadata_value: Column) -> dict[str, Column]:
    n_kept = count_if(metadata_value != 0)
    n_filled = count_if((metadata_value == 0) & (wiki_value != 0))
    both_present = (metadata_value != 0) & (wiki_value != 0)
    x = when(both_present, wiki_value)
    y = when(both_present, metadata_value)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return {
        "n_kept": n_kept,
        "n_filled": n_filled,
        "n_unknown": count("*") - n_kept - n_filled,
        "n_both": count_if(both_present),
        "n_close": count_if(F.abs(x - y) < 0.5),
        # Spark's corr raises a divide-by-zero error if either column is constant.
        "correlation": when(
            has_variance, try_divide(covar_samp(x, y), stddev(x) * stddev(y))
        ),
    }


def reconciliation_report(joined: DataFrame) -> DataFrame:
    """Report metadata coverage, wiki fallback counts and source agreement for each measure."""
    metrics = {
        name: _agreement_metrics(*map(col, COMPARED_COLUMNS[name])) for name in MEASURES
    }
    return aggregate_rows(movies.drop_wrong_matches(joined), "field_name", metrics)
