"""Full loads of the film database, from the three sources to the target tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from filmloom.functions.casts import MISSING_TOKENS
from filmloom.jobs.safe_loads import FILM_ID_COLUMNS, Audit
from filmloom.operators.checked import Checked
from filmloom.operators.reshape import labelled_union
from filmloom.operators.skew import lookup_join
from filmloom.plans import deliveries, movies, wiki
from filmloom.plans.metadata import check_metadata
from filmloom.schemas import METADATA_COLUMNS, MOVIE_COLUMNS
from filmloom.sinks.loading import LoadReport, nested_as_json
from filmloom.sinks.progress import ProgressCallback
from filmloom.sinks.targets import Target
from filmloom.sources.csv_tables import read_csv_table
from filmloom.sources.json_arrays import read_array_files
from filmloom.sources.json_records import read_json_lines
from filmloom.sources.metadata_csv import MetadataFolderReader
from filmloom.sources.rating_csv import RATING_FIELDS, RatingFolder
from filmloom.workspace import materialize, scratch_scope, side_by_side


def quarantine(**stages: Checked) -> DataFrame:
    """Union the stages' rejected rows, tagging each with its stage and source position as JSON."""

    def normalize_rejects(checked: Checked) -> DataFrame:
        position = to_json(struct(*checked.place)).alias("place")
        return checked.rejects.select(position, "problem", "raw_text")

    return labelled_union(
        "stage",
        {stage: normalize_rejects(checked) for stage, checked in stages.items()},
    )


def _read_records(spark: SparkSession, path: str, json_lines: bool) -> Checked:
    if json_lines:
        return read_json_lines(spark, path).stored()
    parsed = read_array_files(spark, path)
    # Fail on file-level errors: quarantining an entire file would silently empty the movies table.
    Checked(parsed.items.filter("element_no IS NULL"), ["file_name"]).require_all_good()
    items = parsed.items.withColumn("record_no", struct("file_name", "element_no"))
    return Checked(items, ["record_no"])


def _read_metadata(
    spark: SparkSession, path: str, missing_tokens: Sequence[str]
) -> Checked:
    column_types = dict.fromkeys(METADATA_COLUMNS, "string")
    parsed = read_csv_table(
        spark, path, column_types, multiline=True, missing_tokens=missing_tokens
    )
    return parsed.stored()


def _read_ratings(
    spark: SparkSession, path: str, missing_tokens: Sequence[str]
) -> Checked:
    column_types = {
        header: text_type.sql_type for header, _, text_type in RATING_FIELDS
    }
    parsed = read_csv_table(spark, path, column_types, missing_tokens=missing_tokens)
    # Keep the source position only for rejected rows, as it takes more space than the rating.
    position = when(isnotnull("problem"), col("row_no"))
    return Checked(parsed.items.withColumn("row_no", position), parsed.place).stored()


class SourceFiles:
    """The three sources, each parsed once on construction; a missing path or column is an error.

    Wiki records are read as JSON arrays, or as JSON Lines if ``json_lines`` is set. With
    ``strict``, an amount, date or metadata value that cannot be parsed is also an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        wiki_path: str,
        metadata_path: str,
        ratings_path: str,
        *,
        json_lines: bool = False,
        strict: bool = False,
        missing_tokens: Sequence[str] = MISSING_TOKENS,
    ):
        with side_by_side(spark) as submit:
            metadata_future = submit(
                _read_metadata, spark, metadata_path, missing_tokens
            )
            ratings_future = submit(_read_ratings, spark, ratings_path, missing_tokens)
            self._records = _read_records(spark, wiki_path, json_lines)
            self._films = wiki.clean_films(
                wiki.select_films(self._records.rows), strict
            )
        self._metadata_lines = metadata_future.result()
        self._rating_lines = ratings_future.result()
        self._metadata = check_metadata(self._metadata_lines.rows)
        if strict:
            self._metadata.require_all_good()

    def movies(self) -> DataFrame:
        return movies.reconcile_movies(
            movies.join_sources(self._films, self._metadata.rows)
        )

    def ratings(self) -> DataFrame:
        columns = [col(header).alias(name) for header, name, _ in RATING_FIELDS]
        return self._rating_lines.rows.select(*columns)

    def rejects(self) -> DataFrame:
        return quarantine(
            wiki_records=self._records,
            metadata_lines=self._metadata_lines,
            metadata_types=self._metadata,
            rating_lines=self._rating_lines,
        )


def refresh(
    wiki_path: str,
    metadata_path: str,
    ratings_path: str,
    target: Target,
    audit: Audit | None = None,
    on_progress: ProgressCallback = None,
    **read_options,
) -> list[LoadReport]:
    """Atomically rebuild movies, ratings and movies_with_ratings from the source files.

    Missing tables are created; existing tables keep their definition. Rows that fail parsing or
    casting overwrite the ``quarantine`` table. ``audit`` runs on the new movies and ratings before
    they are committed. The job cleans up its temporary files in the shared directory. See
    SourceFiles for the read options.
    """
    paths = wiki_path, metadata_path, ratings_path
    with scratch_scope(target.spark), target.transaction(on_progress) as txn:
        sources = SourceFiles(target.spark, *paths, **read_options)
        txn.replace("ratings", sources.ratings())
        txn.replace("quarantine", sources.rejects())
        films = materialize(sources.movies())
        txn.replace("movies", movies.select_movie_columns(films))
        movies_with_ratings = movies.with_rating_counts(films, txn.read("ratings"))
        txn.replace("movies_with_ratings", movies_with_ratings)
        if audit:
            audit({name: txn.read(name) for name in FILM_ID_COLUMNS})
    return txn.reports


def movies_with_stored_ratings(target: Target) -> DataFrame:
    """Return each stored movie with its count of stored ratings, for post-load validation."""
    rating_counts = target.count_by("ratings", "movie_id").toDF(
        "kaggle_id", "stored_ratings"
    )
    stored_movies = target.read("movies", split_by="kaggle_id")
    joined = lookup_join(
        stored_movies, rating_counts, "kaggle_id", "left", spread_by=["*"]
    )
    return joined.select(*MOVIE_COLUMNS, "stored_ratings").fillna(0, ["stored_ratings"])


def run_initial_load(
    films: DataFrame,
    ratings: DataFrame,
    target: Target,
    rejects: DataFrame | None = None,
) -> list[LoadReport]:
    """Create movies, with arrays serialized as JSON, and append ratings; fail if movies exists."""
    with target.transaction() as txn:
        txn.create("movies", nested_as_json(movies.select_movie_columns(films)))
        txn.append("ratings", ratings)
        if rejects is not None:
            txn.append("quarantine", rejects)
    return txn.reports


def verify_load(target: Target, reports: Sequence[LoadReport]) -> DataFrame:
    """Return the loaded row, stored row and distinct film counts for movies and ratings."""
    rows_loaded = {report.table_name: report.rows_loaded for report in reports}
    table_counts = {
        table: target.count_by(table, film_id_col).agg(
            lit(rows_loaded[table]).cast("bigint").alias("rows_loaded"),
            coalesce(F.sum("n_rows"), lit(0)).alias("rows_stored"),
            count(film_id_col).alias("n_films"),
        )
        for table, film_id_col in FILM_ID_COLUMNS.items()
    }
    return labelled_union("table_name", table_counts)


def build_from_folders(
    wiki_folder: str, metadata_folder: str, ratings_folder: str, target: Target
) -> list[LoadReport]:
    """Build movies_with_ratings from landing folders, validating each file independently.

    Unlike in refresh, an invalid file does not fail the job: it goes to the ``quarantine`` table.
    """
    spark = target.spark
    with scratch_scope(spark), target.transaction() as txn:
        with side_by_side(spark) as submit:
            futures = [
                submit(read_array_files, spark, wiki_folder),
                submit(lambda: MetadataFolderReader(spark, metadata_folder).parse()),
                submit(lambda: RatingFolder(spark, ratings_folder).parse()),
            ]
        wiki_records, raw_metadata, ratings = (future.result() for future in futures)
        metadata = deliveries.delivered_metadata(raw_metadata.rows)
        films = deliveries.delivered_movies(wiki_records.rows, metadata.rows)
        txn.replace(
            "movies_with_ratings", movies.with_rating_counts(films, ratings.rows)
        )
        rejects = quarantine(
            wiki_files=wiki_records,
            metadata_files=raw_metadata,
            metadata_types=metadata,
            rating_files=ratings,
        )
        txn.replace("quarantine", rejects)
    return txn.reports
