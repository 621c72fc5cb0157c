"""Schema definitions for the source tables and the movies table."""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The string columns of the metadata catalogue, in CSV header order.
METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# The columns of the published movies table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

WIKI_RECORDS = (
    StructType().add("record_no", LongType()).add("record_json", StringType())
)

FILM_METADATA = StructType(
    [StructField("row_no", LongType())]
    + [StructField(name, StringType()) for name in METADATA_COLUMNS]
)

RATINGS = (
    StructType()
    .add("user_id", LongType())
    .add("movie_id", LongType())
    .add("rating", DoubleType())
    .add("epoch_seconds", LongType())
)

DELIVERED_FILES = (
    StructType()
    .add("file_no", LongType())
    .add("file_name", StringType())
    .add("file_text", StringType())
)

SOURCE_TABLES = {
    "wiki_records": WIKI_RECORDS,
    "film_metadata": FILM_METADATA,
    "ratings": RATINGS,
    "wiki_files": DELIVERED_FILES,
    "metadata_files": DELIVERED_FILES,
    "rating_files": DELIVERED_FILES,
}


class SchemaError(ValueError):
    """Raised when data is missing required columns or does not match the target table's schema."""


def quoted(name: str) -> str:
    """Quote and escape a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a SchemaError listing any required columns that are missing from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )
