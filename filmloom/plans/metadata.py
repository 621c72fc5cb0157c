"""Cast raw metadata rows to typed rows and report data quality issues.

Rows carry a unique ``row_no``, which may be of any type that sorts in file order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from filmloom.functions.casts import DECIMAL, ISO_DATE, INTEGER
from filmloom.operators.checked import Checked, conversion_failures, convert_columns
from filmloom.operators.profile import value_counts
from filmloom.operators.reshape import labelled_rows
from filmloom.operators.running import with_running_aggregates
from filmloom.schemas import METADATA_COLUMNS, require_columns

COLUMN_TYPES = {
    "id": INTEGER,
    "budget": INTEGER,
    "vote_count": INTEGER,
    "popularity": DECIMAL,
    "revenue": DECIMAL,
    "runtime": DECIMAL,
    "vote_average": DECIMAL,
    "release_date": ISO_DATE,
}
REQUIRED_COLUMNS = ("budget",)
CLEAN_COLUMNS = tuple(name for name in METADATA_COLUMNS if name != "adult")


def filter_non_adult(raw: DataFrame) -> DataFrame:
    """Keep rows whose adult flag is exactly 'False', which also drops split, misaligned rows."""
    require_columns(raw.columns, ("row_no", *METADATA_COLUMNS), "film metadata")
    return raw.filter("adult = 'False'").select("row_no", *CLEAN_COLUMNS)


def check_metadata(raw: DataFrame) -> Checked:
    """Cast the non-adult rows, quarantining those with a value that fails to cast."""
    typed = convert_columns(
        filter_non_adult(raw), "row_no", COLUMN_TYPES, REQUIRED_COLUMNS
    )
    cleaned_cols = {
        c: expr(f"IF({c} = '', NULL, {c})")
        for c in CLEAN_COLUMNS
        if c not in COLUMN_TYPES
    }
    cleaned_cols["video"] = col("video").eqNullSafe("True")
    return Checked(typed.items.withColumns(cleaned_cols), typed.place)


def clean_metadata(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed non-adult rows. With ``strict``, a cast failure raises BadInputError."""
    checked = check_metadata(raw)
    if strict:
        checked.require_all_good()
    return checked.rows


def cast_failures(raw: DataFrame) -> DataFrame:
    """Return every value that causes clean_metadata to reject a non-adult row."""
    return conversion_failures(
        filter_non_adult(raw), "row_no", COLUMN_TYPES, REQUIRED_COLUMNS
    )


def corrupt_rows(raw: DataFrame) -> DataFrame:
    """Return rows whose adult flag is neither 'True' nor 'False', which indicates a split row."""
    return raw.filter("adult IS NULL OR adult NOT IN ('True', 'False')")


def repair_split_rows(raw: DataFrame) -> DataFrame:
    """Reassemble rows that were split by an unquoted line break in the overview.

    The first fragment ends at the overview. The next row, identified by ``tail_row_no``, holds
    the remaining fields shifted into the leading columns.
    """
    split_index = METADATA_COLUMNS.index("overview")
    head_cols = METADATA_COLUMNS[:split_index]
    tail_cols = METADATA_COLUMNS[split_index + 1 :]
    heads = raw.filter(coalesce(*tail_cols).isNull()).select(
        "row_no", *head_cols, "overview"
    )
    tails = (
        corrupt_rows(raw)
        .filter(coalesce(*METADATA_COLUMNS[-split_index:]).isNull())
        .select("row_no", *METADATA_COLUMNS[:-split_index])
        .toDF("tail_row_no", "overview_end", *tail_cols)
    )
    # Row numbers may have gaps, so the previous row has to be looked up.
    adjacent = with_running_aggregates(
        raw.select("row_no"), [], ["row_no"], sums=[], maxima=["row_no"]
    )
    joined = tails.join(adjacent.toDF("tail_row_no", "row_no"), "tail_row_no").join(
        heads, "row_no"
    )
    overview = concat_ws("\n", "overview", "overview_end").alias("overview")
    return joined.select("row_no", "tail_row_no", *head_cols, overview, *tail_cols)


def flag_counts(raw: DataFrame) -> DataFrame:
    """Return value counts for the adult flag, and for the video flag in non-adult rows."""
    flags = {
        "adult": {"flag_value": col("adult")},
        "video": {"flag_value": when(col("adult") == "False", col("video"))},
    }
    values = raw.select(inline(labelled_rows("column_name", flags))).dropna()
    return value_counts(values, ["column_name"], "flag_value")


def duplicate_keys(metadata: DataFrame) -> DataFrame:
    """Report duplicate ids and imdb_ids in clean metadata, with their row and version counts."""
    kaggle_id = col("id").cast("string")
    imdb_id = col("imdb_id")
    keys = {
        "id": {"key_text": kaggle_id, "other_key": imdb_id},
        "imdb_id": {"key_text": imdb_id, "other_key": kaggle_id},
    }
    # Compare rows by digest to avoid shuffling the overview text.
    digest = unhex(sha2(to_json(struct(*_comparable_columns(metadata))), 256))
    versions = (
        metadata.select("row_no", "id", "imdb_id", digest.alias("digest"))
        .select("row_no", "digest", inline(labelled_rows("key_name", keys)))
        .filter("key_text IS NOT NULL")
        .groupBy("key_name", "key_text", "other_key", "digest")
        .agg(count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    return (
        versions.groupBy("key_name", "key_text")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            count_distinct("other_key").alias("n_other_keys"),
            F.min("row_no").alias("first_row_no"),
        )
        .filter("n_rows > 1")
    )


def _comparable_columns(metadata: DataFrame) -> list:
    """Return the clean columns, adding zero to doubles so that -0.0 serializes as 0.0."""
    dtypes = dict(metadata.dtypes)
    return [
        (col(c) + 0.0).alias(c) if dtypes[c] == "double" else c for c in CLEAN_COLUMNS
    ]
