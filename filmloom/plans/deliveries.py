"""Validate incremental source file deliveries and build movies from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    nullif,
    sha2,
    struct,
    when,
)

from filmloom.operators.checked import Checked
from filmloom.operators.skew import lookup_join
from filmloom.plans import movies, wiki
from filmloom.plans.metadata import check_metadata


def count_items_per_file(parsed: Checked, file_key: str) -> DataFrame:
    """Count valid and quarantined items per file, with any file-level rejection reason.

    Files with no items are omitted.
    """
    is_file_level = isnull(parsed.place[-1])
    return parsed.items.groupBy(file_key).agg(
        count_if(isnull("problem")).alias("n_good"),
        count(when(~is_file_level, col("problem"))).alias("n_set_aside"),
        F.max(when(is_file_level, col("problem"))).alias("rejection"),
    )


def validate_files(files: DataFrame, parsed: Checked) -> DataFrame:
    """Report each file's validation status, item counts and any earlier file it duplicates.

    ``parsed`` is the reader's output for ``files``. ``rejection`` gives the reason a file failed.
    """
    item_counts = count_items_per_file(parsed, "file_no")
    # Compare files by digest to avoid shuffling their contents.
    digest = concat(sha2("file_text", 256), "file_name").alias("digest")
    file_digests = files.select("file_no", "file_name", digest)
    originals = file_digests.groupBy("digest").agg(F.min("file_no").alias("original"))
    return (
        lookup_join(file_digests, originals, "digest", spread_by=["file_no"])
        .join(item_counts, "file_no", "left")
        .fillna(0, ["n_good", "n_set_aside"])
        .select(
            "file_no",
            "file_name",
            isnull("rejection").alias("accepted"),
            "n_good",
            "n_set_aside",
            nullif("original", "file_no").alias("resent_of"),
            "rejection",
        )
    )


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add a row_no that orders parsed metadata rows by file, then by position in the file."""
    return rows.withColumn("row_no", struct("file_no", "file_name", "row_in_file"))


def delivered_metadata(rows: DataFrame) -> Checked:
    """Cast and validate the rows of parsed metadata files."""
    return check_metadata(with_row_numbers(rows))


def delivered_film_records(elements: DataFrame) -> DataFrame:
    """Select films from parsed wiki files, with a record_no that sorts by file, then position."""
    record_no = struct("file_no", "file_name", "element_no")
    return wiki.select_films(elements.withColumn("record_no", record_no))


def delivered_movies(elements: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reconcile the records of parsed wiki files with typed metadata rows."""
    films = wiki.clean_films(delivered_film_records(elements))
    return movies.reconcile_movies(movies.join_sources(films, metadata))
