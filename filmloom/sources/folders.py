"""List input directories as one row per file, and read file contents in splits.

``file_name`` is the file's full path. ``file_no`` is its arrival order, taken from a parent
directory named ``file_no=<n>`` or else from the trailing digits of its name, and defaults to 0.
Spark's scans skip empty files and names that start with an underscore, so each reader reconciles
its scan with a listing to ensure that every file is either read or rejected.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from filmloom.functions.patterns import extract_group_or_null
from filmloom.sources.listing import as_scan_path, list_files

UNREADABLE_NAME_REASON = "not read, because its name starts with an underscore"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# File extensions that Spark decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_NUMBERED_FOLDER = r"/file_no=(-?\d+)/[^/]+$"
_NUMBERED_NAME = r"(\d+)(?:\.[A-Za-z]+|\.bz2|\.lz4)*$"


def _file_id_columns(path: Column) -> list[Column]:
    # Mask percent-encoded characters such as %20 so their digits are not read as the file number.
    masked_path = regexp_replace(path, "%[0-9A-F]{2}", "_")
    candidates = [
        extract_group_or_null(masked_path, p).try_cast("bigint")
        for p in (_NUMBERED_FOLDER, _NUMBERED_NAME)
    ]
    return [coalesce(*candidates, lit(0)).alias("file_no"), path.alias("file_name")]


def has_unreadable_name() -> Column:
    return substring_index("file_name", "/", -1).startswith("_")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's file_no, file_name and n_bytes without opening it."""
    return list_files(spark, folder).select(*_file_id_columns(col("path")), "n_bytes")


def _read_binary_files(reader, folder: str, column: Column) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True)
    )
    return files_df.select(*_file_id_columns(col("_metadata.file_path")), column)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of small files, one row each. Files with unreadable names have null text."""
    skipped_df = list_folder(spark, folder).filter(
        has_unreadable_name() | (col("n_bytes") == 0)
    )
    skipped_df = skipped_df.select(
        "file_no", "file_name", when(~has_unreadable_name(), "")
    )
    text = make_valid_utf8(col("content").cast("string")).alias("file_text")
    return (
        _read_binary_files(spark.read, folder, text)
        .filter(~has_unreadable_name())
        .union(skipped_df)
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream list_folder rows as files arrive. Each micro-batch reads their contents in splits."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _read_binary_files(reader, folder, col("length").alias("n_bytes"))


class SplitFolderReader:
    """Read files of any size in parallel, as text segments delimited by a separator.

    ``source`` is a path or a batch of list_folder rows. With a batch, no other files are listed.
    """

    def __init__(self, spark: SparkSession, source: str | pa.Table, separator: str):
        if isinstance(source, str):
            # List first, so the scan includes every listed file even while new files arrive.
            self.files = list_folder(spark, source)
            paths = [source]
        else:
            self.files = spark.createDataFrame(source)
            paths = [as_scan_path(name) for name in source["file_name"].to_pylist()]
        self._scan = spark.read.text(paths, lineSep=separator, recursiveFileLookup=True)

    def pieces(self) -> DataFrame:
        """Return the text segments with the position columns from with_split_positions."""
        return with_split_positions(self._scan)


def with_split_positions(text_df: DataFrame) -> DataFrame:
    """Add file_name, file_size, ``split`` and ``place`` to each ``value`` of a text scan.

    ``place`` increments by one within a split. The scan strips a byte-order mark (BOM) and does not
    report whether a file ends with the separator. unaccounted_bytes detects both if each segment is
    counted with one separator: a BOM adds 3, and a missing trailing separator subtracts 1.
    """
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        "value",
    )


def unaccounted_bytes() -> Column:
    """Return the file size minus the total ``n_bytes`` of the file's segments.

    The result is null for a compressed file, whose size on disk does not reflect its text length.
    """
    size = when(~col("file_name").rlike(_COMPRESSED_FILE_PATTERN), col("file_size"))
    return size - F.sum("n_bytes").over(Window.partitionBy("file_name"))


def file_order() -> Column:
    """Return a sort key that orders a text or CSV scan by path, then by position in the file."""
    return struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
