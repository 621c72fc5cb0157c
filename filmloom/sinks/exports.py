"""Export stored tables in their original source formats.

Used to share archived source data or replay it through the file ingestion jobs.
"""

import uuid
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    when,
)

from filmloom.filesystem import Location
from filmloom.schemas import METADATA_COLUMNS
from filmloom.sinks.single_file import write_single_file
from filmloom.sources.csv_tables import CSV_DIALECT
from filmloom.sources.json_records import parse_records
from filmloom.sources.rating_csv import HEADER, RATING_FIELDS
from filmloom.workspace import scratch_scope, stage

# Above this many subfolders, Spark uses parallel partition discovery with one task per subfolder.
_FILES_PER_LOT = 32


def export_deliveries(files: DataFrame, folder: str) -> None:
    """Export a table of delivered files, each to its own ``lot=<m>/file_no=<n>`` subfolder.

    On a mounted file system, tasks write the exact bytes directly, which is also much faster.
    Otherwise Spark's text writer is used, which always appends a line separator: a trailing LF or
    CR is reused as that separator, and any other file gains an LF, which all the formats tolerate.
    """
    if mounted_path := Location(files.sparkSession, folder).mounted_path:
        _export_in_tasks(files, Path(mounted_path))
    else:
        _export_with_text_writer(files, folder)


def _export_in_tasks(files: DataFrame, folder: Path) -> None:
    def write_files(batches):
        for batch in batches:
            for file_no, text in zip(batch["file_no"].to_pylist(), batch["file_text"]):
                output_dir = (
                    folder / f"lot={file_no // _FILES_PER_LOT}" / f"file_no={file_no}"
                )
                output_dir.mkdir(parents=True, exist_ok=True)
                # Write and rename so that a task retry replaces the earlier file atomically.
                temp_file = output_dir / f".draft-{uuid.uuid4().hex}"
                temp_file.write_bytes(text.as_buffer())
                temp_file.replace(output_dir / "delivery.txt")
            yield batch.select(["file_no"])

    folder.mkdir(parents=True)
    exported = files.select("file_no", "file_text").mapInArrow(
        write_files, "file_no bigint"
    )
    exported.write.format("noop").mode("overwrite").save()


def _export_with_text_writer(files: DataFrame, folder: str) -> None:
    text = col("file_text")
    lot = floor(col("file_no") / _FILES_PER_LOT).alias("lot")
    for sep, condition in (("\n", ~text.endswith("\r")), ("\r", text.endswith("\r"))):
        trimmed = when(text.endswith(sep), left(text, length(text) - 1)).otherwise(text)
        writer = files.filter(condition).select(lot, "file_no", trimmed).write
        writer = writer.mode("errorifexists" if sep == "\n" else "append")
        writer.partitionBy("lot", "file_no").text(folder, lineSep=sep)


def export_records(raw: DataFrame, folder: str) -> None:
    """Write records as JSON Lines, ordered by record_no within and across files."""
    # JSON allows tabs exactly where it allows line breaks, so this does not affect validity.
    single_line = regexp_replace("record_json", "[\r\n]", "\t")
    # The leading space stops readers from stripping a record's byte-order mark as the file's BOM.
    raw.orderBy("record_no").select(concat(lit(" "), single_line)).write.text(folder)


def export_record_array(raw: DataFrame, folder: str) -> None:
    """Write the JSON object records unchanged to one JSON array file, ordered by record_no."""
    objects = (
        parse_records(raw)
        .items.filter("problem IS NULL")
        .select("record_no", "raw_text")
    )
    with scratch_scope(raw.sparkSession):
        objects = stage(objects)
        is_first = col("record_no") == objects.agg(F.min("record_no")).scalar()
        line = concat(when(is_first, "").otherwise(","), "raw_text")
        lines = objects.orderBy("record_no").select(line)
        write_single_file(lines, f"{folder}/records.json", head="[\n", tail="]\n")


def export_table(df: DataFrame, folder: str) -> None:
    """Write a flat table as CSV files with a header. Nulls become empty fields."""
    has_string_columns = "string" in dict(df.dtypes).values()
    df.write.options(**CSV_DIALECT).csv(folder, quoteAll=has_string_columns)


def export_metadata(raw: DataFrame, folder: str) -> None:
    """Write the catalogue's text columns as CSV files with a header."""
    export_table(raw.select(*METADATA_COLUMNS), folder)


def export_ratings(ratings: DataFrame, folder: str) -> None:
    """Write ratings as CSV files with the source format's header."""
    columns = [col(name).alias(header_name) for header_name, name, _ in RATING_FIELDS]
    ratings.select(*columns).write.options(**CSV_DIALECT).csv(folder)


def export_rating_file(ratings: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write ratings as one CSV file with the source header, sorted by all fields, nulls first."""
    names = [name for _, name, _ in RATING_FIELDS]
    line = array_join(array(*(col(name).cast("string") for name in names)), ",", "")
    write_single_file(
        ratings.orderBy(*names).select(line), path, HEADER + line_end, "", line_end
    )
