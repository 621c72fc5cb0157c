"""Readers for incoming metadata CSV files that resolve columns from each file's own header.

Spark's CSV source applies one column order to all files in a scan. Upstream providers reorder, add
and rename columns between deliveries, so these files are parsed with column expressions instead.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from filmloom.functions.casts import null_if_missing
from filmloom.functions.csv_text import count_quotes, split_fields, split_rows, unquote
from filmloom.operators.checked import Checked
from filmloom.operators.reshape import with_column_no_pushdown
from filmloom.schemas import METADATA_COLUMNS
from filmloom.sources.csv_rows import build_line_chunks, assemble_row_blocks
from filmloom.sources.folders import (
    UNREADABLE_NAME_REASON,
    SplitFolderReader,
    has_unreadable_name,
)
from filmloom.workspace import stage

_POSITION_COLUMNS = ("file_no", "file_name", "row_in_file")


def parse_metadata_files(
    files: DataFrame, columns: Sequence[str] = METADATA_COLUMNS
) -> Checked:
    """Parse CSV files into the given string columns, with a 1-based row number in row_in_file.

    Short rows are padded with nulls and rows with extra fields are quarantined. A file with a
    missing column or unbalanced quotes is rejected entirely, as one record with a null row_in_file.
    """
    text = col("file_text")
    is_accepted = col("file_problem").isNull()
    with_rows = files.withColumn("rows", split_rows(text))
    file_info = with_rows.withColumns(
        {"first_row": get("rows", 0), "n_quotes": count_quotes(text)}
    )
    data_rows = F.slice("rows", 2, size("rows"))
    file_records = when(is_accepted, data_rows).otherwise(array(text))
    rows = (
        _with_layout(file_info, columns, is_unread=text.isNull())
        .select("*", posexplode(file_records).alias("index", "raw_text"))
        .withColumn("row_in_file", when(is_accepted, col("index") + 1).cast("bigint"))
    )
    return Checked(_extract_columns(rows, columns), _POSITION_COLUMNS)


class MetadataFolderReader(SplitFolderReader):
    """Reads a folder or batch of CSV files, each with its own header, in parallel splits."""

    def __init__(self, spark: SparkSession, source: str | pa.Table):
        super().__init__(spark, source, "\n")

    def parse(
        self, columns: Sequence[str] = METADATA_COLUMNS, lines_per_chunk: int = 1_024
    ) -> Checked:
        """Parse the files in a single scan, using the same rules as parse_metadata_files.

        Each file's column layout is replicated per row block so that the join does not shuffle a
        large file into a single task. For a rejected file, raw_text holds the header.
        """
        chunks = build_line_chunks(self.pieces(), lines_per_chunk)
        first_row = when(col("block") == 1, get("rows", 0))
        blocks = assemble_row_blocks(chunks, strict=True)
        blocks = stage(
            blocks.withColumns({"n_rows": size("rows"), "first_row": first_row})
        )

        running_window = Window.partitionBy("file_name").orderBy("block")
        rows_before = (F.sum("n_rows").over(running_window) - col("n_rows")).alias(
            "rows_before"
        )
        quote_counts = chunks.groupBy("file_name").agg(
            F.sum("n_quotes").alias("n_quotes")
        )
        headers = blocks.filter("block = 1").select("file_name", "first_row")
        file_info = self.files.join(quote_counts, "file_name", "left").join(
            headers, "file_name", "left"
        )
        layouts = stage(
            _with_layout(file_info, columns, is_unread=has_unreadable_name())
        )
        block_layouts = blocks.select("file_name", "block", rows_before).join(
            layouts.filter("file_problem IS NULL").drop("first_row"), "file_name"
        )

        rows = (
            blocks.join(block_layouts, ["file_name", "block"])
            .select("*", posexplode("rows").alias("index", "raw_text"))
            .withColumn("row_in_file", col("rows_before") + col("index"))
            .filter("row_in_file > 0")
        )
        rejected = layouts.filter("file_problem IS NOT NULL").selectExpr(
            "file_no", "file_name", "file_problem AS problem", "first_row AS raw_text"
        )
        records = _extract_columns(rows, columns).unionByName(
            rejected, allowMissingColumns=True
        )
        return Checked(records, _POSITION_COLUMNS).stored()


def _with_layout(
    files: DataFrame, columns: Sequence[str], is_unread: Column
) -> DataFrame:
    """Add each file's column indices and rejection reason, using ``first_row`` and ``n_quotes``."""
    required = lit(list(columns))
    header = transform(split_fields(coalesce("first_row", lit(""))), unquote)
    missing = array_join(array_except(required, "header"), ", ")
    problem = (
        when(is_unread, UNREADABLE_NAME_REASON)
        .when(col("n_quotes") % 2 == 1, "odd number of double quotes")
        .otherwise(concat(lit("missing columns: "), nullif(missing, lit(""))))
    )
    indices = transform(
        required, lambda name: (array_position("header", name) - 1).cast("int")
    )
    layout = {"file_problem": problem, "width": size("header"), "places": indices}
    return files.withColumn("header", header).withColumns(layout).drop("header")


def _extract_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``raw_text`` into fields and select the columns by their indices in the file layout."""
    fields = when(isnull("file_problem"), split_fields(col("raw_text")))
    selected_fields = transform("places", lambda index: unquote(get("fields", index)))
    values = transform(selected_fields, lambda value: null_if_missing(value))
    row_problem = when(size("fields") > col("width"), "more fields than the header")
    parsed = struct(
        values.alias("values"), coalesce("file_problem", row_problem).alias("problem")
    )
    return with_column_no_pushdown(
        rows.withColumn("fields", fields), "parsed", parsed
    ).select(
        *_POSITION_COLUMNS,
        *(get("parsed.values", i).alias(name) for i, name in enumerate(columns)),
        "parsed.problem",
        "raw_text",
    )
