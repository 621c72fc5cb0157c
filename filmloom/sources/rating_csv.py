"""Readers for incoming rating files: unquoted CSV with a fixed header."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    get,
    isnotnull,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    nanvl,
    nullif,
    octet_length,
    posexplode_outer,
    replace,
    row_number,
    size,
    split,
    split_part,
    when,
)

from filmloom.functions.casts import DECIMAL, MISSING_TOKENS, INTEGER
from filmloom.operators.checked import Checked
from filmloom.sources.folders import (
    UNREADABLE_NAME_REASON,
    SplitFolderReader,
    has_unreadable_name,
    unaccounted_bytes,
)
from filmloom.workspace import stage

# The declared schema of a line: (header name, column name, type) for each field.
RATING_FIELDS = (
    ("userId", "user_id", INTEGER),
    ("movieId", "movie_id", INTEGER),
    ("rating", "rating", DECIMAL),
    ("timestamp", "epoch_seconds", INTEGER),
)
HEADER_NAMES = [header_name for header_name, _, _ in RATING_FIELDS]
HEADER = ",".join(HEADER_NAMES)

_VALUE_COLUMNS = [name for _, name, _ in RATING_FIELDS]
_MALFORMED_REASON = "not four numeric fields"
_POSITION_COLUMNS = ("file_no", "file_name", "line_no")
_VALID_LINE_PATTERN = ",".join(
    f"(?: *{text_type.pattern} *|{'|'.join(MISSING_TOKENS)}|)"
    for _, _, text_type in RATING_FIELDS
)


def _header_problem(first_line: Column) -> Column:
    missing = array_join(array_except(lit(HEADER_NAMES), split(first_line, ",")), ", ")
    return when(missing != "", concat(lit("missing columns: "), missing)).when(
        first_line != HEADER, f"header is not exactly {HEADER}"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_text`` into typed columns and set ``problem`` for malformed lines."""
    line = col("raw_text")
    values = {
        name: nullif(get("fields", i), lit("")).try_cast(text_type.sql_type)
        for i, (_, name, text_type) in enumerate(RATING_FIELDS)
    }
    values["rating"] = nanvl(values["rating"], lit(None))
    # Overflow to infinity requires an exponent or hundreds of digits, so most lines skip the check.
    may_overflow = line.contains("e") | line.contains("E") | (octet_length(line) > 300)
    score = split_part(line, lit(","), lit(3)).try_cast("double")
    overflows = may_overflow & (F.abs(score) == float("inf"))
    problem = when(
        ~line.rlike(rf"\A{_VALID_LINE_PATTERN}\z") | overflows, _MALFORMED_REASON
    )
    with_fields = lines.withColumn("fields", split(line, ","))
    return with_fields.withColumns(values | {"problem": problem})


def _split_files_into_lines(files: DataFrame) -> DataFrame:
    is_accepted = col("file_problem").isNull()
    data_lines = F.slice("lines", 2, size("lines"))
    return (
        files.withColumn(
            "lines", split(replace("file_text", lit("\r\n"), lit("\n")), "\n")
        )
        .withColumn("file_problem", _header_problem(get("lines", 0)))
        .withColumn(
            "lines", when(is_accepted, data_lines).otherwise(array("file_text"))
        )
        .select("*", posexplode_outer("lines").alias("index", "raw_text"))
        .withColumn("line_no", when(is_accepted, col("index") + 2).cast("bigint"))
        .select(*_POSITION_COLUMNS, "file_problem", "raw_text")
    )


def parse_rating_files(files: DataFrame) -> Checked:
    """Parse files into typed ratings with their line_no, without further cleaning.

    A line is quarantined unless it has four fields, each numeric or missing. A file with an
    unexpected header is rejected entirely, as one record with a null line_no.
    """
    lines = _split_files_into_lines(files).filter(
        "raw_text != '' OR file_problem IS NOT NULL"
    )
    problem = coalesce("file_problem", "problem").alias("problem")
    return Checked(
        _parse_lines(lines).select(
            *_POSITION_COLUMNS, *_VALUE_COLUMNS, problem, "raw_text"
        ),
        _POSITION_COLUMNS,
    )


class RatingFolder(SplitFolderReader):
    """Reads a folder or batch of rating files in splits, regardless of file size."""

    def __init__(self, spark: SparkSession, source: str | pa.Table):
        super().__init__(spark, source, "\n")

    def parse(self) -> Checked:
        """Parse the files in a single scan, using the same rules as parse_rating_files.

        For a rejected file, raw_text holds the header.
        """
        text = col("text")
        lines = self.pieces().withColumn("text", make_valid_utf8("value"))
        lines = stage(
            _parse_lines(
                lines.withColumn("raw_text", _strip_line_ending(text, lit(False)))
            ).select(
                *(
                    "file_name",
                    "file_size",
                    "split",
                    "place",
                    *_VALUE_COLUMNS,
                    "problem",
                ),
                (octet_length("value") + 1).alias("n_bytes"),
                when(isnotnull("problem") | text.endswith("\r"), text).alias("text"),
            )
        )
        splits = stage(_describe_splits(lines, self.files))

        is_unterminated = col("line_no").eqNullSafe(col("unended_line"))
        trailing_cr_problem = when(
            is_unterminated & text.endswith("\r"), _MALFORMED_REASON
        )
        records = (
            lines.join(splits.filter("file_problem IS NULL"), ["file_name", "split"])
            .withColumn("line_no", col("place") + col("place_to_line"))
            .withColumn("raw_text", _strip_line_ending(text, is_unterminated))
            .withColumn("problem", coalesce("problem", trailing_cr_problem))
            .filter("line_no > 1 AND raw_text IS DISTINCT FROM ''")
            .select(*_POSITION_COLUMNS, *_VALUE_COLUMNS, "problem", "raw_text")
        )
        rejected = splits.filter("file_problem IS NOT NULL AND is_first").selectExpr(
            "file_no", "file_name", "file_problem AS problem", "header AS raw_text"
        )
        return Checked(
            records.unionByName(rejected, allowMissingColumns=True), _POSITION_COLUMNS
        )


def _strip_line_ending(text: Column, is_unterminated: Column) -> Column:
    """Strip the CR of a CRLF line ending. A bare CR at end of file is kept as part of the line."""
    stripped = left(text, length(text) - 1)
    return when(text.endswith("\r") & ~is_unterminated, stripped).otherwise(text)


def _describe_splits(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each split's line offset, its file's rejection reason and which line lacks an LF."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("split")
    bom = when(unaccounted_bytes().isin(2, 3), "\ufeff")
    splits = lines.groupBy("file_name", "file_size", "split").agg(
        count("*").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("place").alias("last_place"),
        min_by("text", "place").alias("text"),
    )
    splits = splits.select(
        "file_name",
        "split",
        (F.sum("n_lines").over(running_window) - col("last_place")).alias(
            "place_to_line"
        ),
        when(unaccounted_bytes().isin(-1, 2), F.sum("n_lines").over(file_window)).alias(
            "unended_line"
        ),
        concat_ws("", bom, first("text").over(running_window)).alias("header"),
        (row_number().over(running_window) == 1).alias("is_first"),
    )
    header = col("header")
    problem = when(has_unreadable_name(), UNREADABLE_NAME_REASON).otherwise(
        _header_problem(header)
    )
    return (
        files.drop("n_bytes")
        .join(splits, "file_name", "left")
        .fillna({"header": "", "is_first": True})
        .withColumn(
            "header", _strip_line_ending(header, col("unended_line").eqNullSafe(1))
        )
        .withColumn("file_problem", problem)
    )
