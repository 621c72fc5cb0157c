"""A splittable reader for CSV files with line breaks in quoted fields.

A task cannot know whether its lines start inside a quoted field, so it records each chunk's final
quote state for both cases. A window over just those flags resolves every chunk's initial state.
Text that continues an unfinished row is then grouped with the chunk where that row began.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from filmloom.functions.csv_text import (
    count_quotes,
    has_unclosed_quote,
    first_row_length,
    split_rows,
)
from filmloom.sources.folders import with_split_positions, unaccounted_bytes
from filmloom.workspace import stage


def read_csv_rows(
    spark: SparkSession, path: str, lines_per_chunk: int = 1_024
) -> DataFrame:
    """Read CSV rows as ``raw_text``, with a ``row_no`` in file order and an ``is_header`` flag.

    Lines end in LF or CRLF, and empty lines between rows are skipped. The rows do not depend on
    the input splits or on ``lines_per_chunk``.
    """
    lines_df = with_split_positions(spark.read.text(path, lineSep="\n"))
    return (
        assemble_row_blocks(build_line_chunks(lines_df, lines_per_chunk))
        .select(
            "file_name", "block", posexplode_outer("rows").alias("place", "raw_text")
        )
        .filter("place IS NOT NULL")
        .select(
            struct(col("file_name").alias("path"), "block", "place").alias("row_no"),
            expr("block = 1 AND place = 0 AS is_header"),
            "raw_text",
        )
    )


def build_line_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Stage consecutive lines as ``text`` chunks, each with ``n_quotes`` and final quote states."""

    def concat_lines(batches):
        for batch in filter(len, batches):
            change_masks = (
                pc.not_equal(batch[c][1:], batch[c][:-1])
                for c in ("file_name", "split")
            )
            split_starts = np.flatnonzero(pc.or_(*change_masks)) + 1
            chunk_starts = np.union1d(
                split_starts, np.arange(0, len(batch), lines_per_chunk)
            )
            chunk_lines = pa.ListArray.from_arrays(
                np.append(chunk_starts, len(batch)), batch["value"]
            )
            first_rows = batch.drop_columns("value").take(chunk_starts)
            yield first_rows.append_column("value", pc.binary_join(chunk_lines, b""))

    terminated_df = lines_df.withColumn(
        "value", concat("value", lit("\n")).cast("binary")
    )
    chunks_df = terminated_df.mapInArrow(
        concat_lines, terminated_df.schema.toNullable()
    )
    text = col("text")
    quote_prefixed = concat(lit('"'), text)
    # A chunk without quotes preserves the quote state and cannot close a quoted field.
    has_quotes = text.contains('"')
    stats_columns = {
        "n_bytes": length("value"),
        "n_quotes": count_quotes(text),
        "from_outside": (has_quotes & has_unclosed_quote(text)).cast("int"),
        "from_inside": (~has_quotes | has_unclosed_quote(quote_prefixed)).cast("int"),
        "rest_of_row": when(has_quotes, first_row_length(quote_prefixed) - 1),
        "is_blank": text.rlike(r"\A(?:\r?\n)*+\z"),
    }
    decoded_df = chunks_df.withColumn(
        "text", make_valid_utf8(col("value").cast("string"))
    )
    return stage(decoded_df.withColumns(stats_columns).drop("value"))


def assemble_row_blocks(chunks_df: DataFrame, strict: bool = False) -> DataFrame:
    """Reassemble chunks into blocks of complete ``rows``, numbered from 1 per file in ``block``.

    If ``strict``, a byte-order mark and a CR at the end of the file are treated as data, and a file
    with an odd number of quotes produces no blocks.
    """
    text = col("text")
    stats_df = chunks_df.drop("text")
    if strict:
        file_window = Window.partitionBy("file_name")
        chunk_no = row_number().over(file_window.orderBy("split", "place"))
        flag_columns = {
            "is_marked": (chunk_no == 1) & unaccounted_bytes().isin(2, 3),
            "is_unended": (chunk_no == count("*").over(file_window))
            & unaccounted_bytes().isin(-1, 2),
            "is_paired": F.sum("n_quotes").over(file_window) % 2 == 0,
        }
        stats_df = stats_df.withColumns(flag_columns).filter("is_paired")
        stats_df = stats_df.withColumn(
            "is_blank", expr("is_blank AND is_marked IS NOT TRUE")
        )
        trimmed = when(col("is_unended"), left(text, length(text) - 1)).otherwise(text)
        text = concat_ws("", when(col("is_marked"), "\ufeff"), trimmed)

    boundary = coalesce("cut", length("text"))
    fragments = array(
        struct(col("earlier").alias("block"), left("text", boundary).alias("text")),
        struct(col("own").alias("block"), substr("text", boundary + 1).alias("text")),
    )
    sorted_fragments = sort_array(collect_list(struct("split", "place", "text")))[
        "text"
    ]
    return (
        chunks_df.select("place", "text")
        .join(_find_row_boundaries(stats_df), "place")
        .withColumn("text", text)
        .select("file_name", "split", "place", inline(fragments))
        .filter("text != ''")
        .groupBy("file_name", "block")
        .agg(split_rows(array_join(sorted_fragments, "")).alias("rows"))
    )


def _find_row_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Count the characters of each chunk that continue an ``earlier`` chunk's row (null means all).

    ``own`` numbers the chunks in which a row can begin, starting from 1 in each file.
    """
    running_window = Window.partitionBy("file_name").orderBy("split", "place")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    # A chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    toggle_count = F.sum((from_outside > from_inside).cast("int")).over(running_window)
    reset_state = when(from_outside == from_inside, from_outside + col("turns"))
    state = coalesce(
        last(reset_state, ignorenulls=True).over(running_window), lit(0)
    ) + col("turns")
    in_quotes = col("inside")
    has_row_start = when(in_quotes, isnotnull("rest_of_row")).otherwise(
        ~col("is_blank")
    )
    return (
        chunks_df.withColumn("turns", toggle_count)
        .withColumn("ends_inside", state % 2 == 1)
        .withColumn("inside", lag("ends_inside", default=False).over(running_window))
        .withColumn("own", count_if(has_row_start).over(running_window))
        .select(
            "*",
            (col("own") - has_row_start.cast("int")).alias("earlier"),
            when(in_quotes, col("rest_of_row")).otherwise(0).alias("cut"),
        )
    )
