"""Read files that each contain one JSON array of records, without parsing it as a single value.

Both readers number a file's elements from 1 in element_no and reject those that are not objects.
A file that is not exactly one complete array is rejected entirely, as a single row with a null
element_no.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.functions import cells
from filmloom.operators.checked import Checked
from filmloom.sources.folders import (
    UNREADABLE_NAME_REASON,
    SplitFolderReader,
    has_unreadable_name,
    unaccounted_bytes,
)
from filmloom.sources.json_records import with_parsed
from filmloom.workspace import stage

# Pickle this module's functions by value, so executors do not need filmloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_AN_ARRAY = "not one complete JSON array"

_POSITION_COLUMNS = ("file_no", "file_name", "element_no")
_ROWS_AT_A_TIME = 1_024
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_OPENING, _COMMA, _CLOSING = (
    re.compile(f"{_WHITESPACE_PATTERN}\\{token}{_WHITESPACE_PATTERN}")
    for token in "[,]"
)
_STRUCTURAL_BYTE_TABLE = bytes(byte if byte in b'"[]{},' else 0 for byte in range(256))
_CHUNK_STATS_TYPE = pa.struct(dict.fromkeys(["rise", "level", "commas"], pa.int64()))
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "data": pa.binary(),
        "readings": pa.list_(_CHUNK_STATS_TYPE),
    }
    | dict.fromkeys(["file_size", "split", "place", "n_bytes", "quotes"], pa.int64())
)


def parse_array_files(files: DataFrame) -> Checked:
    """Parse JSON arrays from a DataFrame with one ``file_text`` row per file."""

    def split_arrays(batches):
        for file in (row for batch in batches for row in batch.to_struct_array()):
            file_no, file_name, text = (value.as_py() for value in file.values())
            spans = _element_spans(text or "")
            numbered_spans = iter(
                [(None, slice(None))] if spans is None else enumerate(spans, 1)
            )
            while span_batch := list(islice(numbered_spans, _ROWS_AT_A_TIME)):
                yield pa.record_batch(
                    {
                        "file_no": pa.array([file_no] * len(span_batch), pa.int64()),
                        "file_name": pa.array(
                            [file_name] * len(span_batch), pa.string()
                        ),
                        "element_no": pa.array(
                            [position for position, _ in span_batch], pa.int64()
                        ),
                        "raw_text": [(text or "")[span] for _, span in span_batch],
                    }
                )

    schema = "file_no bigint, file_name string, element_no bigint, raw_text string"
    elements_df = files.select("file_no", "file_name", "file_text").mapInArrow(
        split_arrays, schema
    )
    return Checked(_with_parsed_records(elements_df), _POSITION_COLUMNS)


def read_array_files(spark: SparkSession, source: str | pa.Table) -> Checked:
    """Read a file, directory or batch of listed files in one pass, splitting files across tasks.

    A task cannot know whether its chunk starts inside a string, so it computes chunk statistics
    for both cases. Running sums over them resolve the initial state and identify the commas that
    separate elements. A file is a valid array if and only if every span delimited by those commas
    and its outer brackets is valid JSON.

    Compressed files are decompressed based on their extension. In those files, a byte-order mark
    or one extra brace after the array is not detected; neither affects any record.
    """
    reader = SplitFolderReader(spark, source, "}")
    segments_df = reader.pieces().withColumn("value", col("value").cast("binary"))
    chunks_df = stage(
        segments_df.mapInArrow(_scan_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    located_df = chunks_df.select("place", "data").join(
        _locate_chunks(chunks_df), "place"
    )
    elements_df = (
        Checked(_with_parsed_records(_assemble_elements(located_df)), _POSITION_COLUMNS)
        .stored()
        .items
    )

    @arrow_udf("boolean")
    def is_json(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            _element_spans(f"[{text}]") or () for text in texts.to_pylist()
        )
        return pa.array([len(spans) == 1 for spans in spans_per_text], pa.bool_())

    unparsed_df = elements_df.filter("problem IS NOT NULL AND NOT is_void")
    malformed_df = unparsed_df.filter(~is_json("raw_text")).union(
        elements_df.filter("NOT is_framed")
    )
    malformed_df = malformed_df.select("file_name").distinct()
    valid_files_df = elements_df.filter("element_no = 1").join(
        malformed_df, "file_name", "left_anti"
    )
    reject_reason = when(has_unreadable_name(), UNREADABLE_NAME_REASON).when(
        isnull("is_framed"), NOT_AN_ARRAY
    )
    files_df = reader.files.join(valid_files_df, "file_name", "left")
    files_df = stage(
        files_df.select("file_no", "file_name", reject_reason.alias("problem"))
    )

    records_df = elements_df.filter("NOT is_void").join(
        files_df.filter("problem IS NULL").drop("problem"), "file_name"
    )
    records_df = records_df.select(*_POSITION_COLUMNS, "record", "problem", "raw_text")
    rejected_files_df = files_df.filter("problem IS NOT NULL")
    return Checked(
        records_df.unionByName(rejected_files_df, allowMissingColumns=True),
        _POSITION_COLUMNS,
    )


def _with_parsed_records(elements_df: DataFrame) -> DataFrame:
    is_rejected_file = isnull("element_no")
    text = when(~is_rejected_file, col("raw_text"))
    reject_reason = when(is_rejected_file, NOT_AN_ARRAY).when(
        isnull("record"), "element is not a JSON object"
    )
    return with_parsed(elements_df, text, "record", cells.RECORD_TYPE).withColumn(
        "problem", reject_reason
    )


def _element_spans(text: str) -> list[slice] | None:
    """Return a slice for each element, or None if the text is not exactly one JSON array."""
    # Keep numbers as strings to allow any length; int() rejects NaN and the infinities.
    decoder = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=int)
    spans, delimiter = [], _OPENING.match(text)
    if not delimiter or _CLOSING.fullmatch(text, delimiter.end()):
        return spans if delimiter else None
    while delimiter:
        try:
            spans.append(
                slice(delimiter.end(), decoder.raw_decode(text, delimiter.end())[1])
            )
        except (ValueError, RecursionError):
            return None
        delimiter = _COMMA.match(text, spans[-1].stop)
    return spans if _CLOSING.fullmatch(text, spans[-1].stop) else None


def _scan_chunk_structure(
    data: bytes, starts_in_string: int
) -> tuple[int, int, int, np.ndarray]:
    """Return the quote count, net depth change, and depth and offsets of the outermost commas."""
    tokens = np.frombuffer(
        re.sub(rb'\\[\\"]', b"  ", data).translate(_STRUCTURAL_BYTE_TABLE), np.uint8
    )
    offsets = np.flatnonzero(tokens)
    is_quote = tokens[offsets] == ord('"')
    offsets = offsets[np.cumsum(is_quote) % 2 == starts_in_string]
    tokens = tokens[offsets]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
        tokens, list(b"]}")
    )
    comma_offsets = offsets[tokens == ord(",")]
    depths = np.cumsum(depth_deltas)[tokens == ord(",")]
    min_depth = int(depths.min()) if len(depths) else 0
    return (
        int(is_quote.sum()),
        int(depth_deltas.sum()),
        min_depth,
        comma_offsets[depths == min_depth],
    )


def _scan_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, segments in groupby(
            zip(*batch.to_pydict().values()), lambda segment: segment[:3]
        ):
            while chunk_segments := list(islice(segments, _ROWS_AT_A_TIME)):
                data = b"".join(segment[-1] + b"}" for segment in chunk_segments)
                stats = [_scan_chunk_structure(data, in_string) for in_string in (0, 1)]
                chunk = dict(zip(batch.schema.names[:-1], chunk_segments[0]))
                chunk |= {"data": data, "n_bytes": len(data), "quotes": stats[0][0]}
                chunk["readings"] = [
                    {
                        "rise": depth_delta,
                        "level": comma_depth,
                        "commas": len(comma_offsets),
                    }
                    for _, depth_delta, comma_depth, comma_offsets in stats
                ]
                yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _locate_chunks(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state, first element number and count of new elements."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("split", "place")

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(running_window) - col(column)

    is_top_level = sum_preceding("reading.rise") + col("reading.level") == 1
    return (
        chunks_df.withColumn("inside", (sum_preceding("quotes") % 2).cast("int"))
        .withColumn("reading", get("readings", "inside"))
        .withColumn("cuts", when(is_top_level, col("reading.commas")).otherwise(0))
        .select(
            *("place", "file_name", "inside", "cuts"),
            row_number().over(running_window).alias("chunk_no"),
            (sum_preceding("cuts") + 1).alias("element_no"),
            (F.sum("cuts").over(file_window) + 1).alias("n_elements"),
            # The file must not start with a byte-order mark or end with a brace.
            coalesce(unaccounted_bytes() == -1, lit(True)).alias("is_framed"),
        )
    )


def _assemble_elements(chunks_df: DataFrame) -> DataFrame:
    """Split chunks at top-level commas and concatenate each element's parts into ``raw_text``."""
    passthrough_columns = ["file_name", "n_elements", "is_framed", "chunk_no"]

    def split_chunks(batches):
        for chunk in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            [row] = chunk.to_pylist()
            comma_offsets = (
                _scan_chunk_structure(row["data"], row["inside"])[-1].tolist()
                if row["cuts"]
                else []
            )
            parts = [
                row["data"][a + 1 : b] for a, b in pairwise([-1, *comma_offsets, None])
            ]
            element_numbers = pa.array(row["element_no"] + np.arange(len(parts)))
            metadata = chunk.select(passthrough_columns).take([0] * len(parts))
            yield metadata.append_column("element_no", element_numbers).append_column(
                "data", pa.array(parts)
            )

    sorted_parts = sort_array(collect_list(struct("chunk_no", "data")))["data"]
    text = col("raw_text")
    is_first = col("element_no") == 1
    is_last = col("element_no") == col("n_elements")
    # The last chunk ends with a brace appended by _scan_chunks that is not in the file.
    opening = rf"\A{_WHITESPACE_PATTERN}\["
    closing = rf"\]{_WHITESPACE_PATTERN}\}}\z"
    has_brackets = (~is_first | text.rlike(opening)) & (~is_last | text.rlike(closing))

    def strip_bracket(pattern: str, condition: Column) -> Column:
        return when(condition, regexp_replace(text, pattern, "")).otherwise(text)

    return (
        chunks_df.mapInArrow(
            split_chunks,
            chunks_df.select(
                *passthrough_columns, "element_no", "data"
            ).schema.toNullable(),
        )
        .groupBy("file_name", "n_elements", "is_framed", "element_no")
        .agg(
            make_valid_utf8(array_join(sorted_parts.cast("array<string>"), "")).alias(
                "raw_text"
            )
        )
        .withColumn("is_framed", col("is_framed") & has_brackets)
        .withColumn("raw_text", strip_bracket(opening, is_first))
        .withColumn("raw_text", strip_bracket(closing, is_last))
        .withColumn(
            "is_void", is_first & is_last & text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")
        )
    )
