"""Read a table from a CSV file, or from a directory of CSV files with the same header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    isnotnull,
    isnull,
    lit,
    nanvl,
    raise_error,
    size,
    struct,
    to_csv,
    transform,
    when,
)

from filmloom.functions.casts import MISSING_TOKENS, null_if_missing
from filmloom.functions.csv_text import split_fields, unquote
from filmloom.operators.checked import Checked
from filmloom.operators.profile import infer_types
from filmloom.operators.reshape import with_column_no_pushdown
from filmloom.schemas import SchemaError, quoted, require_columns
from filmloom.sources.csv_rows import read_csv_rows
from filmloom.sources.folders import file_order

# Quotes are escaped by doubling them, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, the parser defaults to the NUL character and drops it from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COLUMN = "_unread_row"
_RESERVED_COLUMNS = (
    "row_no",
    "problem",
    "raw_text",
    "_fields",
    "_metadata",
    _CORRUPT_RECORD_COLUMN,
)


def read_csv_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multiline: bool | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> Checked:
    """Read the columns declared in ``types`` by header name, with a ``row_no`` in file order.

    A missing path or column raises immediately. Short rows are padded with nulls; rows with extra
    fields or a value of the wrong type are rejected. Enable ``multiline`` only if quoted fields
    contain line breaks: such files are still split across tasks, but are read eagerly and require
    a shuffle.

    Without ``types``, every column is read and inferred as the first of boolean, bigint, double and
    date that fits all its values, falling back to string. Inference does not sample, so a single
    outlier widens its column and no row is rejected for its type. Multiline fields are then assumed
    unless ``multiline`` is False, and empty, duplicate or reserved column names are suffixed with
    their position.
    """
    if types is None:
        return _with_inferred_types(
            _read_as_strings(spark, path, multiline, missing_tokens).stored()
        )
    header = (
        spark.read.options(**CSV_DIALECT, multiLine=bool(multiline)).csv(path).columns
    )
    require_columns(header, types, path)
    if multiline:
        raw_df = _scan_rows(spark, path, header, types, spelled=list(types))
    else:
        raw_df = _scan_lines(spark, path, header, types)
    return _validate_rows(raw_df, header, types, missing_tokens)


def _read_as_strings(
    spark: SparkSession,
    path: str,
    multiline: bool | None,
    missing_tokens: Sequence[str],
) -> Checked:
    first_row = (
        spark.read.options(**CSV_DIALECT)
        .csv(path, header=False, multiLine=True)
        .first()
    )
    if first_row is None:
        raise SchemaError(f"{path} has no header")
    raw_header = [name or "" for name in first_row]
    used_names = set(_RESERVED_COLUMNS)
    header = []
    for position, name in enumerate(raw_header, 1):
        while not name or name.lower() in used_names:
            name = f"{name or 'column'}_{position}"
        used_names.add(name.lower())
        header.append(name)

    types = dict.fromkeys(header, "string")
    if multiline is False and header == raw_header:
        raw_df = _scan_lines(spark, path, header, types)
    else:
        raw_df = _scan_rows(spark, path, header, types, raw_header)
    return _validate_rows(raw_df, header, types, missing_tokens)


def _with_inferred_types(untyped: Checked) -> Checked:
    names = untyped.rows.drop(*untyped.place).columns
    positional_df = untyped.rows.select(
        *(col(quoted(c)).alias(str(i)) for i, c in enumerate(names))
    )
    inferred_df = infer_types(positional_df, positional_df.columns).select(
        "column_name", "inferred_type"
    )
    types = {names[int(i)]: sql_type for i, sql_type in inferred_df.collect()}
    casts = {
        name: col(quoted(name)).try_cast(sql_type) for name, sql_type in types.items()
    }
    return Checked(untyped.items.withColumns(casts), untyped.place)


def _validate_rows(
    raw_df: DataFrame,
    header: list[str],
    types: Mapping[str, str],
    missing_tokens: Sequence[str],
) -> Checked:
    # Spark parses well-formed rows itself. The few it marks as corrupt, including harmless cases
    # such as short rows and "NA" for a number, are re-split and validated field by field.
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    fields = transform(split_fields(corrupt_record), unquote)
    fields = transform(fields, lambda field: null_if_missing(field, missing_tokens))
    has_extra_fields = size("_fields") > len(header)
    reject_reason = when(corrupt_record.isNull(), None).when(
        has_extra_fields, "more fields than the header"
    )
    values = []
    for name, sql_type in types.items():
        value, field = col(quoted(name)), get("_fields", header.index(name))
        if sql_type == "string":
            value = when(
                corrupt_record.isNull(), null_if_missing(value, missing_tokens)
            ).otherwise(field)
        else:
            value = coalesce(value, field.try_cast(sql_type))
            reject_reason = reject_reason.when(
                field.isNotNull() & value.isNull(), f"malformed {name}"
            )
        if sql_type == "double" and "NaN" in missing_tokens:
            value = nanvl(value, lit(None))
        values.append(value.alias(name))
    # Spark disallows scanning only the corrupt record column, so reference the data columns too.
    raw_text = coalesce(corrupt_record, to_csv(struct(*map(quoted, types))))
    validated_df = raw_df.withColumn("_fields", fields).select(
        "row_no", *values, reject_reason.alias("problem"), raw_text.alias("raw_text")
    )
    return Checked(validated_df, ["row_no"])


def _scan_lines(
    spark: SparkSession, path: str, header: list[str], types: Mapping[str, str]
) -> DataFrame:
    raw_df = spark.read.options(**CSV_DIALECT, columnPruning=False).csv(
        path,
        _row_schema(header, types),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    return raw_df.withColumn("row_no", file_order())


def _scan_rows(
    spark: SparkSession,
    path: str,
    header: list[str],
    types: Mapping[str, str],
    spelled: list[str],
) -> DataFrame:
    """Scan multiline CSV, failing if a header lacks the ``spelled`` names at their positions."""
    header_fields = transform(split_fields(col("raw_text")), unquote)
    actual_names = array(*(get(header_fields, header.index(name)) for name in types))
    header_error = raise_error(concat(lit("the header differs in "), "row_no.path"))
    is_data = when(~col("is_header"), True).when(actual_names == lit(spelled), False)
    rows_df = read_csv_rows(spark, path).filter(is_data.otherwise(header_error))

    text = col("raw_text")
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    # from_csv would treat U+FFFF as a line terminator.
    parsed_row = when(
        ~text.contains("\uffff"), from_csv(text, _row_schema(header, types), options)
    )
    corrupt_record = when(
        isnull("row") | isnotnull(col("row")[_CORRUPT_RECORD_COLUMN]), text
    ).alias(_CORRUPT_RECORD_COLUMN)
    values = (col("row")[name].alias(name) for name in types)
    return with_column_no_pushdown(rows_df, "row", parsed_row).select(
        "row_no", *values, corrupt_record
    )


def _row_schema(header: list[str], types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(c)} {types.get(c, 'string')}"
        for c in (*header, _CORRUPT_RECORD_COLUMN)
    )
