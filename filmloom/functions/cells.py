"""Helpers for cells of schemaless records: variants holding a string, array, null or other value.

A missing key is SQL null, while a key set to JSON null is a variant null. Strings are detected
by casting to binary, the only cast that fails for all numbers, booleans, arrays and objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    is_variant_null,
    when,
)

RECORD_TYPE = "map<string,variant>"


def has_value(cell: Column) -> Column:
    """Check whether the key is present and its value is not JSON null."""
    return cell.isNotNull() & ~is_variant_null(cell)


def as_string(cell: Column) -> Column:
    """Return the cell's value if it is a string, otherwise null."""
    return cell.try_cast("binary").cast("string")


def _string_elements(cell: Column) -> Column:
    """Return an array cell's elements, replacing non-strings with null."""
    return cell.try_cast("array<binary>").cast("array<string>")


def is_list(cell: Column) -> Column:
    return cell.try_cast("array<variant>").isNotNull()


def kind(cell: Column) -> Column:
    """Classify the cell as 'string', 'list', 'other', or 'null' (JSON null or a missing key)."""
    return (
        when(as_string(cell).isNotNull(), "string")
        .when(is_list(cell), "list")
        .when(has_value(cell), "other")
        .otherwise("null")
    )


def as_string_array(cell: Column) -> Column:
    """Wrap a string in an array, or return an array's strings in order; null for other values."""
    string = as_string(cell)
    return when(string.isNotNull(), array(string)).otherwise(
        array_compact(_string_elements(cell))
    )


def flatten_to_string(cell: Column) -> Column:
    """Keep a string, or join an array's strings with spaces; empty for other non-null values."""
    return coalesce(
        as_string(cell),
        array_join(_string_elements(cell), " "),
        when(has_value(cell), ""),
    )
