"""Parse CSV in a string column. Quoted fields may contain commas, newlines and doubled quotes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_ROW = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_rows(text: Column) -> Column:
    """Split CSV text with LF or CRLF line endings into rows, dropping empty ones."""
    return array_remove(regexp_extract_all(text, lit(_ROW), 1), "")


def count_quotes(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))


def has_unclosed_quote(lines: Column) -> Column:
    """Check whether complete lines, starting at a row boundary, end inside a quoted field."""
    return lines.rlike(rf'\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+"')


def first_row_length(lines: Column) -> Column:
    """Return the first row's character count, including its line ending; null if incomplete."""
    row_pattern = rf"\A(?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD}\r?\n"
    return length(regexp_substr(lines, lit(row_pattern)))


def split_fields(row: Column) -> Column:
    """Split a row into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), row), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
