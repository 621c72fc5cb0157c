"""Normalize titles and people's names, and extract names from the catalogue's serialized lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    transform,
    trim,
)

# Matches a single- or double-quoted name in a string such as [{'id': 101, 'name': 'Drama'}].
_QUOTED_NAME = r"""'name': ('[^']*'|"[^"]*")"""


def extract_names(list_text: Column) -> Column:
    """Extract names from a serialized list in order, including empty and duplicate names."""
    quoted_names = regexp_extract_all(list_text, lit(_QUOTED_NAME), 1)
    return transform(quoted_names, lambda name: substring(name, 2, length(name) - 2))


def extract_distinct_names(list_text: Column) -> Column:
    """Extract distinct non-empty names from a serialized list, in order of first occurrence."""
    return array_distinct(array_remove(extract_names(list_text), ""))


def credited_name(credit: Column) -> Column:
    """Strip citation markers and surrounding spaces from a credit."""
    return trim(regexp_replace(credit, r"\[[0-9]+\]", ""))


def letters_and_digits(text: Column) -> Column:
    """Lowercase the text and remove non-alphanumeric characters."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]", "")


def normalize_title(title: Column) -> Column:
    """Return the lowercase alphanumeric characters before any "(1999 film)" qualifier."""
    return letters_and_digits(substring_index(title, "(", 1))
