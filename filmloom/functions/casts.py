"""Strict string casts. Spark's built-in casts also accept "1d", "Infinity" or "1995-7"."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# Tokens that CSV producers use for missing values, in addition to the empty string.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace empty strings and the given tokens with null."""
    return when(~text.isin("", *tokens), text)


@dataclass(frozen=True)
class TextType:
    """An SQL type, the regex its input must match, and an SQL predicate on the cast value."""

    sql_type: str
    pattern: str
    value_check: str = "true"

    def fits(self, column: str) -> Column:
        """Check whether the column can be cast, ignoring surrounding spaces; null if it is null."""
        value_predicate = self.value_check.format(
            f"try_cast(`{column}` AS {self.sql_type})"
        )
        matches_pattern = rf"`{column}` RLIKE r'\A *(?:{self.pattern}) *\z'"
        return expr(f"{matches_pattern} AND (`{column}` IS NULL OR {value_predicate})")


INTEGER = TextType("bigint", r"[+-]?\d{1,18}+")
DECIMAL = TextType(
    "double",
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "abs({}) < double('Infinity')",
)
ISO_DATE = TextType("date", r"(?!0000)\d{4}-\d\d-\d\d", "{} IS NOT NULL")
