"""Named text formats and the regex dialect they use."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_substr


@dataclass(frozen=True)
class TextFormat:
    r"""A named regex pattern that can match anywhere in a string.

    ``\d`` matches an ASCII digit, ``\s`` matches any Unicode whitespace (scraped pages often
    contain non-breaking spaces), and LF is the only line terminator.
    """

    name: str
    pattern: str
    ignore_case: bool = False

    @property
    def regex(self) -> str:
        """The pattern as a Java regex, with scoped flags so it can be combined with others."""
        flags = "di" if self.ignore_case else "d"
        return f"(?{flags}:{self.pattern})".replace(r"\s", r"\p{IsWhite_Space}")

    def found_in(self, text: Column) -> Column:
        return text.rlike(self.regex)


def _build_alternation(formats: Sequence[TextFormat]) -> str:
    return "|".join(text_format.regex for text_format in formats)


def matches_any(text: Column, formats: Sequence[TextFormat]) -> Column:
    """Check whether the text contains a match for any of the formats."""
    return text.rlike(_build_alternation(formats))


def first_match(text: Column, formats: Sequence[TextFormat]) -> Column:
    """Return the leftmost match of any format, breaking ties by format order; null if none."""
    return regexp_substr(text, lit(_build_alternation(formats)))


def extract_group_or_null(text: Column, regex: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of an empty string.

    This matters before a cast: try_cast converts empty strings to null via an expensive exception.
    """
    return nullif(regexp_extract(text, regex, group), lit(""))
