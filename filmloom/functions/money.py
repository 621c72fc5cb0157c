"""Parse dollar amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from filmloom.functions.patterns import TextFormat

# Infobox patterns for amounts ("$21.5 million", "$12,345,678"), ranges and citation markers.
MONEY_FORMATS = (
    TextFormat("WORD", r"\$\s*\d+\.?\d*\s*[mb]illi?on", ignore_case=True),
    TextFormat(
        "DIGITS", r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)", ignore_case=True
    ),
)
RANGE_START = TextFormat("RANGE_START", r"\$.*[-—–](?![a-z])")
CITATION = TextFormat("CITATION", r"\[\d+\]\s*")


def collapse_ranges(text: Column) -> Column:
    """Keep the upper end of a range: "$10–12 million" becomes "$12 million"."""
    return regexp_replace(text, RANGE_START.regex, r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as "[3]" and the whitespace after them."""
    return regexp_replace(text, CITATION.regex, "")


def dollars(amount_text: Column) -> Column:
    """Parse a MONEY_FORMATS match. A dot is the decimal point, so multiple dots yield null."""
    number = regexp_replace(amount_text, "[^0-9.]", "").try_cast("double")
    multiplier = when(amount_text.rlike("[mM]"), 1e6).when(
        amount_text.rlike("[bB]"), 1e9
    )
    return number * multiplier.otherwise(1.0)
