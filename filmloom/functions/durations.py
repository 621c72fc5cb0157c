"""Parse running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from filmloom.functions.patterns import TextFormat, extract_group_or_null

# A running time: hours with optional minutes ("1 hr 42"), or minutes only ("102 min").
DURATION = TextFormat("DURATION", r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m")
# Minutes-only formats, used to profile how consistently the values are formatted.
MINUTE_FORMATS = (
    TextFormat("MINUTES_FULL", r"^\d*\s*minutes$", ignore_case=True),
    TextFormat("MINUTES_LOOSE", r"^\d*\s*m", ignore_case=True),
)

DURATION_PARTS = ("hours_part", "extra_minutes", "plain_minutes")


def extract_duration_parts(text: Column) -> dict[str, Column]:
    """Extract the first duration's three numeric parts, keyed by name; unmatched parts are null."""
    return {
        name: extract_group_or_null(text, DURATION.regex, group).try_cast("double")
        for group, name in enumerate(DURATION_PARTS, start=1)
    }


def minutes(text: Column) -> Column:
    """Return the first duration in minutes: 0 if there is no match, null for null input."""
    zero = lit(0.0)
    hours, extra_mins, plain_mins = (
        coalesce(part, zero) for part in extract_duration_parts(text).values()
    )
    return when(text.isNotNull(), hours * 60 + extra_mins + plain_mins)
