"""Parse dates from free text and epoch seconds. All functions are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    when,
)

from filmloom.functions.patterns import TextFormat

# Month names and the four date formats used in infoboxes, most precise first.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = f"(?:{'|'.join(MONTHS)})"
DATE_FORMATS = (
    TextFormat("LONG", _MONTH + r"\s[123]\d,\s\d{4}"),
    TextFormat("NUMERIC", r"\d{4}.[01]\d.[123]\d"),
    TextFormat("MONTHLY", _MONTH + r"\s\d{4}"),
    TextFormat("YEAR", r"\d{4}"),
)
# Full dates for which the formats above match only the month or the year.
FULL_DATE_FORMATS = (
    TextFormat("MONTH_FIRST", _MONTH + r"\s\d\d?,\s\d{4}"),
    TextFormat("DAY_FIRST", r"\b\d\d?\s" + _MONTH + r"\s\d{4}"),
    TextFormat("YEAR_FIRST", r"\d{4}[-/.]\d\d[-/.]\d\d"),
)

SECONDS_PER_DAY = 86_400
FIRST_SECOND_OF_YEAR_1 = -62_135_596_800
LAST_SECOND_OF_YEAR_9999 = 253_402_300_799


def calendar_date(date_text: Column) -> Column:
    """Parse text matched by one of the date formats; null if the date is invalid.

    A missing month or day defaults to 1, following Spark's casts of "1995" and "1995-7".
    """
    month = find_in_set(
        regexp_extract(date_text, "[A-Za-z]+", 0), lit(",".join(MONTHS))
    )
    day = regexp_substr(date_text, lit(r"\b\d\d?\b"))
    textual = concat_ws("-", substring(date_text, -4, 4), month, day)
    numeric = regexp_replace(date_text, "(?s)^(.{4}).(..).(..)", "$1-$2-$3")
    is_year_zero = date_text.rlike("(?s)^0000|[a-z]{2}.*0000$")
    iso = (
        when(is_year_zero, None)
        .when(date_text.rlike("[a-z]{2}"), textual)
        .otherwise(numeric)
    )
    return iso.try_cast("date")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to TIMESTAMP_NTZ; null outside the years 1 to 9999."""
    valid_seconds = when(
        seconds.between(FIRST_SECOND_OF_YEAR_1, LAST_SECOND_OF_YEAR_9999), seconds
    )
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + valid_seconds * expr(
        "INTERVAL '1' SECOND"
    )


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))
