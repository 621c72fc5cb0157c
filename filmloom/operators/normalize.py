"""Parse free-text columns into typed columns and measure the coverage of known formats."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from filmloom.functions.dates import DATE_FORMATS, FULL_DATE_FORMATS, calendar_date
from filmloom.functions.durations import minutes
from filmloom.functions.money import MONEY_FORMATS, dollars
from filmloom.functions.patterns import TextFormat, first_match, matches_any
from filmloom.operators.reshape import aggregate_rows, labelled_rows


@dataclass(frozen=True)
class TextParser:
    """A free-text parser: ``find`` extracts the relevant substring and ``value`` converts it."""

    find: Callable[[Column], Column]
    value: Callable[[Column], Column]


MONEY_PARSER = TextParser(lambda text: first_match(text, MONEY_FORMATS), dollars)
DATE_PARSER = TextParser(lambda text: first_match(text, DATE_FORMATS), calendar_date)
FULL_DATE_PARSER = TextParser(
    lambda text: first_match(text, FULL_DATE_FORMATS + DATE_FORMATS), calendar_date
)
MINUTES_PARSER = TextParser(lambda text: text, minutes)


def normalize_columns(df: DataFrame, parsers: Mapping[str, TextParser]) -> DataFrame:
    """Replace free-text columns with their parsed values.

    Extraction and conversion are separate projections so that each string is searched only once.
    """
    extracted_df = df.withColumns(
        {name: parser.find(col(name)) for name, parser in parsers.items()}
    )
    return extracted_df.withColumns(
        {name: parser.value(col(name)) for name, parser in parsers.items()}
    )


@dataclass(frozen=True)
class TextField:
    """A text column and the formats its values are expected to have."""

    column: str
    formats: Sequence[TextFormat]


def format_coverage(df: DataFrame, fields: Mapping[str, TextField]) -> DataFrame:
    """Count non-null values, matches, and values that match no format, per field and format."""
    coverage_rows = {}
    for field_name, field in fields.items():
        text = col(field.column)
        for text_format in field.formats:
            coverage_rows[f"{field_name} {text_format.name}"] = {
                "field_name": lit(field_name),
                "format_name": lit(text_format.name),
                "n_values": count(text),
                "n_matched": count_if(text_format.found_in(text)),
                "n_unmatched_all": count_if(~matches_any(text, field.formats)),
            }
    return aggregate_rows(df, "label", coverage_rows).drop("label")


def unmatched_formats(
    df: DataFrame, fields: Mapping[str, TextField], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the values that match none of their field's formats, as field_name and tested_text."""
    unmatched_by_field = {}
    for field_name, field in fields.items():
        text = col(field.column)
        unmatched_by_field[field_name] = {
            "tested_text": when(~matches_any(text, field.formats), text)
        }
    unpivoted_df = df.select(
        *passthrough_columns, inline(labelled_rows("field_name", unmatched_by_field))
    )
    return unpivoted_df.filter("tested_text IS NOT NULL")
