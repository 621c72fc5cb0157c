"""Tests for free-text parsing and strict type conversions. All inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from filmloom.functions.casts import DECIMAL, ISO_DATE, INTEGER
from filmloom.functions.dates import epoch_to_timestamp
from filmloom.functions.scores import score_column_name
from filmloom.plans import wiki
from filmloom.sources.json_records import parse_records
from tests.support import make_wiki_record, record_rows, rows_of, make_source_df

# Each case is (raw value, expected box office, expected budget).
MONEY_CASES = [
    ("$21.5 million", 21_500_000, 21_500_000),
    ("$1.25 Billion", 1_250_000_000, 1_250_000_000),
    ("$ 3millon", 3_000_000, 3_000_000),
    ("$4\u00a0million", 4_000_000, 4_000_000),
    ("US$12,345,678 (worldwide)", 12_345_678, 12_345_678),
    ("$10–12 million", None, 12_000_000),
    ("$10 million–$12 million", 10_000_000, 12_000_000),
    ("$5 million (2001–2002)", 5_000_000, None),
    ("$5 million (co-financed)", 5_000_000, 5_000_000),
    (["$6", "[1]", "million"], None, 6_000_000),
    ("$1,200 million", None, None),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$5000000", None, None),
    ("£3 million", None, None),
    (5_000_000, None, None),
    (None, None, None),
]
DATE_CASES = [
    ("July 14, 1995", date(1995, 7, 14)),
    ("July\u00a014,\u00a01995", date(1995, 7, 14)),
    ("1995/07/14", date(1995, 7, 14)),
    ("14 July 1995", date(1995, 7, 1)),
    ("july 14, 1995", date(1995, 1, 1)),
    ("July 4, 1995", date(1995, 1, 1)),
    ("1995-07-04", date(1995, 1, 1)),
    (["1994 (festival)", "July 14, 1995"], date(1994, 1, 1)),
    ("February 30, 1995", None),
    ("0000", None),
    ("TBA", None),
]
DURATION_CASES = [
    ("102 minutes", 102),
    ("1 hour 42 minutes", 102),
    ("1 hr 42", 102),
    ("2h", 120),
    (["95 minutes", "110 minutes"], 95),
    ("90–100 minutes", 100),
    ("1 hour, 42 minutes", 60),
    ("1.5 hours", 300),
    ("90 Minutes", 0),
    (90, 0),
    (None, None),
]


def parse_field_values(spark, field, raw_values):
    records = [
        make_wiki_record(1, {wiki.FREE_TEXT_KEYS[field]: raw_value})
        for raw_value in raw_values
    ]
    parsed_df = parse_records(
        make_source_df(spark, "wiki_records", record_rows(records))
    ).rows
    films_df = wiki.parse_film_fields(wiki.select_films(parsed_df)).select(
        "record_no", field
    )
    return [value for _, value in sorted(rows_of(films_df))]


@pytest.mark.parametrize(
    "field, examples, column",
    [
        ("box_office", MONEY_CASES, 1),
        ("budget", MONEY_CASES, 2),
        ("release_date", DATE_CASES, 1),
        ("running_time", DURATION_CASES, 1),
    ],
)
def test_parses_free_text_fields(spark, field, examples, column):
    raw_values = [example[0] for example in examples]
    assert parse_field_values(spark, field, raw_values) == [
        example[column] for example in examples
    ]


@pytest.mark.parametrize(
    "text_type, good, bad",
    [
        (
            INTEGER,
            ["0", " -5 ", "+" + "9" * 18],
            ["", " ", "1.0", "9" * 19, "5\n", "\t5", "٣", "1L"],
        ),
        (DECIMAL, ["1", "1.", " .5 ", "-2E-6"], [".", "1e", "1d", "0x1"]),
        (DECIMAL, ["1e308"], ["1e999", "NaN", "Infinity"]),
        (ISO_DATE, ["2000-02-29", " 0001-01-01 "], ["1900-02-29", "0000-01-01"]),
        (ISO_DATE, ["1995-07-04"], ["1995-7-4", "1995"]),
    ],
)
def test_strict_types_reject_values_accepted_by_plain_cast(spark, text_type, good, bad):
    texts_df = spark.createDataFrame([(text,) for text in good + bad], "text string")
    assert [
        row.text for row in texts_df.filter(text_type.fits("text")).collect()
    ] == good


def test_epoch_to_timestamp_ignores_session_time_zone(spark):
    examples = {
        1_000_000_000: datetime(2001, 9, 9, 1, 46, 40),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -(2**63): None,
    }
    seconds_df = spark.createDataFrame([(value,) for value in examples], "s bigint")
    assert (
        dict(rows_of(seconds_df.select("s", epoch_to_timestamp(col("s"))))) == examples
    )


def test_score_column_names_are_unique_valid_identifiers():
    names = [
        score_column_name(score)
        for score in (0.5, 5, -5, 1e-7, 1e22, 3.7, float("inf"))
    ]
    assert names[:3] == ["rating_0_5", "rating_5_0", "rating_minus_5_0"]
    assert len(set(names)) == len(names) and all(name.isidentifier() for name in names)
