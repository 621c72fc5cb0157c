"""Test profiling reports against hand-computed results. All film data is synthetic."""

import json

import pytest

from filmloom.queries.index import all_queries
from tests.support import (
    assert_same_rows,
    make_metadata_entry,
    file_rows,
    make_wiki_record,
    metadata_csv,
    metadata_rows,
    record_rows,
    write_tables,
)

RECORDS = [
    make_wiki_record(
        1,
        {"Budget": "$25 million", "Running time": "95 minutes", "Language": "English"},
    ),
    make_wiki_record(
        2,
        {
            "Budget": ["£3", 7, "million"],
            "Release date": "May 2001",
            "Language": ["English"],
        },
    ),
    make_wiki_record(
        3,
        {"title": "", "Running time": 90, "Box office": "$1,500,000", "Language": None},
    ),
    make_wiki_record(1, {"Budget": "the loser of a repeated page"}),
    {"title": "A person"},
    '{"cut": "off',
]
ENTRIES = [
    make_metadata_entry(
        1, runtime="101", budget="31000000", video="False", original_language="en"
    ),
    make_metadata_entry(2, title="film 2", video="False", original_language="en"),
    make_metadata_entry(
        3, title=None, release_date=None, revenue="250000000", video="True"
    ),
    make_metadata_entry(4, adult="True", video="True"),
    make_metadata_entry(5, adult=" torn"),
    make_metadata_entry(6, adult=None),
    make_metadata_entry(7, budget="junk"),
]
LINK = "https://index.example/title/tt000000{}/".format

# Report name -> (filter predicate, expected rows). Long reports are filtered to a subset of rows.
EXPECTED_PROFILES = {
    "metadata_corrupt_rows": ("true", metadata_rows(ENTRIES)[4:6]),
    "missing_titles_and_dates": (
        "true",
        [
            (1, "release_date_wiki", "tt0000001", True),
            (3, "title_wiki", "tt0000003", False),
            (3, "title_kaggle", "tt0000003", False),
            (3, "release_date_wiki", "tt0000003", False),
            (3, "release_date_kaggle", "tt0000003", False),
        ],
    ),
    "title_mismatches": (
        "true",
        [(2, "tt0000002", "Film 2", "film 2"), (3, "tt0000003", "", None)],
    ),
    "non_string_cells": (
        "true",
        [
            (2, "Budget", "list", 2, "£3 million"),
            (3, "Running time", "other", None, None),
        ],
    ),
    "unmatched_formats": (
        "true",
        [
            (2, "budget", "tt0000002", "£3 million"),
            (3, "running_time", "tt0000003", ""),
        ],
    ),
    "format_coverage": (
        "true",
        [
            *[("box_office", "WORD", 1, 0, 0), ("box_office", "DIGITS", 1, 1, 0)],
            *[("budget", "WORD", 2, 1, 1), ("budget", "DIGITS", 2, 0, 1)],
            *[("release_date", "LONG", 1, 0, 0), ("release_date", "NUMERIC", 1, 0, 0)],
            *[("release_date", "MONTHLY", 1, 1, 0), ("release_date", "YEAR", 1, 1, 0)],
            ("running_time", "MINUTES_FULL", 2, 1, 1),
            ("running_time", "MINUTES_LOOSE", 2, 1, 1),
        ],
    ),
    "stage_row_counts": (
        "true",
        [
            *[
                ("wiki_raw", 6),
                ("wiki_objects", 5),
                ("wiki_films", 4),
                ("wiki_deduplicated", 3),
            ],
            *[("metadata_raw", 7), ("metadata_not_adult", 4), ("metadata_clean", 3)],
            *[("joined", 3), ("movies", 3), ("ratings", 3)],
        ],
    ),
    "column_profile": (
        "column_name IN ('rating', 'user_id', 'title', 'runtime', 'director')",
        [
            ("ratings", "user_id", "bigint", 3, 1, 2),
            ("ratings", "rating", "double", 3, 2, 1),
            ("film_metadata", "title", "string", 7, 1, 6),
            ("film_metadata", "runtime", "string", 7, 6, 1),
            ("movies", "title", "string", 3, 1, 2),
            ("movies", "runtime", "double", 3, 2, 1),
            ("movies", "director", "array<string>", 3, 0, 3),
        ],
    ),
    "metadata_flag_counts": (
        "true",
        [
            *[
                ("adult", "False", 4, 1),
                ("adult", " torn", 1, 2),
                ("adult", "True", 1, 3),
            ],
            *[("video", "False", 2, 1), ("video", "True", 1, 2)],
        ],
    ),
    "language_counts": (
        "true",
        [
            *[("wiki", "string", ["English"], 1), ("wiki", "list", ["English"], 1)],
            *[("wiki", "null", None, 1), ("metadata", "null", None, 1)],
            ("metadata", "string", ["en"], 2),
        ],
    ),
    "constant_columns": (
        "column_name IN ('director', 'tagline', 'video', 'release_date', 'title')",
        [
            *[("director", 1, True), ("tagline", 1, True), ("video", 2, False)],
            *[("release_date", 2, False), ("title", 3, False)],
        ],
    ),
    "source_value_density": (
        "true",
        [
            *[("runtime", 9, 10, 1), ("runtime", 0, 0, 2)],
            *[("budget", 2, 3, 1), ("budget", 0, 0, 2)],
            *[("revenue", 0, 0, 2), ("revenue", 0, 2, 1), ("revenue_zoom", 0, 25, 1)],
            ("release_year", 2001, 1995, 1),
        ],
    ),
    "preview_sources": (
        "rank_no >= 3",
        [
            ("wiki_records", 3, 3, "", LINK(3)),
            ("wiki_records", 4, 4, "Film 1", LINK(1)),
            ("wiki_records", 5, 5, "A person", None),
            ("film_metadata", 3, 3, None, "tt0000003"),
            ("film_metadata", 4, 4, "Film 4", "tt0000004"),
            ("film_metadata", 5, 5, "Film 5", "tt0000005"),
        ],
    ),
    "wiki_key_inventory": (
        "true",
        [
            *[(key, 4, 4, 0, 0, 0, 1) for key in ("url", "imdb_link", "Directed by")],
            *[("title", 5, 5, 0, 0, 0, 1), ("Budget", 3, 2, 1, 0, 0, 1)],
            *[("Running time", 2, 1, 0, 0, 1, 1), ("Language", 3, 1, 1, 1, 0, 1)],
            *[("Release date", 1, 1, 0, 0, 0, 2), ("Box office", 1, 1, 0, 0, 0, 3)],
        ],
    ),
    "delivery_drift": (
        "lower(item_name) IN ('budget', 'language')",
        [
            ("wiki_nulls", "Budget", 3, 1, 1 / 3, 1, 0, 0.0, False),
            ("wiki_nulls", "Language", 3, 1, 1 / 3, 1, 1, 1.0, True),
            ("wiki_formats", "budget", 2, 1, 0.5, 1, 1, 1.0, False),
            ("metadata_types", "budget", 4, 1, 0.25, 2, 1, 0.5, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("profiles"),
        wiki_records=record_rows(RECORDS),
        film_metadata=metadata_rows(ENTRIES),
        ratings=[(1, 1, 4.0, 5), (None, 1, float("nan"), 5), (2, 9, None, None)],
        wiki_files=file_rows(
            [json.dumps([make_wiki_record(8, {"Budget": "€4 million"})])]
        ),
        metadata_files=file_rows([metadata_csv([ENTRIES[0], ENTRIES[3], ENTRIES[6]])]),
    )


@pytest.mark.parametrize("name", EXPECTED_PROFILES)
def test_profile_returns_expected_rows(spark, data_dir, name):
    predicate, expected = EXPECTED_PROFILES[name]
    assert_same_rows(all_queries()[name](spark, data_dir).filter(predicate), expected)
