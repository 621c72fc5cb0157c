"""Tests for reports and quarantine tables against hand-computed results. All films are synthetic."""

import json
from datetime import date

import pytest

from filmloom.operators.pivot import MAX_COLUMNS_SETTING
from filmloom.queries import film_data
from filmloom.queries.index import all_queries
from filmloom.sinks.warehouse import Warehouse
from tests.support import (
    RATING_HEADER,
    assert_same_rows,
    make_metadata_entry,
    run_definition,
    file_rows,
    make_wiki_record,
    metadata_csv,
    metadata_rows,
    record_rows,
    settings,
    write_tables,
)

JANUARY_2020 = 1_577_836_800
DECEMBER_2020 = 1_609_459_199
JANUARY_2021 = 1_609_459_200


def format_name_list(*names):
    return str([{"id": index, "name": name} for index, name in enumerate(names)])


def make_film_entry(film_id, release_date, budget, revenue, genres, companies):
    amounts = {"budget": str(budget), "revenue": str(revenue)}
    list_fields = {
        "genres": format_name_list(*genres),
        "production_companies": format_name_list(*companies),
    }
    return make_metadata_entry(
        film_id, release_date=release_date, **amounts, **list_fields
    )


RECORDS = [
    make_wiki_record(
        1, {"Release date": "July 4, 1995", "Productioncompany ": ["ASH[1]", "Cedar"]}
    ),
    make_wiki_record(2, {"Release date": "July 14, 1995"}),
    make_wiki_record(3, {"Budget": "$1.000.000[2]"}),
    make_wiki_record(4, {"Release date": "2006"}),
    '{"cut": "off',
]
ENTRIES = [
    make_film_entry(1, "1995-07-04", 10, 60, ["Drama", "War"], ["Ash", "Birch"]),
    make_film_entry(2, "1995-07-14", 20, 40, ["Drama"], ["Ash"]),
    make_film_entry(3, "2001-07-14", 5, 0, [], []),
    make_film_entry(4, "1950-01-01", 1, 1, [], []),
    make_metadata_entry(5),
    make_metadata_entry(6, budget="junk"),
]
EXPECTED_REPORTS = {
    "company_performance": [("Ash", 1995, 2, 70.0, 0.7), ("Birch", 1995, 1, 30.0, 0.3)],
    "director_track_record": [
        ("Ana Vell", 1, 1, date(1995, 7, 4), None, 0.0, 3.0, None),
        ("Ana Vell", 2, 2, date(1995, 7, 14), 10, 60.0, 5.0, 3.0),
        ("Ana Vell", 3, 3, date(2001, 7, 14), 2_192, 100.0, None, 4.0),
    ],
    "genre_decade_financials": [
        ("genre_decade", "Drama", 1990, 2, 2, 30.0, 100.0, 4.0),
        ("genre_decade", "War", 1990, 1, 1, 10.0, 60.0, 6.0),
        ("genre_decade", None, 2000, 1, 0, None, None, None),
        ("genre", "Drama", None, 2, 2, 30.0, 100.0, 4.0),
        ("genre", "War", None, 1, 1, 10.0, 60.0, 6.0),
        ("genre", None, None, 1, 0, None, None, None),
        ("all", None, None, 3, 2, 30.0, 100.0, 4.0),
    ],
    "monthly_rating_trend": [
        (date(2020, 1, 1), 2, 2, 2, 3.0, 3.0),
        (date(2020, 12, 1), 1, 1, 0, 5.0, 11 / 3),
        (date(2021, 1, 1), 1, 1, 1, 1.0, 3.0),
    ],
    "orphan_ratings": [
        (4, "wrong_match", 1, 1),
        (5, "no_wiki_record", 2, 1),
        (6, "no_metadata", 1, 0),
    ],
    "movies_refresh_changes": [
        ("tt0000001", "same", [], 1, 1),
        ("tt0000002", "changed", ["revenue", "title"], 1, 1),
        ("tt0000005", "new", [], 0, 1),
    ],
    "refine_release_dates": [(1, "July 4, 1995", date(1995, 1, 1), date(1995, 7, 4))],
    "production_company_agreement": [
        (1, "tt0000001", 2, 2, 1),
        (2, "tt0000002", 0, 1, 0),
        (3, "tt0000003", 0, 0, 0),
    ],
    "wiki_parse_failures": [
        (3, "budget", "tt0000003", "$1.000.000[2]", "$1.000.000", "several_dots")
    ],
}
EXPECTED_QUARANTINES = {
    "select_film_records": ("wiki_quarantine", ["not one complete JSON object"]),
    "clean_metadata": ("metadata_quarantine", ["malformed budget"]),
    "read_wiki_files": (
        "wiki_quarantine",
        ["element is not a JSON object", "not one complete JSON array"],
    ),
    "read_metadata_files": (
        "metadata_quarantine",
        ["more fields than the header", "odd number of double quotes"],
    ),
    "bulk_load_ratings": ("rating_quarantine", ["not four numeric fields"]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    incoming_entries = [
        ENTRIES[0],
        ENTRIES[1] | {"revenue": "41", "title": "Recut"},
        ENTRIES[4],
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        wiki_records=record_rows(RECORDS),
        film_metadata=metadata_rows(ENTRIES),
        ratings=[
            *[
                (1, 1, 2.0, JANUARY_2020),
                (2, 1, 4.0, JANUARY_2020),
                (1, 2, 5.0, DECEMBER_2020),
            ],
            *[
                (3, 4, 1.0, JANUARY_2021),
                (3, 5, 1.0, 0),
                (3, 5, 9.0, 5),
                (None, 6, 1.0, 5),
            ],
        ],
        wiki_files=file_rows(
            [json.dumps([*RECORDS[:2], make_wiki_record(5), 7]), "[{}"]
        ),
        metadata_files=file_rows([metadata_csv(incoming_entries) + "," * 30, '"']),
        rating_files=file_rows([f"{RATING_HEADER}\n1,2,3,4\n1,2,3,4\r"]),
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(spark, data_dir, name):
    assert_same_rows(all_queries()[name](spark, data_dir), EXPECTED_REPORTS[name])


@pytest.mark.parametrize("name", EXPECTED_QUARANTINES)
def test_quarantine(spark, data_dir, name, tmp_path, monkeypatch):
    monkeypatch.setattr(film_data, "new_folder", lambda *_: str(tmp_path))
    all_queries()[name](spark, data_dir)
    table, expected_problems = EXPECTED_QUARANTINES[name]
    quarantine_df = Warehouse(spark, str(tmp_path)).read(table)
    assert sorted(row.problem for row in quarantine_df.collect()) == expected_problems


def test_pivot_split_into_column_groups_returns_complete_result(spark, awkward_dir):
    with settings(spark, {MAX_COLUMNS_SETTING: 6}):
        actual_df = all_queries()["rating_count_pivot"](spark, awkward_dir)
    assert_same_rows(actual_df, run_definition(awkward_dir, "rating_count_pivot"))
