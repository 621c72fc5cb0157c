"""Tests for record and metadata cleaning. All rows, including malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql.functions import to_json

from filmloom.jobs import record_tables
from filmloom.operators import records
from filmloom.operators.checked import BadInputError
from filmloom.operators.pivot import MAX_COLUMNS_SETTING
from filmloom.plans import metadata, wiki
from filmloom.schemas import METADATA_COLUMNS, SchemaError
from filmloom.sources.json_records import parse_records
from tests.support import (
    make_metadata_entry,
    make_wiki_record,
    metadata_rows,
    record_rows,
    rows_of,
    settings,
    make_source_df,
)


def parse(spark, items):
    return parse_records(make_source_df(spark, "wiki_records", record_rows(items)))


def parse_films(spark, items):
    return wiki.select_films(parse(spark, items).rows)


def collect_json_values(df, column):
    json_rows = sorted(rows_of(df.select("record_no", to_json(column))))
    return [text and json.loads(text) for _, text in json_rows]


def test_parse_records_accepts_only_complete_json_objects(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}, 2',
        "{'a': 1}",
        "[{}]",
        "null",
        "",
    ]
    parsed = parse(spark, [' {"a": 1}\n', "{}", *malformed])
    assert collect_json_values(parsed.rows, "record") == [{"a": 1}, {}]
    assert [
        row.raw_text for row in parsed.rejects.orderBy("record_no").collect()
    ] == malformed


def test_films_are_identified_by_key_presence(spark):
    items = [
        {"Director": None, "imdb_link": None},
        make_wiki_record(2, {"No. of episodes": None}),
        {"director": "lower case", "imdb_link": "tt0000003"},
        make_wiki_record(4, {"imdb_link": "/tt12345678/"}),
    ]
    films_df = parse_films(spark, items).select("record_no", "imdb_id")
    assert sorted(rows_of(films_df)) == [(1, None), (4, "tt1234567")]


def test_merge_keys_uses_highest_priority_synonym_even_if_null(spark):
    fields = {
        "Screenplay by": "A",
        "Story by": "B",
        "Release date": "C",
        "Released": None,
    }
    merged_df = wiki.merge_keys(
        parse_films(
            spark,
            [make_wiki_record(1, fields | {"French": ["D"]}), make_wiki_record(2)],
        )
    )
    first_record, _ = collect_json_values(merged_df, "record")
    assert (first_record["Writer(s)"], first_record["Release date"]) == ("B", None)
    assert not {"Story by", "Released", "Directed by", "French"} & set(first_record)
    assert collect_json_values(merged_df, "alt_titles") == [{"French": ["D"]}, None]


@pytest.fixture
def ten_films(spark):
    extras = [
        {"Rare": "x", "Just enough": "", "French": "Un"},
        {"Rare": None, "Just enough": []},
    ]
    items = [make_wiki_record(n, extra) for n, extra in enumerate(extras + [{}] * 8)]
    return parse_films(
        spark, [*items, make_wiki_record(5, {"Rare": "only in a repeated page"})]
    )


def test_drops_columns_with_exactly_ninety_percent_nulls(ten_films, warehouse):
    record_tables.store_dense_table(ten_films, warehouse)
    dense_df = warehouse.read("wiki_dense")
    assert dense_df.count() == 10
    assert "just_enough" in dense_df.columns and not {"rare", "alt_titles"} & set(
        dense_df.columns
    )


def test_cleaned_films_keep_fixed_columns_titles_and_dense_extras(ten_films):
    cleaned_df = wiki.clean_films_with_extras(ten_films)
    assert cleaned_df.columns == [*wiki.FILM_COLUMNS, "alt_titles", "just_enough"]
    assert collect_json_values(cleaned_df, "alt_titles")[:2] == [{"French": "Un"}, None]


def test_wide_table_round_trips_records(spark, warehouse):
    items = [
        {
            "Key": "a",
            "key": ["a"],
            "key ": '["a"]',
            "a.b": 1,
            "`": {"c": [2]},
            "": True,
        },
        {"record_no": "not the position", "record": [], "題": "字"},
        {},
    ]
    record_tables.store_wide_table(parse(spark, [{"earlier": 1}]).rows, warehouse)
    record_tables.store_wide_table(parse(spark, items).rows, warehouse)
    assert len(warehouse.read("wiki_wide").columns) == 10
    assert (
        collect_json_values(
            record_tables.read_as_records(warehouse, "wiki_wide"), "record"
        )
        == items
    )


def test_keys_exceeding_column_limit_are_split_across_tables(spark, warehouse):
    items = [make_wiki_record(1, {"URL": ["x"]}), {}, {"zz": 1}]
    with settings(spark, {MAX_COLUMNS_SETTING: 2}):
        record_tables.store_wide_table(parse(spark, items).rows, warehouse)
    assert warehouse.read("wiki_wide_3").columns == ["record_no", "url", "zz"]
    stored_df = record_tables.read_as_records(warehouse, "wiki_wide")
    assert collect_json_values(stored_df.orderBy("record_no"), "record") == items


@pytest.mark.parametrize(
    "key, field, text",
    [
        ("Budget", "budget", "$1.234.567"),
        ("Release date", "release_date", "February 30, 1995"),
    ],
)
def test_invalid_value_becomes_null_or_raises_in_strict_mode(spark, key, field, text):
    items = [
        make_wiki_record(1, {key: "TBA"}),
        make_wiki_record(1, {key: text}),
        make_wiki_record(2, {key: text}),
    ]
    assert (
        rows_of(wiki.clean_films(parse_films(spark, items)).select(field))
        == [(None,)] * 2
    )
    assert wiki.clean_films(parse_films(spark, items[:2]), strict=True).count() == 1
    with pytest.raises(BadInputError, match=f"record_no 3, field_name {field}"):
        wiki.clean_films(parse_films(spark, items), strict=True)


def test_malformed_metadata_is_quarantined_or_raises(spark):
    entries = [
        make_metadata_entry(1),
        make_metadata_entry(2, adult="True", budget="never looked at"),
        make_metadata_entry(3, runtime="94 min"),
    ]
    raw_df = make_source_df(spark, "film_metadata", metadata_rows(entries))
    [rejected_row] = metadata.check_metadata(raw_df).rejects.collect()
    assert (rejected_row.row_no, json.loads(rejected_row.raw_text)["runtime"]) == (
        3,
        "94 min",
    )
    assert (
        metadata.clean_metadata(raw_df.filter("row_no < 3"), strict=True).count() == 1
    )
    with pytest.raises(BadInputError, match="row_no 3: malformed runtime"):
        metadata.clean_metadata(raw_df, strict=True)
    with pytest.raises(SchemaError, match="budget, title"):
        metadata.clean_metadata(raw_df.drop("title", "budget"))


def test_split_row_is_repaired_only_with_the_next_row(spark):
    entry = make_metadata_entry(1, overview="one\n two", revenue="5", vote_count="7")
    complete_row = [entry[name] for name in METADATA_COLUMNS]
    head = [*complete_row[:8], "one", *[None] * 12]
    tail = [" two", *complete_row[9:], *[None] * 8]
    rows = [
        (10 * n, *fields)
        for n, fields in enumerate([tail, head, tail, head, complete_row, tail])
    ]
    repaired_df = metadata.repair_split_rows(
        make_source_df(spark, "film_metadata", rows)
    )
    assert rows_of(repaired_df) == [(10, 20, *complete_row)]
