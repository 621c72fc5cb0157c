"""Test batch job idempotency and recovery from interruptions. All film data is synthetic."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from filmloom import cli
from filmloom.jobs import film_database, merges, rating_loads
from filmloom.operators.checked import BadInputError
from filmloom.plans.movies import select_movie_columns
from filmloom.queries.film_data import FilmData, create_warehouse
from filmloom.schemas import SchemaError
from filmloom.sinks.loading import TableExistsError
from filmloom.sources.rating_csv import RatingFolder
from tests.support import (
    RATING_HEADER,
    assert_same_rows,
    make_metadata_entry,
    run_definition,
    make_wiki_record,
    metadata_csv,
    rows_of,
    count_scanned_rows,
    stop_at_commit,
)

INFOBOX_FIELDS = {
    "Box office": "$21.5 million",
    "Budget": "$10–12 million",
    "Running time": "102 minutes",
}
RECORDS = [
    make_wiki_record(1, INFOBOX_FIELDS),
    make_wiki_record(1, {"Box office": "$1 million"}),
    make_wiki_record(
        2, {"Box office": ["$1,500,000", "[1]"], "Running time": "1 hour 30 minutes"}
    ),
    make_wiki_record(3, {"Release date": "March 20, 2006"}),
    make_wiki_record(4, {"Running time": "unknown"}),
    make_wiki_record(5, {"No. of episodes": "12"}),
    make_wiki_record(7),
    "not a record",
]
ENTRIES = [
    make_metadata_entry(1, revenue="0", runtime="0", overview='A "quoted"\nline'),
    make_metadata_entry(2, revenue="2000000", runtime="NA"),
    make_metadata_entry(3, release_date="1953-08-04"),
    make_metadata_entry(4, budget="500000", runtime="0", release_date="1950-01-01"),
    make_metadata_entry(5),
    make_metadata_entry(7, adult="True"),
    make_metadata_entry(8, budget="junk"),
]
RATING_LINES = (
    "1,1,4.0,10 2,1,4.0,10 3,1,1.5,10 5,1,,10 1,2,5.0,10 ,2,5.0,10 x,1,1,1".split()
)
# kaggle_id, runtime, budget, revenue, and the rating counts for 1.5, 4.0 and 5.0.
EXPECTED_RATED_MOVIES = [
    (1, 102.0, 12e6, 21.5e6, 1, 2, 0),
    (2, None, None, 2e6, 0, 0, 1),
    (4, 0.0, 5e5, None, 0, 0, 0),
]


@pytest.fixture
def sources(tmp_path):
    file_contents = {
        "wiki.json": json.dumps(RECORDS, indent=1),
        "metadata.csv": metadata_csv(ENTRIES),
        "ratings.csv": "\n".join([RATING_HEADER, *RATING_LINES]),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in file_contents]


def read_rated_movies(target):
    count_columns = ("rating_1_5", "rating_4_0", "rating_5_0")
    movies_df = target.read("movies_with_ratings")
    return movies_df.select("kaggle_id", "runtime", "budget", "revenue", *count_columns)


def test_refresh_is_idempotent(sources, target, shared_entries):
    entries_before = shared_entries()
    progress_events = []
    for _ in range(2):
        reports = film_database.refresh(
            *sources, target, on_progress=progress_events.append
        )
    assert not shared_entries() - entries_before
    row_counts = {report.table_name: report.rows_loaded for report in reports}
    assert row_counts == {
        "movies": 3,
        "ratings": 6,
        "movies_with_ratings": 3,
        "quarantine": 3,
    }
    assert {name: target.read(name).count() for name in row_counts} == row_counts
    assert {
        event.table_name: event.rows_loaded for event in progress_events
    } == row_counts
    assert_same_rows(read_rated_movies(target), EXPECTED_RATED_MOVIES)
    assert ('A "quoted"\nline',) in rows_of(target.read("movies").select("overview"))


@pytest.mark.parametrize(
    "source, text, error",
    [
        (0, None, AnalysisException),
        (2, None, AnalysisException),
        (0, '[{"cut": "off"', BadInputError),
        (1, "adult,title\nFalse,x", SchemaError),
        (2, "userId,movieId,rating\n1,2,3", SchemaError),
    ],
)
def test_refresh_writes_nothing_if_source_is_missing_or_invalid(
    sources, warehouse, tmp_path, source, text, error
):
    sources[source] = str(tmp_path / "other")
    if text:
        (tmp_path / "other").write_text(text)
    with pytest.raises(error):
        film_database.refresh(*sources, warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_initial_load_fails_if_tables_exist(spark, sources, target):
    files = film_database.SourceFiles(spark, *sources)
    reports = film_database.run_initial_load(files.movies(), files.ratings(), target)
    with pytest.raises(TableExistsError):
        film_database.run_initial_load(files.movies(), files.ratings(), target)
    verification_df = film_database.verify_load(target, reports)
    assert_same_rows(verification_df, [("movies", 3, 3, 3), ("ratings", 6, 6, 2)])
    credits_df = target.read("movies").select("director", "starring")
    assert set(rows_of(credits_df)) == {('["Ana Vell"]', None)}


def test_bulk_load_ingests_each_file_exactly_once(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "ratings_1.csv").write_text(f"{RATING_HEADER}\n1,2,3,4\n1,2,3,4\nbad")
    with stop_at_commit():
        rating_loads.bulk_load(str(inbox), warehouse)
    rating_loads.bulk_load(str(inbox), warehouse)
    (inbox / "ratings_2.csv").write_text(f"{RATING_HEADER}\r\n5,NA,,-1\r\n")
    rating_loads.bulk_load(str(inbox), warehouse)
    expected = [(1, 1, 2, 3.0, 4), (1, 1, 2, 3.0, 4), (2, 5, None, None, -1)]
    assert_same_rows(warehouse.read("rating_lines"), expected)
    quarantine_df = warehouse.read("rating_quarantine").select(
        "file_no", "line_no", "raw_text"
    )
    assert rows_of(quarantine_df) == [(1, 4, "bad")]


def test_interrupted_bulk_load_resumes_without_rescanning_committed_files(
    warehouse, tmp_path
):
    inbox = tmp_path / "sender's inbox"
    inbox.mkdir()
    for file_no in (1, 2, 3):
        (inbox / f"ratings_{file_no}.csv").write_text(f"{RATING_HEADER}\n1,2,3,4")
    scan = RatingFolder.pieces
    with mock.patch.object(
        RatingFolder, "pieces", autospec=True, side_effect=scan
    ) as scan_spy:
        with stop_at_commit(after=True):
            rating_loads.bulk_load(str(inbox), warehouse, files_per_batch=2)
        assert_same_rows(warehouse.read("rating_lines").select("file_no"), [(1,), (2,)])
        rating_loads.bulk_load(str(inbox), warehouse)
        assert rating_loads.bulk_load(str(inbox), warehouse) == []
    assert [
        count_scanned_rows(scan(*call.args)) for call in scan_spy.call_args_list
    ] == [4, 2]
    assert_same_rows(
        warehouse.read("rating_lines").select("file_no"), [(1,), (2,), (3,)]
    )


def test_strict_refresh_fails_before_writing_any_table(sources, warehouse, tmp_path):
    (tmp_path / "wiki.json").write_text(
        json.dumps([make_wiki_record(1, {"Box office": "$1.234.567"})])
    )
    with pytest.raises(BadInputError, match="box_office: several_dots"):
        film_database.refresh(*sources, warehouse, strict=True)
    assert not (tmp_path / "warehouse").exists()


def test_truncated_json_array_preserves_existing_records(
    spark, sources, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for expected_element_no in (8, None):
        cli.main(["load-wiki", f"--file={sources[0]}", f"--target={warehouse.root}"])
        assert warehouse.read("wiki_records").count() == 7
        [rejected_row] = warehouse.read("wiki_quarantine").collect()
        assert rejected_row.element_no == expected_element_no
        Path(sources[0]).write_text(json.dumps(RECORDS[:3])[:-9])


@pytest.fixture
def data(spark, awkward_dir):
    return FilmData(spark, awkward_dir)


def interrupt_then_run_twice(job, source_data, warehouse):
    with stop_at_commit():
        job(source_data, warehouse)
    for _ in range(2):
        job(source_data, warehouse)


def test_deliveries_are_appended_exactly_once(spark, data, awkward_dir):
    warehouse = create_warehouse(spark, ratings=data.ratings)
    interrupt_then_run_twice(
        rating_loads.append_deliveries, data.files("rating_files"), warehouse
    )
    expected = [
        (row[0], row[-1])
        for row in run_definition(awkward_dir, "append_rating_deliveries")
    ]
    assert_same_rows(warehouse.read("ratings").groupBy("movie_id").count(), expected)


def test_merge_metadata_is_idempotent(data, warehouse, awkward_dir):
    merges.overwrite_metadata(data.metadata, warehouse)
    interrupt_then_run_twice(merges.merge_metadata, data.delivered_metadata, warehouse)
    assert_same_rows(
        warehouse.read("metadata"), run_definition(awkward_dir, "upsert_metadata")
    )


def test_merge_keeps_latest_rating_regardless_of_arrival_order(
    data, warehouse, awkward_dir
):
    merges.merge_latest_ratings(data.delivered_ratings, warehouse)
    interrupt_then_run_twice(merges.merge_latest_ratings, data.ratings, warehouse)
    expected = run_definition(awkward_dir, "upsert_latest_ratings")
    assert_same_rows(warehouse.read("current_ratings"), expected)


def test_merge_movies_is_idempotent(spark, data, awkward_dir):
    warehouse = create_warehouse(spark, movies=select_movie_columns(data.movies))
    interrupt_then_run_twice(merges.merge_movies, data.delivered_movies, warehouse)
    assert_same_rows(
        warehouse.read("movies"), run_definition(awkward_dir, "upsert_movies")
    )


@pytest.mark.parametrize("command", ["refresh", "build-deliveries"])
def test_cli_builds_movies_with_ratings(
    spark, sources, warehouse, monkeypatch, command
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    args = [
        f"--{name}={path}"
        for name, path in zip(("wiki", "metadata", "ratings"), sources)
    ]
    cli.main([command, *args, f"--target={warehouse.root}"])
    assert_same_rows(read_rated_movies(warehouse), EXPECTED_RATED_MOVIES)


def test_credentials_are_read_from_environment(spark, monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("FILMLOOM_DB_PASSWORD", "not-a-real-password")
    database = cli.open_target(spark, "jdbc:postgresql://db.example/films")
    assert database.options["password"] == "not-a-real-password"
