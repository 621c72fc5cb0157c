"""Tests that streaming jobs match batch results regardless of input order, batching or restarts."""

import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmloom.jobs.rating_loads import bulk_load
from filmloom.operators.reshape import union_all
from filmloom.plans import sessions
from filmloom.plans.wiki import FILM_COLUMNS
from filmloom.queries.film_data import FilmData
from filmloom.sources.folders import stream_folder
from filmloom.sources.tables import stream_table
from filmloom.streaming import films, ratings
from tests import awkward
from tests.support import (
    RATING_HEADER,
    arrow_table,
    assert_same_rows,
    run_definition,
    rows_of,
    make_source_df,
    stop_at_commit,
)

N_BATCHES = 3


@pytest.fixture
def deliver(tmp_path):
    def write_batch(name, rows):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    return write_batch


@pytest.fixture
def replay(spark, tmp_path, deliver, warehouse):
    """Stream shuffled tables to a job in batches, failing once before and once after a commit."""

    def run_job(job, *table_names):
        tables = awkward.generate_tables()
        for name in table_names:
            random.Random(name).shuffle(tables[name])

        def process_available():
            streams = [stream_table(spark, str(tmp_path), name) for name in table_names]
            job(*streams, warehouse).awaitTermination()

        for batch_index in range(N_BATCHES):
            for name in table_names:
                deliver(name, tables[name][batch_index::N_BATCHES])
            if batch_index < 2:
                with stop_at_commit(after=batch_index == 1):
                    process_available()
            process_available()

    return run_job


def test_rating_files(replay, warehouse, awkward_dir):
    replay(ratings.load_rating_files, "rating_files")
    expected = run_definition(awkward_dir, "bulk_load_ratings")
    assert_same_rows(warehouse.read("rating_lines"), expected)
    batches = warehouse.load_history().filter("table_name = 'rating_lines'").collect()
    assert (len(batches), sum(batch.rows_loaded for batch in batches)) == (
        N_BATCHES,
        len(expected),
    )


def test_score_counts(spark, replay, warehouse, awkward_dir):
    movies_df = FilmData(spark, awkward_dir).distinct_movies
    replay(
        lambda stream, target: ratings.count_scores(movies_df, stream, target),
        "ratings",
    )
    expected = run_definition(awkward_dir, "stream_movies_with_ratings")
    assert_same_rows(ratings.read_scores(warehouse), expected)


def test_daily_totals(replay, warehouse, awkward_dir):
    replay(ratings.total_by_day, "ratings")
    expected = run_definition(awkward_dir, "stream_daily_ratings")
    assert_same_rows(warehouse.read("daily_ratings"), expected)


def test_sessions(replay, warehouse, awkward_dir):
    replay(ratings.track_sessions, "ratings")
    expected = run_definition(awkward_dir, "stream_rating_sessions")
    assert_same_rows(ratings.read_sessions(warehouse), expected)


def test_wiki_films(replay, warehouse, awkward_dir):
    replay(films.clean_wiki_films, "wiki_records")
    stored_df = warehouse.read("wiki_films")
    assert_same_rows(
        stored_df.select(*FILM_COLUMNS),
        run_definition(awkward_dir, "clean_wiki_movies"),
    )
    assert (
        "RocksDB" in Path(warehouse.root, "_streams/wiki_films/offsets/0").read_text()
    )
    record_counts_df = stored_df.select(
        "record_no", "imdb_id", "url", "title", "n_records"
    )
    assert_same_rows(record_counts_df, run_definition(awkward_dir, "dedup_wiki_films"))


def test_movies_from_two_streams(replay, warehouse, awkward_dir):
    replay(films.build_movies, "wiki_records", "film_metadata")
    expected = run_definition(awkward_dir, "stream_build_movies")
    assert_same_rows(warehouse.read("live_movies"), expected)


def test_late_rating_merges_two_sessions(spark, tmp_path, deliver, warehouse):
    def ingest_and_get_sessions(*timestamps):
        deliver("ratings", [(1, 1, 3.0, ts) for ts in timestamps])
        ratings_stream = stream_table(spark, str(tmp_path), "ratings")
        ratings.track_sessions(ratings_stream, warehouse).awaitTermination()
        return sorted(
            rows_of(
                ratings.read_sessions(warehouse).select("first_epoch", "last_epoch")
            )
        )

    assert ingest_and_get_sessions(100, 3_700, 5_501) == [
        (100, 100),
        (3_700, 3_700),
        (5_501, 5_501),
    ]
    assert ingest_and_get_sessions(1_900) == [(100, 3_700), (5_501, 5_501)]


def test_streaming_and_bulk_load_ingest_each_file_once(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_no in (1, 2):
        (input_dir / f"ratings_{file_no}.csv").write_text(
            f"{RATING_HEADER}\n7,8,4.5,9\n"
        )
        if file_no == 2:
            bulk_load(str(input_dir), warehouse)
        ratings.load_rating_files(
            stream_folder(spark, str(input_dir)), warehouse
        ).awaitTermination()
    assert_same_rows(
        warehouse.read("rating_lines"), [(1, 7, 8, 4.5, 9), (2, 7, 8, 4.5, 9)]
    )


def test_user_sessions_are_merged_across_period_boundaries(spark, monkeypatch):
    rng = random.Random(5)
    timestamps = list(
        accumulate(rng.choices([1, 900, 1_800, 1_801], [4, 4, 4, 1], k=600))
    )
    old_batch, new_batch = (
        [(1, 1, 3.0, ts) for ts in batch]
        for batch in (timestamps, rng.sample(timestamps, 80))
    )

    def build_sessions(*span_dfs):
        return sessions.sessionize(union_all(*span_dfs))

    old_batch, new_batch = (
        sessions.aggregate_by_time_bucket(make_source_df(spark, "ratings", rows))
        for rows in (old_batch, new_batch)
    )
    expected = rows_of(build_sessions(old_batch, new_batch))
    assert len(expected) == 1 + sum(
        b - a > 1_800 for a, b in zip(timestamps, timestamps[1:])
    )
    monkeypatch.setattr(sessions, "PERIOD_SECONDS", 7_200)
    assert_same_rows(build_sessions(build_sessions(old_batch), new_batch), expected)
