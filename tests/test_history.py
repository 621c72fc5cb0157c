"""Tests for the SCD Type 2 metadata history. All films are synthetic."""

import random

from filmloom import cli
from filmloom.jobs.history import (
    HISTORY_TABLE,
    read_metadata_as_of,
    upsert_history,
    initialize_history,
)
from filmloom.operators import versions
from filmloom.queries.film_data import FilmData
from tests.support import (
    assert_same_rows,
    make_metadata_entry,
    run_definition,
    metadata_csv,
    rows_of,
    stop_at_commit,
)


def test_records_versions_and_reads_as_of_snapshots(
    spark, warehouse, tmp_path, monkeypatch
):
    runtimes_by_file = {
        1: [(7, "90"), (8, "0")],
        3: [(7, "90.0"), (8, "-0.0"), (9, "junk")],
        4: [(7, "90"), (7, None), (9, "1")],
        6: [(7, None)],
        9: [(7, "90")],
    }
    (tmp_path / "inbox").mkdir()
    for file_number, films in runtimes_by_file.items():
        entries = [
            make_metadata_entry(film, runtime=runtime) for film, runtime in films
        ]
        (tmp_path / "inbox" / f"metadata_{file_number}.csv").write_text(
            metadata_csv(entries)
        )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["record-history", f"--folder={tmp_path}/inbox", f"--target={warehouse.root}"]
    )

    assert_same_rows(
        warehouse.read(HISTORY_TABLE).select(
            "id", *versions.VERSION_COLUMNS, "runtime"
        ),
        [
            *[(7, 1, 1, 4, 90.0), (7, 2, 4, 9, None), (7, 3, 9, None, 90.0)],
            *[(8, 1, 1, None, 0.0), (9, 1, 4, None, 1.0)],
        ],
    )
    assert (
        warehouse.read(f"{HISTORY_TABLE}_quarantine").first().problem
        == "malformed runtime"
    )
    expected_snapshots = {None: {}, 3: {7: 90.0, 8: 0.0}, 4: {7: None, 8: 0.0, 9: 1.0}}
    for file_no, expected in expected_snapshots.items():
        snapshot = read_metadata_as_of(warehouse, file_no)
        assert dict(rows_of(snapshot.select("id", "runtime"))) == expected
    cli.main(
        [
            "catalogue-as-of",
            "3",
            f"--target={warehouse.root}",
            f"--output={tmp_path}/past",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/past").count() == 2


def test_incremental_upserts_are_idempotent_and_recover_from_failure(
    spark, warehouse, awkward_dir
):
    data = FilmData(spark, awkward_dir)
    initialize_history(data.metadata, warehouse)
    upsert_history(data.delivered_metadata.filter("row_no.file_no <= 2"), warehouse)
    with stop_at_commit():
        upsert_history(data.delivered_metadata, warehouse)
    assert initialize_history(data.metadata, warehouse) == []
    upsert_history(data.delivered_metadata, warehouse)
    assert upsert_history(data.delivered_metadata, warehouse)[0].rows_loaded == 0

    assert_same_rows(
        warehouse.read(HISTORY_TABLE), run_definition(awkward_dir, "metadata_history")
    )
    merged = [row[:-1] for row in run_definition(awkward_dir, "upsert_metadata")]
    assert_same_rows(read_metadata_as_of(warehouse, 10**6), merged)


def test_tracks_versions_for_hot_key_present_in_every_file(spark, as_if_huge):
    values = random.Random(3).choices([None, "a", "b"], k=400)
    rows = [(1, file_no, value) for file_no, value in enumerate(values, -200)]
    revisions = spark.createDataFrame(rows, "id bigint, file_no bigint, value string")
    current = versions.init_history(
        spark.sql("SELECT 1L AS id, 'first' AS value"), "id"
    )

    changes = [
        row[1:] for row, previous in zip(rows, ["first", *values]) if row[2] != previous
    ]
    starts = [(None, "first"), *changes]
    ends = [*(file_no for file_no, _ in changes), None]
    expected = [
        (1, n, start, end, v)
        for n, ((start, v), end) in enumerate(zip(starts, ends), 1)
    ]
    assert_same_rows(
        versions.compute_history_upserts(current, revisions, "id"), expected
    )
