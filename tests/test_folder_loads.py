"""Tests for batched ingestion of film files and the load ledger. All files are synthetic."""

import json
from dataclasses import replace

import pytest

from filmloom.cli import main
from filmloom.jobs.folder_loads import FEEDS, audit_folder, load_folder
from filmloom.sinks.warehouse import Warehouse
from filmloom.sources.folders import UNREADABLE_NAME_REASON
from filmloom.sources.json_arrays import NOT_AN_ARRAY
from tests.support import (
    assert_same_rows,
    make_metadata_entry,
    make_wiki_record,
    metadata_csv,
)

WIKI = FEEDS["wiki_files"]
METADATA = FEEDS["metadata_files"]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_interrupted_load_resumes_with_remaining_files(warehouse, inbox):
    payload = json.dumps([make_wiki_record(1), 7, make_wiki_record(2)])
    texts = {
        "w_1.json": payload,
        "w_2.json": payload[:-1],
        "w_3.json": "",
        "_w_4.json": payload,
    }
    for name, text in (texts | {"w_5.json": "[]", "w [x] 6.json": payload}).items():
        (inbox / name).write_text(text)
    attempted_batches = []

    def flaky_read(spark, batch):
        attempted_batches.append(sorted(batch["file_no"].to_pylist()))
        if len(attempted_batches) == 2:
            raise ConnectionError("stopped")
        return WIKI.read(spark, batch)

    with pytest.raises(ConnectionError):
        load_folder(
            str(inbox), replace(WIKI, read=flaky_read), warehouse, files_per_batch=3
        )
    load_folder(str(inbox), replace(WIKI, read=flaky_read), warehouse)
    assert load_folder(str(inbox), replace(WIKI, read=flaky_read), warehouse) == []

    assert attempted_batches == [[1, 2, 3], [4, 5, 6], [4, 5, 6]]
    positions = warehouse.read(WIKI.table).select("file_no", "element_no")
    assert_same_rows(positions, [(1, 1), (1, 3), (6, 1), (6, 3)])
    assert_same_rows(
        warehouse.read(WIKI.ledger).select(
            "file_no", "n_good", "n_set_aside", "rejection"
        ),
        [
            (1, 2, 1, None),
            (2, 0, 0, NOT_AN_ARRAY),
            (3, 0, 0, NOT_AN_ARRAY),
            (4, 0, 0, UNREADABLE_NAME_REASON),
            (5, 0, 0, None),
            (6, 2, 1, None),
        ],
    )


def test_audit_reports_changes_since_load(warehouse, inbox):
    single_film_csv = metadata_csv([make_metadata_entry(1)])
    for file_no in range(1, 5):
        (inbox / f"m_{file_no}.csv").write_text(single_film_csv)
    (inbox / "m_5.csv").write_text("id,title\n1,Film\n")
    load_folder(str(inbox), METADATA, warehouse)

    (inbox / "m_2.csv").write_text(
        metadata_csv([make_metadata_entry(1), make_metadata_entry(2)])
    )
    (inbox / "m_3.csv").unlink()
    (inbox / "m_6.csv").write_text(single_film_csv)
    with warehouse.transaction() as txn:
        txn.append(METADATA.table, txn.read(METADATA.table).filter("file_no = 4"))

    assert_same_rows(
        audit_folder(str(inbox), METADATA, warehouse).select(
            "file_no", "state", "n_stored"
        ),
        [
            (1, "loaded", 1),
            (2, "resized", 1),
            (3, "gone", 1),
            (4, "miscounted", 2),
            (5, "rejected", 0),
            (6, "waiting", 0),
        ],
    )


def test_cli_handles_empty_and_missing_folders(
    spark, tmp_path, inbox, capsys, monkeypatch
):
    monkeypatch.setattr("filmloom.cli.build_session", lambda: spark)
    arguments = ["metadata_files", "--target", str(tmp_path / "target"), "--folder"]
    main(["load-folder", *arguments, str(inbox)])
    assert Warehouse(spark, str(tmp_path / "target")).read(METADATA.table).count() == 0

    (inbox / "m_1.csv").write_text(metadata_csv([make_metadata_entry(1)]))
    main(["audit-folder", *arguments, str(inbox)])
    assert "waiting" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not exist"):
        main(["audit-folder", *arguments, str(inbox / "missing")])
