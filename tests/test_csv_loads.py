"""Tests for CSV headers, schema inference, row numbering and progress. All data is synthetic."""

import csv
import threading
import time
from contextlib import closing
from datetime import date

import pytest

from filmloom import cli
from filmloom.jobs.csv_loads import load_inferred_table, load_rating_file
from filmloom.operators.checked import BadInputError
from filmloom.operators.profile import column_extremes
from filmloom.schemas import METADATA_COLUMNS, SchemaError
from filmloom.sinks.exports import export_rating_file
from filmloom.sinks.progress import ProgressTracker
from filmloom.sources.csv_rows import build_line_chunks, assemble_row_blocks
from filmloom.sources.csv_tables import read_csv_table
from filmloom.sources.metadata_csv import MetadataFolderReader, parse_metadata_files
from filmloom.sources.numbered_csv import read_numbered_csv
from tests import awkward
from tests.support import (
    RATING_HEADER,
    assert_same_rows,
    make_metadata_entry,
    file_rows,
    metadata_csv,
    rows_of,
    settings,
    get_shuffle_exchanges,
    make_source_df,
)


@pytest.fixture
def file(tmp_path):
    def write(text, name="source.csv"):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(text.encode())
        return str(tmp_path / "inbox" / name)

    return write


@pytest.mark.parametrize("lines_per_chunk", [1, 1_024])
def test_split_parsing_matches_whole_file_parsing(
    spark, tmp_path, file, lines_per_chunk
):
    entries = [
        make_metadata_entry(n, overview=f'"{n}",\r\n\n' * (n % 5)) for n in range(300)
    ]
    one_row = metadata_csv(entries[:1])
    texts = [metadata_csv(entries, ["notes", *reversed(METADATA_COLUMNS)], "\r\n")]
    texts += [text for _, _, text in awkward.generate_tables()["metadata_files"]]
    texts += [
        f"\ufeff{one_row}",
        f"\ufeffnotes,{one_row}",
        f"\ufeff\n{one_row}",
        f"\n\r\n{one_row}\r",
    ]
    texts += [
        f'{one_row}False,a"b,"never closed\nFalse,next',
        texts[0] + '"',
        "\n",
        "\ufeff",
    ]
    for file_no, text in enumerate(texts, 1):
        file(text, f"delivery {file_no}.csv")

    expected = parse_metadata_files(
        make_source_df(spark, "metadata_files", file_rows(texts))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        actual = MetadataFolderReader(spark, f"{tmp_path}/inbox").parse(
            lines_per_chunk=lines_per_chunk
        )
        largest_file = MetadataFolderReader(
            spark, f"{tmp_path}/inbox/delivery 1.csv"
        ).pieces()
        assert (
            assemble_row_blocks(
                build_line_chunks(largest_file, lines_per_chunk), strict=True
            ).count()
            > 5
        )
    assert_same_rows(actual.rows.drop("file_name"), expected.rows.drop("file_name"))
    reject_exprs = (
        "file_no",
        "row_in_file",
        "problem",
        "IF(row_in_file IS NULL, NULL, raw_text)",
    )
    assert_same_rows(
        *(result.rejects.selectExpr(*reject_exprs) for result in (actual, expected))
    )


@pytest.mark.parametrize("multiline", [None, False])
def test_value_in_last_row_widens_inferred_type(spark, file, multiline):
    header = "flag,whole,to_double,to_text,day,no_day,nothing,huge"
    typical_line = "True, 7 ,1,1,1995-07-14,1995-07-14,NA,1"
    last_line = f"False,,2.5e0, 1d ,0001-01-01,1995-02-30,,{10**19}"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        text = "\n".join([header, *[typical_line] * 2_000, last_line])
        table = read_csv_table(spark, file(text), multiline=multiline)
    first, *rest, last = rows_of(table.rows.orderBy("row_no").drop("row_no"))
    types = "boolean bigint double string date string string double".split()
    assert [dtype for _, dtype in table.rows.drop("row_no").dtypes] == types and len(
        rest
    ) == 1_999
    assert first == (True, 7, 1.0, "1", date(1995, 7, 14), "1995-07-14", None, 1.0)
    assert last == (False, None, 2.5, " 1d ", date(1, 1, 1), "1995-02-30", None, 1e19)


def test_loads_csv_with_arbitrary_header(target, file):
    text = (
        'n,N,,problem,a.b c,row\n1,"x\n""y""",True,2.5,1970-01-03,é\n2\n3,4,5,6,7,8,9\n'
    )
    load_inferred_table(file(text), target, "things")
    assert_same_rows(
        column_extremes(target.read("things")),
        [
            ("n", "bigint", 2, 0, 1.0, 2.0),
            ("N_2", "string", 2, 1, 5.0, 5.0),
            ("column_3", "boolean", 2, 1, 1.0, 1.0),
            ("problem_4", "double", 2, 1, 2.5, 2.5),
            ("a.b c", "date", 2, 1, 2.0, 2.0),
            ("row", "string", 2, 1, 1.0, 1.0),
        ],
    )
    assert rows_of(target.read("things_quarantine").select("raw_text")) == [
        ("3,4,5,6,7,8,9",)
    ]
    with pytest.raises(SchemaError, match="no header"):
        load_inferred_table(file("", "empty.csv"), target, "nothing")


@pytest.mark.parametrize(
    "line_end, split_bytes", [("\n", 97), ("\r\n", 101), ("\r\n", 2**20)]
)
def test_row_numbers_are_independent_of_split_size(spark, file, line_end, split_bytes):
    lines = [f"{n},{n / 2}" for n in range(200)]
    edge_cases = [",", "", "NA,nan", f"{2**63 - 1},1e-7", "x,1", "1,2,3"]
    path = file(line_end.join(["a,b", *lines, *edge_cases]))
    table = read_numbered_csv(spark, path, {"a": "bigint", "b": "double"}, split_bytes)
    expected = [(200, None, None), (201, None, None), (202, 2**63 - 1, 1e-7)]
    assert_same_rows(table.rows, [*((n, n, n / 2) for n in range(200)), *expected])
    assert_same_rows(
        table.rejects, [(203, "malformed a", "x,1"), (204, "not 2 fields", "1,2,3")]
    )
    assert not get_shuffle_exchanges(table.rows)


def test_progress_increases_monotonically_to_loaded_row_count(spark, target, tmp_path):
    ratings = [(n // 3, None, n % 3 / 2, -n) for n in range(600)]
    path, updates = str(tmp_path / "ratings.csv"), []
    export_rating_file(
        make_source_df(spark, "ratings", [*reversed(ratings), (None,) * 4]), path
    )
    with open(path, newline="") as csv_file:
        assert list(csv.reader(csv_file))[:2] == [RATING_HEADER.split(","), [""] * 4]

    [report] = load_rating_file(
        path, target, "numbered", updates.append, split_bytes=1_500
    )
    *interim, total = updates
    counts = [progress.rows_loaded for progress in interim]
    assert (
        len(counts) > 4 and counts == sorted(set(counts)) and not interim[-1].is_total
    )
    assert (
        counts[-1] == total.rows_loaded == report.rows_loaded == 601 and total.is_total
    )
    expected = [(row_no, *row) for row_no, row in enumerate([(None,) * 4, *ratings])]
    assert_same_rows(target.read("numbered"), expected)


def test_progress_is_reported_while_tasks_are_running(spark, warehouse, tmp_path):
    marker_file = tmp_path / "heard"

    def wait_for_first_report(batches):
        for batch in batches:
            deadline = time.monotonic() + 120
            while batch["id"][0].as_py() > 0 and not marker_file.exists():
                assert time.monotonic() < deadline
                time.sleep(0.05)
            yield batch

    df = spark.range(0, 10, 1, 2).mapInArrow(wait_for_first_report, "id bigint")
    with warehouse.transaction(lambda _: marker_file.touch()) as txn:
        txn.append("numbers", df)
    assert warehouse.read("numbers").count() == 10


def test_progress_counts_retried_task_once():
    reported_counts, threads = [], set()

    def on_progress(progress):
        reported_counts.append(progress.rows_loaded)
        threads.add(threading.current_thread())

    with closing(ProgressTracker("numbers", on_progress)) as tracker:
        for partition_counts in ({0: 5}, {1: 2}, {0: 5}):
            tracker.update(partition_counts)
        tracker.finish(7)
    assert reported_counts == [5, 7, 7] and threading.current_thread() not in threads


def test_quarantines_malformed_rows_and_rejects_invalid_files(
    spark, warehouse, file, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path = file(f"{RATING_HEADER}\n1,2,four,4\n1,2,3,4")
    for command, table in (("load-rating-file", "numbered"), ("load-csv", "inferred")):
        cli.main(
            [
                command,
                f"--file={path}",
                f"--table={table}",
                f"--target={warehouse.root}",
            ]
        )
    assert rows_of(warehouse.read("numbered")) == [(1, 1, 2, 3.0, 4)]
    assert rows_of(warehouse.read("numbered_quarantine")) == [
        (0, "malformed rating", "1,2,four,4")
    ]
    assert_same_rows(warehouse.read("inferred"), [(1, 2, "four", 4), (1, 2, "3", 4)])

    for text in ("", "user,movie,rating,time\n1,2,3,4"):
        with pytest.raises(SchemaError, match="header"):
            load_rating_file(file(text), warehouse)
    with pytest.raises(BadInputError, match="one file"):
        load_rating_file(warehouse.root, warehouse)
