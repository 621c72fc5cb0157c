"""Test distributed file listing and batched loading. All files are synthetic."""

import gzip
import json
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs

from filmloom.filesystem import Location
from filmloom.jobs import rating_loads
from filmloom.operators.checked import BadInputError
from filmloom.sinks.exports import export_deliveries
from filmloom.sinks.single_file import write_single_file
from filmloom.sources import listing
from filmloom.sources.folders import UNREADABLE_NAME_REASON, read_folder
from filmloom.sources.json_arrays import read_array_files
from filmloom.sources.listing import batch_files, list_files
from filmloom.sources.metadata_csv import MetadataFolderReader
from filmloom.sources.rating_csv import RatingFolder
from tests.support import (
    RATING_HEADER,
    assert_same_rows,
    make_metadata_entry,
    file_rows,
    make_wiki_record,
    metadata_csv,
    rows_of,
    make_source_df,
)

SPECIAL_CHARACTER_NAMES = [
    "r 1.csv",
    "50%25_2.csv",
    "a/[x]*{y}?_3.csv",
    "a/b/é\u00a0#漢_4.csv",
    "c d/+&'_5.csv",
]
HIDDEN_NAMES = ["_SUCCESS", ".r_6.csv", "_temporary/r_7.csv", "a/r_8.csv._COPYING_"]
SINGLE_RATING_CSV = f"{RATING_HEADER}\n1,2,3,4\n"


@pytest.fixture
def inbox(tmp_path):
    for name in SPECIAL_CHARACTER_NAMES + HIDDEN_NAMES:
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(SINGLE_RATING_CSV)
    return tmp_path / "inbox"


@pytest.fixture
def only_for_hadoop(spark, tmp_path):
    """Mount tmp_path at a viewfs URI, which neither Python nor pyarrow can open."""
    mount_table = f"t{abs(hash(tmp_path))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.mark.parametrize("seconds_per_task", [0, 60])
def test_distributed_listing_matches_spark_scan(spark, inbox, seconds_per_task):
    with mock.patch.object(
        Location, "children", side_effect=AssertionError("listed here")
    ):
        files_df = list_files(spark, str(inbox), seconds_per_task)
    scan_df = spark.read.text(str(inbox), recursiveFileLookup=True)
    assert_same_rows(
        files_df,
        scan_df.select("_metadata.file_path", "_metadata.file_size").distinct(),
    )
    assert files_df.count() == len(SPECIAL_CHARACTER_NAMES)


def test_paginated_hadoop_listing_matches_local(
    spark, inbox, only_for_hadoop, monkeypatch
):
    expected = rows_of(list_files(spark, str(inbox)))
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 2)
    actual = rows_of(list_files(spark, f"{only_for_hadoop}/inbox"))
    local_uri = f"file:{inbox.parent}"
    assert_same_rows(
        [(path.replace(only_for_hadoop, local_uri), n) for path, n in actual], expected
    )


def test_object_store_listing_uses_pyarrow(inbox, monkeypatch):
    bucket = fs.SubTreeFileSystem(str(inbox.parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        listing, "_in_pyarrow", lambda path: (bucket, path.removeprefix("s3a://"))
    )
    sizes = dict(listing._walk_until_deadline(["s3a://inbox"], deadline=float("inf")))
    assert len(sizes) == len(SPECIAL_CHARACTER_NAMES) and sizes[
        "s3a://inbox/r%201.csv"
    ] == len(SINGLE_RATING_CSV)


def test_batch_files_preserves_order_and_applies_count_and_size_limits(spark):
    sizes = [0, 1, 1, 1, 1, 1, 60, 60, 5_000, 1, 99, 1]
    files = pa.table({"file_no": range(12), "file_name": ["f"] * 12, "n_bytes": sizes})
    batches = list(
        batch_files(spark.createDataFrame(files), max_files=4, max_bytes=100)
    )
    file_numbers = [sorted(batch["file_no"].to_pylist()) for batch in batches]
    assert file_numbers == [[0, 1, 2, 3], [4, 5, 6], [7, 8], [9, 10], [11]]


def test_bulk_load_reads_in_batches_and_quarantines_invalid_files(target, inbox):
    (inbox / "r_9.csv").touch()
    (inbox / "_r_10.csv").write_text(SINGLE_RATING_CSV)
    with mock.patch.object(
        rating_loads, "RatingFolder", side_effect=RatingFolder
    ) as reader_spy:
        rating_loads.bulk_load(str(inbox), target, files_per_batch=5)
        assert rating_loads.bulk_load(str(inbox), target) == []
    assert [len(call.args[1]) for call in reader_spy.call_args_list] == [5, 2]
    assert_same_rows(
        target.read("rating_lines"), [(n, 1, 2, 3.0, 4) for n in range(1, 6)]
    )
    problems = dict(
        rows_of(target.read("rating_quarantine").select("file_no", "problem"))
    )
    assert problems == {
        9: "missing columns: userId, movieId, rating, timestamp",
        10: UNREADABLE_NAME_REASON,
    }
    with pytest.raises(BadInputError, match="does not exist"):
        rating_loads.bulk_load(str(inbox / "missing"), target)


def test_readers_decompress_gzip_files(spark, tmp_path):
    json_array = json.dumps([make_wiki_record(1), make_wiki_record(2)])
    file_contents = {
        "w_1.json": json_array,
        "w_2.json": json_array[:-1],
        "r_3.csv": SINGLE_RATING_CSV,
    }
    for name, text in (
        file_contents | {"m_4.csv": metadata_csv([make_metadata_entry(7)])}
    ).items():
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(text.encode()))

    records = read_array_files(spark, f"{tmp_path}/w_*")
    assert_same_rows(records.rows.select("file_no", "element_no"), [(1, 1), (1, 2)])
    assert rows_of(records.rejects.select("file_no")) == [(2,)]
    ratings_df = RatingFolder(spark, f"{tmp_path}/r_3.csv.gz").parse().rows
    assert rows_of(ratings_df.drop("file_name")) == [(3, 2, 1, 2, 3.0, 4)]
    metadata_df = MetadataFolderReader(spark, f"{tmp_path}/m_4.csv.gz").parse().rows
    assert rows_of(metadata_df.select("file_no", "title")) == [(4, "Film 7")]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_multiple_tasks_write_single_file(
    spark, tmp_path, only_for_hadoop, as_if_huge, is_mounted
):
    lines_df = (
        spark.range(2_000).orderBy("id", ascending=False).selectExpr("concat('é', id)")
    )
    path = f"{tmp_path if is_mounted else only_for_hadoop}/out/all.txt"
    write_single_file(lines_df, path, "first\r\n", "last", line_end="\r\n")
    expected = ["first", *(f"é{n}" for n in reversed(range(2_000))), "last"]
    assert (tmp_path / "out/all.txt").read_bytes().decode().split("\r\n") == expected
    assert [file.name for file in (tmp_path / "out").glob("[!.]*")] == ["all.txt"]
    with pytest.raises(FileExistsError):
        write_single_file(lines_df, path)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_archived_deliveries_are_exported_as_files(
    spark, tmp_path, only_for_hadoop, is_mounted
):
    files = file_rows(["é\r\n", "\ufeffa\r", "unended", ""], start=-1)
    output_dir = f"{tmp_path if is_mounted else only_for_hadoop}/out"
    export_deliveries(make_source_df(spark, "rating_files", files), output_dir)
    trailing_newline = "" if is_mounted else "\n"
    expected = [
        (file_no, text + trailing_newline * (file_no > 0)) for file_no, _, text in files
    ]
    assert_same_rows(
        read_folder(spark, output_dir).select("file_no", "file_text"), expected
    )
