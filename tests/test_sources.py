"""Tests for the file readers. All file contents, including malformed ones, are synthetic."""

import csv
import json
import random

import pytest
from pyspark.sql.functions import col, posexplode, to_json

from filmloom.functions.csv_text import split_rows
from filmloom.jobs.film_database import build_from_folders
from filmloom.queries.loads import delivery_report
from filmloom.sources.csv_rows import read_csv_rows
from filmloom.sources.csv_tables import read_csv_table
from filmloom.sources.folders import UNREADABLE_NAME_REASON, read_folder
from filmloom.sources.json_arrays import parse_array_files, read_array_files
from filmloom.sources.json_records import read_json_lines
from filmloom.sources.metadata_csv import parse_metadata_files
from filmloom.sources.rating_csv import RatingFolder, parse_rating_files
from tests import awkward
from tests.support import (
    RATING_HEADER,
    assert_same_rows,
    make_metadata_entry,
    file_rows,
    make_wiki_record,
    metadata_csv,
    rows_of,
    settings,
    make_source_df,
    write_tables,
)

TINY_SPLITS = {"spark.sql.files.maxPartitionBytes": 700}


def test_file_number_is_parsed_from_folder_or_file_name(spark, tmp_path):
    (tmp_path / "file_no=12").mkdir()
    for name in ("file_no=12/part-7.txt", "ratings_0034.csv", "unnumbered.csv"):
        (tmp_path / name).write_text(name)
    files_df = read_folder(spark, str(tmp_path)).select("file_no", "file_text")
    assert dict(rows_of(files_df)) == {
        12: "file_no=12/part-7.txt",
        34: "ratings_0034.csv",
        0: "unnumbered.csv",
    }


def write_files(spark, folder, texts):
    """Write each text to a numbered file and return the same contents as a DataFrame."""
    for file_no, _, text in file_rows(texts):
        (folder / f"sender's file {file_no}.txt").write_bytes(text.encode())
    return make_source_df(spark, "rating_files", file_rows(texts))


def test_rating_files_are_split_without_changing_the_result(spark, tmp_path):
    texts = [text for _, _, text in awkward.generate_tables()["rating_files"]]
    texts += [
        "\ufeff",
        f"{RATING_HEADER}\r",
        f"{RATING_HEADER}\n\r",
        texts[1] + "1,2,3,4\r\r\nx",
    ]
    unsplit = parse_rating_files(write_files(spark, tmp_path, texts))
    with settings(spark, TINY_SPLITS):
        split = RatingFolder(spark, str(tmp_path)).parse()
    assert_same_rows(split.rows.drop("file_name"), unsplit.rows.drop("file_name"))
    reject_exprs = (
        "file_no",
        "line_no",
        "problem",
        "IF(line_no IS NULL, NULL, raw_text)",
    )
    assert_same_rows(
        *(parsed.rejects.selectExpr(*reject_exprs) for parsed in (split, unsplit))
    )


def test_json_arrays_are_split_without_changing_the_result(spark, tmp_path):
    edge_case = {
        "a": '}],[{\\"é\\' * 150,
        "b": [{"c": [n, {}]} for n in range(150)],
        "}": "\\",
    }
    elements = [
        item
        for n in range(12)
        for item in (make_wiki_record(n), edge_case, n, ["}", {}], "]}")
    ]
    valid = [
        json.dumps(elements),
        json.dumps(elements, indent=1, ensure_ascii=False),
        " [\n] ",
    ]
    malformed = [
        valid[0][:-1],
        valid[0][:9_000],
        valid[0] * 2,
        "\ufeff[{}]",
        "[{}]}",
        "[{},]",
        "{}",
    ]
    malformed += [
        "",
        "[",
        "[,]",
        "[{} {}]",
        "[NaN]",
        "[{}],[{}]",
        valid[0].replace(", 7,", ", x,"),
    ]
    from_table = parse_array_files(write_files(spark, tmp_path, valid + malformed))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        from_folder = read_array_files(spark, str(tmp_path))
    indexed_elements = [
        (file_no, *item) for file_no in (1, 2) for item in enumerate(elements, 1)
    ]
    for parsed in (from_table, from_folder):
        actual = rows_of(parsed.rows.select("file_no", "element_no", to_json("record")))
        expected_objects = [
            item for item in indexed_elements if isinstance(item[2], dict)
        ]
        assert [
            (*position, json.loads(text)) for *position, text in sorted(actual)
        ] == expected_objects
        expected_rejects = [
            item[:2] for item in indexed_elements if item not in expected_objects
        ]
        expected_rejects += [
            (file_no, None) for file_no in range(4, 4 + len(malformed))
        ]
        assert_same_rows(
            parsed.rejects.select("file_no", "element_no"), expected_rejects
        )


def test_array_exceeding_variant_size_limit_returns_all_records(spark, tmp_path):
    text = json.dumps(
        [make_wiki_record(n, {"Plot": "word " * 6_000}) for n in range(5_000)]
    )
    assert len(text) > 150e6
    (tmp_path / "films.json").write_text(text)
    files_df = read_folder(spark, str(tmp_path))
    for parsed in (read_array_files(spark, str(tmp_path)), parse_array_files(files_df)):
        assert rows_of(parsed.items.groupBy("problem").count()) == [(None, 5_000)]


def test_files_ignored_by_spark_are_quarantined(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "_temporary").mkdir(parents=True)
    for name in ("r_3.csv", "_SUCCESS", ".r_5.csv", "_temporary/r_6.csv"):
        (input_dir / name).touch()
    (input_dir / "_r_4.csv").write_text(f"{RATING_HEADER}\n1,2,3,4")
    build_from_folders(*[str(input_dir)] * 3, warehouse)
    quarantined = rows_of(
        warehouse.read("quarantine").select("stage", "place", "problem")
    )
    actual = [
        (stage, json.loads(position)["file_no"], reason == UNREADABLE_NAME_REASON)
        for stage, position, reason in quarantined
    ]
    stages = "wiki_files", "metadata_files", "rating_files"
    assert_same_rows(actual, [(stage, n, n == 4) for stage in stages for n in (3, 4)])


def test_json_lines_preserve_order_across_splits(spark, tmp_path):
    (tmp_path / "records.jsonl").write_text(
        "".join(f'{{"n": {n}}}\n' for n in range(500))
    )
    with settings(spark, TINY_SPLITS):
        records_df = read_json_lines(spark, str(tmp_path)).rows.orderBy("record_no")
        numbers = rows_of(records_df.select(col("record")["n"].cast("int")))
    assert numbers == [(n,) for n in range(500)]


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_table_pads_short_rows_and_rejects_malformed_rows(
    spark, tmp_path, multiline
):
    lines = [
        "extra,n,text",
        'x,1," a,""b""\\"',
        "x,2",
        "x,NA,NA",
        "x,3,a,b",
        "x,three,a",
    ]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    column_types = {"text": "string", "n": "int"}
    parsed = read_csv_table(spark, str(tmp_path), column_types, multiline=multiline)
    valid_df = parsed.rows.orderBy("row_no").drop("row_no")
    assert rows_of(valid_df) == [(' a,"b"\\', 1), (None, 2), (None, None)]
    problems = rows_of(parsed.rejects.orderBy("row_no").select("problem"))
    assert problems == [("more fields than the header",), ("malformed n",)]


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_csv_rows_are_independent_of_split_boundaries(spark, tmp_path, lines_per_chunk):
    rng = random.Random(lines_per_chunk)
    tokens = ['"', '""', ',"', ",", "\n", "\n", "\r\n", *"\r🎬a"]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(900))) + "\n" for _ in range(25)
    ]
    texts += [
        "\n\r\n\n\na,b\n1,2\n",
        'a\n"' + "x\n" * 900 + '"\nb\n',
        'a\n"never\nclosed\n\nb\n',
    ]
    files_df = write_files(spark, tmp_path, texts).withColumn(
        "name", col("file_no").cast("string")
    )
    unsplit_df = files_df.select("name", posexplode(split_rows(col("file_text")))).sort(
        "name", "pos"
    )
    with settings(spark, TINY_SPLITS):
        split_df = read_csv_rows(spark, str(tmp_path), lines_per_chunk)
    actual_df = split_df.orderBy("row_no").select("is_header", "raw_text")
    assert rows_of(actual_df) == rows_of(unsplit_df.selectExpr("pos = 0", "col"))


def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rows = [(n, f'"{n}",\r\n\n' * (n % 7) + "end") for n in range(400)] + [
        (400, "a\uffffb")
    ]
    with open(tmp_path / "table.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("n", "text"), *rows])
    with settings(spark, TINY_SPLITS):
        parsed = read_csv_table(
            spark, str(tmp_path), {"n": "int", "text": "string"}, multiline=True
        )
    assert rows_of(parsed.items.orderBy("row_no").select("n", "text")) == rows
    assert parsed.items.select("row_no.block").distinct().count() > 10


def test_mismatched_csv_headers_raise(spark, tmp_path):
    write_files(spark, tmp_path, ["a,b\n1,2\n", "b,a\n2,1\n"])
    with pytest.raises(Exception, match="the header differs"):
        read_csv_table(spark, str(tmp_path), {"a": "int"}, multiline=True).stored()


def test_large_quoted_field_is_not_truncated(spark):
    overview = 'A "quoted" line, then a break.\r\n' * 40_000
    files = file_rows([metadata_csv([make_metadata_entry(1, overview=overview)])])
    parsed = parse_metadata_files(make_source_df(spark, "metadata_files", files))
    assert rows_of(parsed.rows.select("overview")) == [(overview,)]


def test_delivery_report_lists_rejection_reasons(spark, tmp_path):
    headers = ["user,movieId,rating,timestamp", "movieId,userId,rating,timestamp"]
    data_dir = write_tables(
        tmp_path,
        wiki_files=file_rows(["[]", "[{}"]),
        metadata_files=file_rows([metadata_csv([]).replace("budget", "cost"), '"']),
        rating_files=file_rows(headers),
    )
    report_df = delivery_report(spark, data_dir).orderBy("source_table", "file_no")
    assert [row.rejection for row in report_df.collect()] == [
        "missing columns: budget",
        "odd number of double quotes",
        "missing columns: userId",
        "header is not exactly userId,movieId,rating,timestamp",
        None,
        "not one complete JSON array",
    ]
