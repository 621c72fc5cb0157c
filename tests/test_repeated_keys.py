"""Tests for JSON objects with duplicate keys. All records are synthetic."""

import json

from pyspark.sql.functions import to_json

from filmloom.sources.json_arrays import parse_array_files, read_array_files
from filmloom.sources.json_records import (
    parse_records,
    read_json_lines,
    resolve_duplicate_keys,
)
from tests.support import (
    assert_same_rows,
    file_rows,
    record_rows,
    rows_of,
    make_source_df,
)

TEXTS = [
    '{"a":"x","A":"y","a":null}',
    r'{"b":["x"],"\u0062":{"c":1},"b ":2,"b":["y",3,"z"],"":"","":""}',
    '{"outer":{"a":1,"a":[{"b":1,"b":2}]}}',
    "{}",
]


def test_keeps_last_value_and_counts_duplicates(spark):
    raw_df = make_source_df(
        spark.newSession(), "wiki_records", record_rows([*TEXTS, '{"a":1,"a"'])
    )
    assert_same_rows(
        resolve_duplicate_keys(parse_records(raw_df)),
        [
            *[(1, "a", "null", None, 1), (1, "A", "string", ["y"], 0)],
            *[(2, "b", "list", ["y", "z"], 2), (2, "b ", "other", None, 0)],
            *[(2, "", "string", [""], 1), (3, "outer", "other", None, 0)],
        ],
    )


def test_all_readers_match_stdlib_json(spark, tmp_path):
    json_array = f"[{','.join(TEXTS)}]"
    (tmp_path / "array.json").write_text(json_array)
    (tmp_path / "lines.json").write_text("\n".join(TEXTS))
    for parsed in (
        read_json_lines(spark.newSession(), f"{tmp_path}/lines.json"),
        read_array_files(spark.newSession(), f"{tmp_path}/array.json"),
        parse_array_files(
            make_source_df(spark.newSession(), "wiki_files", file_rows([json_array]))
        ),
    ):
        actual = rows_of(parsed.rows.orderBy(*parsed.place).select(to_json("record")))
        assert [json.loads(text) for (text,) in actual] == json.loads(json_array)
