"""Tests for the file-based warehouse and SQL database sinks, using Derby embedded in the test JVM."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from filmloom.operators.layout import range_partition_by
from filmloom.schemas import SchemaError
from filmloom.sinks import warehouse as warehouse_module
from filmloom.sinks.database import Database
from filmloom.sinks.loading import TableExistsError
from tests.support import assert_same_rows, rows_of, count_scanned_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id bigint, name string"
    ).coalesce(1)


def test_create_append_replace_and_clear(target, frame):
    with target.transaction() as txn:
        txn.create("people", frame((1, "a"), (None, None)))
        txn.append("people", frame((1, "a")).select("name", "id"))
    assert [report.rows_loaded for report in txn.reports] == [2, 1]
    assert_same_rows(target.read("people"), [(1, "a"), (1, "a"), (None, None)])

    with target.transaction() as txn:
        txn.replace("people", frame((2, "b")).select("name", "id"))
    assert rows_of(target.read("people")) == [(2, "b")]

    with target.transaction() as txn:
        txn.clear("people")
    assert (
        target.read("people").isEmpty()
        and target.read("people").dtypes == frame().dtypes
    )


def test_rejected_and_failed_transactions_preserve_existing_rows(target, frame):
    with target.transaction() as txn:
        txn.create("people", frame((1, "a")))
    with pytest.raises(TableExistsError), target.transaction() as txn:
        txn.create("people", frame())
    for incompatible_df in (
        frame().drop("name"),
        frame().withColumn("id", lit("text")),
    ):
        with pytest.raises(SchemaError), target.transaction() as txn:
            txn.replace("people", incompatible_df)
    failing_df = frame((2, "b")).withColumn(
        "name", raise_error("simulated stop").cast("string")
    )
    with pytest.raises(Exception, match="simulated stop"), target.transaction() as txn:
        txn.replace("people", failing_df)
    assert rows_of(target.read("people")) == [(1, "a")]


def test_rejected_load_creates_no_table(target, frame):
    with target.transaction() as txn:
        txn.create("people", frame((1, "a")))
    with pytest.raises(SchemaError), target.transaction() as txn:
        txn.create("others", frame((2, "b")))
        txn.append("people", frame().drop("name"))
    with target.transaction() as txn:
        txn.create("others", frame((3, "c")))
    assert rows_of(target.read("others")) == [(3, "c")]


def test_count_by_and_range_partitioned_read(target, frame):
    rows = [(None, "a"), (-7, "b"), (-7, "c"), (50, "d"), (2**40, "e")]
    with target.transaction() as txn:
        txn.create("people", frame(*rows))
    if isinstance(target, Database):
        target = Database(target.spark, target.options["url"], max_connections=3)
        assert target.read("people", split_by="id").rdd.getNumPartitions() == 3
    assert_same_rows(target.read("people", split_by="id"), rows)
    assert_same_rows(
        target.count_by("people", "id"), [(None, 1), (-7, 2), (50, 1), (2**40, 1)]
    )


def test_lookup_on_range_partitioned_table_avoids_full_scan(spark, warehouse, frame):
    people_df = spark.range(400_000).selectExpr(
        "id * 7919 % 400000 AS id", "'old' AS name"
    )
    with warehouse.transaction() as txn:
        txn.create("people", range_partition_by("id", people_df))
        txn.upsert("people", frame((5, "new")), ["id"])
    keys_df = frame((5, None), (399_000, None), (None, None)).select("id")
    matched_df = warehouse.snapshot().look_up("people", keys_df)
    assert_same_rows(matched_df, [(5, "new"), (399_000, "old")])
    assert count_scanned_rows(matched_df) < 50_000
    assert warehouse.snapshot().look_up("people", spark.range(-500, 500)).count() == 500


def test_repeated_appends_stay_within_folder_limit(warehouse, frame, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 4)
    rows = [(step % 3, f"name {step * 7 % 10}") for step in range(14)]
    for row in rows:
        with warehouse.transaction() as txn:
            txn.append("log", frame(row))
            txn.keep_greatest("best", frame(row), ["id"], ["name"])
        assert (
            len({Path(file).parent for file in warehouse.read("log").inputFiles()}) <= 4
        )
    assert_same_rows(warehouse.read("log"), rows)
    assert_same_rows(warehouse.read("best"), list(dict(sorted(rows)).items()))


def test_warehouse_commit_is_atomic_across_tables(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.create("people", frame((1, "a")))
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.append("people", frame((2, "b")))
        txn.create("others", frame((3, "c")))
        raise InterruptedError
    snapshot = warehouse.snapshot()
    assert rows_of(snapshot.read("people")) == [(1, "a")] and not snapshot.has_table(
        "others"
    )
    assert [Path(folder).parent.name for folder in snapshot.unused_folders()] == [
        "others",
        "people",
    ]
    assert rows_of(warehouse.load_history().drop("seconds")) == [(1, "people", 1)]


def test_concurrent_writes_reject_the_later_commit(warehouse, frame):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        slow_txn.append("people", frame((1, "a")))
        with warehouse.transaction() as fast_txn:
            fast_txn.append("people", frame((2, "b")))
    assert rows_of(warehouse.read("people")) == [(2, "b")]


@pytest.mark.parametrize("base_size", [3, 3_000])
def test_merges_match_reference_model_across_compactions(
    warehouse, frame, monkeypatch, base_size
):
    monkeypatch.setattr(warehouse_module, "MAX_LAYERS", 3)
    rng = random.Random(base_size)
    expected = [(key, "base") for key in [None, 0, *range(base_size)]]
    with warehouse.transaction() as txn:
        txn.create("people", frame(*expected))
    for step in range(8):
        keys = rng.sample([None, *range(6)], 3)
        rows = [(key, f"step {step}") for key in keys]
        with warehouse.transaction() as txn:
            if step == 4:
                keys = []
                txn.append("people", frame(*rows))
            elif step % 2:
                group_keys_df, rows = frame(*rows).select("id"), rows[:1] * 2
                txn.replace_groups("people", group_keys_df, frame(*rows))
            else:
                txn.upsert("people", frame(*rows), ["id"])
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(warehouse.read("people"), expected)
    assert (
        warehouse.load_history().filter("commit_no > 1 AND rows_loaded > 100").isEmpty()
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_merged_table_read_spreads_hot_key_across_partitions(
    warehouse, frame, as_if_huge, hot_id
):
    retained_rows, replaced_rows = (
        [(key, f"row {n}") for n in range(400)] for key in (hot_id, 8)
    )
    with warehouse.transaction() as txn:
        txn.create("people", frame(*retained_rows, *replaced_rows, (1, "a"), (2, "b")))
    with warehouse.transaction() as txn:
        txn.replace_groups(
            "people", frame((8, ""), (2, "")).select("id"), frame((8, "new"))
        )

    stored_df = warehouse.read("people")
    assert_same_rows(stored_df, [*retained_rows, (1, "a"), (8, "new")])
    partition_rows = rows_of(stored_df.select(spark_partition_id(), "name"))
    assert (
        max(Counter(partition_id for partition_id, _ in partition_rows).values()) < 300
    )
