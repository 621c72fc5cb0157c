"""Tests for load recovery under injected failures, using Derby embedded in the test JVM."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from filmloom.jobs.safe_loads import (
    append_idempotent,
    make_row_loss_audit,
    replace_tables_atomically,
)
from filmloom.operators.checked import BadInputError
from filmloom.sinks.database import Database
from filmloom.workspace import materialize, scratch_scope, side_by_side, stage
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def database(spark):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(spark, jdbc_url, max_connections=2, rows_per_part=10)


@pytest.fixture
def people(spark):
    """Return a factory for synthetic pairs of duplicate rows, which a load must preserve."""
    return lambda *bounds: spark.range(*bounds, 1, 1).selectExpr(
        "id DIV 2 AS id", "'a' AS name"
    )


def table_names(database):
    subquery = "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') own"
    return {name.lower() for (name,) in rows_of(database.read(subquery))}


def test_duplicate_and_partial_writes_load_each_part_once(
    database, people, monkeypatch
):
    original_write, write_calls = Database.write, []

    def write_with_duplicates(self, name, df):
        for attempt_df in (df.filter("id % 2 = 0"), df, df, df.filter("id % 3 = 0")):
            original_write(self, name, attempt_df)
        write_calls.append(name)

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    with database.transaction() as txn:
        txn.append("people", people(0, 25))
    assert len(write_calls) == 3 and txn.reports[0].rows_loaded == 25
    assert_same_rows(database.read("people"), people(0, 25))


def test_incomplete_part_aborts_the_load(database, people, monkeypatch):
    original_write = Database.write
    monkeypatch.setattr(
        Database, "write", lambda db, name, df: original_write(db, name, df[df.id != 7])
    )
    with pytest.raises(RuntimeError, match="only 2 of 3 parts"):
        replace_tables_atomically(database, {"people": people(0, 25)})
    assert table_names(database) == set()


def test_duplicate_write_after_row_count_is_not_published(
    database, people, monkeypatch
):
    original_write, write_calls = Database.write, []
    monkeypatch.setattr(
        Database,
        "write",
        lambda *args: write_calls.append(args) or original_write(*args),
    )
    with pytest.raises(RuntimeError, match="stray rows"):
        replace_tables_atomically(
            database,
            {"people": people(0, 5)},
            audit=lambda _: original_write(*write_calls[0]),
        )
    assert table_names(database) == set()


def test_failed_publish_preserves_rows_and_table_definitions(database, people):
    with database.dialect.transaction() as sql:
        sql.run('CREATE TABLE films ("id" BIGINT PRIMARY KEY, "name" VARCHAR(5))')
        sql.run('CREATE TABLE votes ("id" BIGINT REFERENCES films, "name" VARCHAR(5))')
    null_names_df = people(0, 6).withColumn("name", lit(None).cast("string"))
    old_tables = {"films": people(0, 6).distinct(), "votes": null_names_df}
    replace_tables_atomically(database, old_tables)

    new_tables = {
        "films": people(10, 14).distinct(),
        "extra": people(0, 1),
        "votes": people(10, 16),
    }
    with pytest.raises(Py4JJavaError, match="foreign key"):
        replace_tables_atomically(database, new_tables)
    assert table_names(database) == {"films", "votes"}
    for name, expected_df in old_tables.items():
        assert_same_rows(database.read(name), expected_df)

    replace_tables_atomically(database, new_tables | {"votes": people(10, 14)})
    assert_same_rows(database.read("votes"), people(10, 14))
    assert table_names(database) == {"films", "votes", "extra"}


def test_concurrent_loads_of_same_batch_reject_the_later_commit(database, people):
    append_idempotent(database, "people", people(0, 1), "daily", 1)
    with pytest.raises(
        Py4JJavaError, match="duplicate key"
    ), database.transaction() as slow_txn:
        slow_txn.append("people", people(2, 3))
        slow_txn.mark_batch("people/daily", 2)
        append_idempotent(database, "people", people(2, 3), "daily", 2)
    assert database.read("people").count() == 2


def test_append_idempotent_skips_replayed_batches(target, people):
    batches = [
        ("sender's", 0),
        ("sender's", 0),
        ("sender's", 1),
        ("sender's", 0),
        ("other", 0),
    ]
    reports = [
        append_idempotent(target, "people", people(0, 2), *batch) for batch in batches
    ]
    assert list(map(len, reports)) == [1, 0, 1, 0, 1]
    assert rows_of(target.read("people")) == [(0, "a")] * 6


def test_old_rows_stay_readable_until_refresh_passes_audit(target, people):
    replace_tables_atomically(target, {"films": people(0, 4), "votes": people(0, 10)})
    new_tables = {"films": people(0, 6), "votes": people(0, 7)}
    with pytest.raises(BadInputError, match="votes would shrink from 10 rows to 7"):
        replace_tables_atomically(
            target, new_tables, make_row_loss_audit(target, max_loss=0.2)
        )
    assert [target.read(name).count() for name in new_tables] == [4, 10]
    replace_tables_atomically(
        target, new_tables, make_row_loss_audit(target, max_loss=0.5)
    )
    assert [target.read(name).count() for name in new_tables] == [6, 7]


def test_scratch_scope_deletes_only_its_own_folders(spark, shared_entries):
    existing_dfs = [stage(spark.range(1)), materialize(spark.range(2))]
    entries_before = shared_entries()
    with pytest.raises(InterruptedError), scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark), side_by_side(spark) as submit:
            inner_future = submit(stage, spark.range(4))
        assert not Path(
            inner_future.result().inputFiles()[0].removeprefix("file:")
        ).exists()
        with ThreadPoolExecutor(1) as pool:
            other_job_df = pool.submit(stage, spark.range(5)).result()
        assert outer_df.count() == 3
        raise InterruptedError
    assert [df.count() for df in (*existing_dfs, other_job_df)] == [1, 2, 5]
    assert len(shared_entries() - entries_before) == 1
