"""Shared helpers for building test inputs and comparing results."""

import csv
import io
import json
import math
import re
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from filmloom.queries.definitions import build_definition_sql
from filmloom.schemas import METADATA_COLUMNS, SOURCE_TABLES
from filmloom.sinks.warehouse import Transaction

RATING_HEADER = "userId,movieId,rating,timestamp"


def make_wiki_record(film_id, overrides=None):
    """Build a synthetic wiki film record with an IMDb link derived from `film_id`."""
    return {
        "url": f"https://pages.example/{film_id}",
        "title": f"Film {film_id}",
        "imdb_link": f"https://index.example/title/tt{film_id:07d}/",
        "Directed by": "Ana Vell",
        **(overrides or {}),
    }


def make_metadata_entry(film_id, **overrides):
    """Build a synthetic metadata row for `film_id` with valid defaults."""
    return dict.fromkeys(METADATA_COLUMNS) | {
        "adult": "False",
        "id": str(film_id),
        "imdb_id": f"tt{film_id:07d}",
        "title": f"Film {film_id}",
        "budget": "0",
        "release_date": "1995-07-14",
        **overrides,
    }


def record_rows(records, start=1):
    return [
        (record_no, record if isinstance(record, str) else json.dumps(record))
        for record_no, record in enumerate(records, start)
    ]


def metadata_rows(entries, start=1):
    return [
        (row_no, *(entry[name] for name in METADATA_COLUMNS))
        for row_no, entry in enumerate(entries, start)
    ]


def file_rows(texts, start=1):
    return [
        (file_no, f"file_{file_no}", text) for file_no, text in enumerate(texts, start)
    ]


def metadata_csv(
    entries, columns=METADATA_COLUMNS, line_end="\n", quoting=csv.QUOTE_MINIMAL
):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerows(
        [columns, *([entry.get(name) for name in columns] for entry in entries)]
    )
    return buffer.getvalue()


def arrow_table(name, rows):
    schema = to_arrow_schema(SOURCE_TABLES[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_source_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), SOURCE_TABLES[name])


def write_tables(folder, **table_rows):
    """Write every source table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            arrow_table(name, table_rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def run_definition(data_dir, name):
    return rows_of(run_sql(data_dir, build_definition_sql(name)))


def rows_of(result):
    """Return the rows of a DataFrame, Arrow table or list as plain tuples."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_scanned_rows(df):
    """Execute a DataFrame and return the total number of rows read by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def get_shuffle_exchanges(df):
    """Return the exchanges in a DataFrame's physical plan, excluding broadcasts."""
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\bExchange .*", plan)


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows_of(side), key=_sort_key) for side in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        diffs = [
            pair
            for pair in zip(row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not diffs, f"{diffs} differ in {row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def task_metrics(spark, folder):
    """Write an event log to `folder` and yield a list populated with task metrics on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = []
    folder.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as lines:
        metrics += filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        )


@contextmanager
def stop_at_commit(after=False):
    """Inject a failure just before or after the first warehouse commit and assert it is raised."""
    original_commit = Transaction.commit

    def failing_commit(txn):
        if after:
            original_commit(txn)
        raise InterruptedError("simulated stop")

    with mock.patch.object(Transaction, "commit", failing_commit):
        with pytest.raises(Exception, match="simulated stop"):
            yield
