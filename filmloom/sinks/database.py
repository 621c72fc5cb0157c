"""Load SQL database tables from many executors and commit the changes atomically.

Executors never write directly to a target table. Rows are first saved as part files of bounded
size, and each part is loaded into a staging table, tagged with its part number and task attempt ID.
If a task is lost, even after committing, its retry only adds a duplicate under another attempt ID,
and deduplication keeps one complete copy of each part. A single SQL transaction then applies the
deletes and inserts to the target tables, preserving their definitions, indexes and grants.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from filmloom.operators.reshape import union_all
from filmloom.schemas import SchemaError, quoted
from filmloom.sinks.jdbc import Dialect
from filmloom.sinks.loading import (
    LoadReport,
    TableExistsError,
    nested_as_json,
    timed_load,
)
from filmloom.sinks.progress import ProgressTracker, ProgressCallback
from filmloom.workspace import ScratchSpace, side_by_side

log = logging.getLogger(__name__)

ROWS_PER_INSERT_BATCH = 10_000
STAGING_PREFIX = "filmloom_staging_"
BATCH_LEDGER = "filmloom_batches"

_PART = "filmloom_part"
_ATTEMPT = "filmloom_attempt"
_LEDGER_COLUMNS = "sender VARCHAR(255) NOT NULL, batch_id NUMERIC(19) NOT NULL, PRIMARY KEY (sender, batch_id)"


class Database:
    """An SQL database with the loading interface of a Warehouse. Arrays are stored as JSON text.

    ``properties`` holds the credentials and any other JDBC options. A failed task only reloads one
    part of at most ``rows_per_part`` rows, and progress is reported after each part.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
        rows_per_part: int = 1_000_000,
    ):
        self.spark = spark
        self.max_connections = max_connections
        self.rows_per_part = rows_per_part
        self.options = {
            "url": url,
            "batchsize": ROWS_PER_INSERT_BATCH,
            "fetchsize": ROWS_PER_INSERT_BATCH,
            "numPartitions": max_connections,
            **(properties or {}),
        }
        self.dialect = Dialect(spark, self.options)

    def snapshot(self) -> "Database":
        """Return self, since database reads always see the current state."""
        return self

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table over one connection, or in parallel by ranges of an integer column."""
        partitioning = {}
        if split_by:
            column = self.dialect.quoted(split_by)
            bounds_query = (
                f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}) ends"
            )
            low, high = self.read(bounds_query).first()
            partitioning = {
                "partitionColumn": split_by,
                "lowerBound": low or 0,
                "upperBound": high or 0,
            }
        return self.spark.read.format("jdbc").load(
            dbtable=name, **self.options, **partitioning
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. As in Spark, an unqueryable table counts as missing."""
        try:
            self.read(name)
        except (AnalysisException, Py4JJavaError):
            return False
        return True

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether this batch of the stream, or a later one, has been committed."""
        if not self.has_table(BATCH_LEDGER):
            return False
        query = (
            f"SELECT COUNT(*) FROM {BATCH_LEDGER} WHERE sender = ? AND batch_id >= ?"
        )
        with self.dialect.transaction() as txn:
            return txn.count(query, stream, batch_id) > 0

    def count_by(self, name: str, column: str) -> DataFrame:
        """Return ``n_rows`` per value of an integer column, aggregated in the database."""
        key = self.dialect.quoted(column)
        query = f"(SELECT {key}, COUNT(*) AS n FROM {name} GROUP BY {key}) counted"
        return self.read(query, column).select(
            column, col("n").cast("bigint").alias("n_rows")
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Append rows with Spark's JDBC writer, which commits per task and is at-least-once."""
        df.write.format("jdbc").mode("append").save(dbtable=name, **self.options)

    @contextmanager
    def transaction(
        self, on_progress: ProgressCallback = None
    ) -> Iterator["DatabaseLoad"]:
        """Stage changes and commit them if the block succeeds. Always clean up staging data."""
        load = DatabaseLoad(self, on_progress)
        try:
            yield load
            load.commit()
        finally:
            load.release()


@dataclass(frozen=True)
class _StagedChange:
    table: str
    rows: DataFrame
    staging: str
    n_rows: int


class DatabaseLoad:
    """A set of staged database changes that are committed atomically."""

    def __init__(self, database: Database, on_progress: ProgressCallback):
        self._database = database
        self._dialect = database.dialect
        self._on_progress = on_progress
        self._changes: list[_StagedChange] = []
        self._new_tables: dict[str, str] = {}
        self._emptied: list[str] = []
        self._marks: list[tuple[str, int]] = []
        self._scratch = ScratchSpace(database.spark)
        self._staging_tables = []
        self.reports: list[LoadReport] = []

    def has_table(self, name: str) -> bool:
        return name in self._new_tables or self._database.has_table(name)

    def has_batch(self, stream: str, batch_id: int) -> bool:
        return self._database.has_batch(stream, batch_id)

    def read(self, name: str) -> DataFrame:
        """Read the table with staged changes applied. The result is only valid until commit."""
        staged_dfs = [change.rows for change in self._changes if change.table == name]
        if name in self._new_tables or name in self._emptied:
            return union_all(*staged_dfs)
        return union_all(self._database.read(name), *staged_dfs)

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table, raising TableExistsError if it already exists."""
        if self.has_table(name):
            raise TableExistsError(f"table {name} exists in the database")
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it is missing."""
        self._changes.append(self._staged(name, df))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace all rows, creating the table if it is missing."""
        staged = self._staged(name, df)
        self._changes = [
            *(change for change in self._changes if change.table != name),
            staged,
        ]
        self._emptied.append(name)

    def clear(self, name: str) -> None:
        """Delete all rows, keeping the table."""
        self.replace(name, self.read(name).filter(lit(False)))

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Record a batch ID atomically with its rows. If two loads race to record it, one fails."""
        if not self.has_table(BATCH_LEDGER):
            self._new_tables[BATCH_LEDGER] = _LEDGER_COLUMNS
        self._marks.append((stream, batch_id))

    def commit(self) -> None:
        """Commit all staged changes in one SQL transaction.

        Tables are created first because DDL triggers an implicit commit in some databases. Deletes
        run in the reverse order of inserts to satisfy foreign key constraints.
        """
        with self._dialect.transaction() as txn:
            for name, columns in self._new_tables.items():
                txn.run(f"CREATE TABLE {name} ({columns})")
            for ledger_entry in self._marks:
                txn.run(f"INSERT INTO {BATCH_LEDGER} VALUES (?, ?)", *ledger_entry)
            for name in reversed(self._emptied):
                txn.run(f"DELETE FROM {name}")
            for change in self._changes:
                columns = ", ".join(map(self._dialect.quoted, change.rows.columns))
                query = f"SELECT {columns} FROM {change.staging}"
                # An executor marked as lost may still have written rows after deduplication.
                if (
                    txn.run(f"INSERT INTO {change.table} ({columns}) {query}")
                    != change.n_rows
                ):
                    raise RuntimeError(
                        f"stray rows were staged for {change.table}; load it again"
                    )

    def release(self) -> None:
        """Remove this load's part files and staging tables without masking the load's outcome."""
        self._scratch.release()
        for staging in self._staging_tables:
            try:
                with self._dialect.transaction() as txn:
                    txn.run(f"DROP TABLE {staging}")
            except Py4JJavaError as error:
                log.warning("could not drop %s: %s", staging, error.java_exception)

    def _staged(self, name: str, df: DataFrame) -> _StagedChange:
        df = self._fitted(name, nested_as_json(df))
        folder = self._scratch.new_folder("parts")
        df.write.option("maxRecordsPerFile", self._database.rows_per_part).parquet(
            folder
        )
        parts_df = self._database.spark.read.schema(df.schema).parquet(folder)
        staging = STAGING_PREFIX + uuid.uuid4().hex
        report = timed_load(
            name, partial(self._send, parts_df, folder, staging), self._on_progress
        )
        self.reports.append(report)
        return _StagedChange(name, parts_df, staging, report.rows_loaded)

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        """Align column order and types with the target table, or schedule the table's creation."""
        if not self.has_table(name):
            self._new_tables[name] = self._dialect.column_definitions(df.schema)
            return df
        target_schema = self.read(name).schema
        mismatched = {c.lower() for c in target_schema.names} ^ {
            c.lower() for c in df.columns
        }
        if mismatched:
            raise SchemaError(
                f"columns do not fit table {name}: {', '.join(sorted(mismatched))}"
            )
        try:
            aligned_df = df.to(target_schema.toNullable())
        except AnalysisException as error:
            raise SchemaError(f"types do not fit table {name}: {error}") from error
        # Replace the column metadata to drop length limits; the target table enforces them.
        columns = (
            col(quoted(c)).alias(c, metadata={"table": name})
            for c in target_schema.names
        )
        return aligned_df.select(*columns)

    def _send(
        self, df: DataFrame, folder: str, staging: str, tracker: ProgressTracker
    ) -> int:
        """Load each part into a new staging table exactly once and return the total row count."""
        spark = self._database.spark
        parts = df.groupBy(col("_metadata.file_name").alias(_PART)).count().collect()
        columns = self._dialect.column_definitions(_with_task_attempt(df, 0).schema)
        with self._dialect.transaction() as txn:
            txn.run(f"CREATE TABLE {staging} ({columns})")
        self._staging_tables.append(staging)

        def load_part(part_id: int, file_name: str, n_rows: int) -> None:
            part_df = spark.read.schema(df.schema).parquet(f"{folder}/{file_name}")
            self._database.write(
                staging, _with_task_attempt(part_df.coalesce(1), part_id)
            )
            tracker.update({part_id: n_rows})

        with side_by_side(spark, self._database.max_connections) as submit:
            for part_id, part in enumerate(parts):
                submit(load_part, part_id, *part)
        row_counts = [n_rows for _, n_rows in parts]
        self._keep_one_copy(staging, row_counts)
        return sum(row_counts)

    def _keep_one_copy(self, staging: str, counts: list[int]) -> None:
        """Deduplicate to the latest complete attempt per part, and raise if a part has none."""
        part, attempt = map(self._dialect.quoted, (_PART, _ATTEMPT))
        query = f"SELECT {part}, {attempt}, COUNT(*) AS n FROM {staging} GROUP BY {part}, {attempt}"
        attempts = self._database.read(f"({query}) copies").collect()
        attempts = sorted(tuple(map(int, row)) for row in attempts)
        latest = {
            part_id: task_id for part_id, task_id, n in attempts if n == counts[part_id]
        }
        if len(latest) < len(counts):
            raise RuntimeError(
                f"only {len(latest)} of {len(counts)} parts reached {staging} whole"
            )
        with self._dialect.transaction() as txn:
            for part_id in {
                part_id
                for part_id, task_id, _ in attempts
                if task_id != latest[part_id]
            }:
                predicate = f"{part} = ? AND {attempt} <> ?"
                txn.run(
                    f"DELETE FROM {staging} WHERE {predicate}", part_id, latest[part_id]
                )


def _with_task_attempt(df: DataFrame, part_id: int) -> DataFrame:
    @arrow_udf("bigint")
    def task_attempt(part_ids: pa.Array) -> pa.Array:
        return pa.repeat(
            pa.scalar(TaskContext.get().taskAttemptId(), pa.int64()), len(part_ids)
        )

    tagged_df = df.withColumn(_PART, lit(part_id))
    return tagged_df.withColumn(_ATTEMPT, task_attempt.asNondeterministic()(_PART))
