"""Incrementally load a folder of any number of files in batches, tracking them in a ledger table.

Each batch commits its rows, quarantined records and ledger entries atomically. An interrupted load
therefore keeps its committed batches, and a rerun reads only the remaining files.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from filmloom.filesystem import Location
from filmloom.operators.checked import BadInputError, Checked
from filmloom.plans.deliveries import count_items_per_file
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.progress import ProgressCallback
from filmloom.sinks.targets import TargetTransaction, Target
from filmloom.sources.folders import list_folder
from filmloom.sources.json_arrays import read_array_files
from filmloom.sources.listing import batch_files
from filmloom.sources.metadata_csv import MetadataFolderReader
from filmloom.workspace import scratch_scope

BULK_BYTES_PER_CORE = 2**30
FILE_KEY_COLUMNS = ["file_no", "file_name"]


@dataclass(frozen=True)
class Feed:
    """A source file type, defined by its batch reader and the target table for valid records."""

    table: str
    read: Callable[[SparkSession, pa.Table], Checked]

    @property
    def quarantine(self) -> str:
        return f"{self.table}_quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.table}_ledger"


FEEDS = {
    "wiki_files": Feed("wiki_elements", read_array_files),
    "metadata_files": Feed(
        "metadata_rows", lambda *args: MetadataFolderReader(*args).parse()
    ),
}


def load_in_batches(
    path: str,
    target: Target,
    ledger_table: str,
    load_batch: Callable[[pa.Table, TargetTransaction], None],
    files_per_batch: int = 10_000,
    bytes_per_batch: int | None = None,
    on_progress: ProgressCallback = None,
) -> list[LoadReport]:
    """Call ``load_batch`` on the files missing from ``ledger_table``, one batch per transaction.

    ``load_batch`` must record the files in the ledger. Listing, the ledger anti-join and batching
    run as Spark jobs, so the driver holds only one batch of file names at a time. An initial load
    with no files runs one empty batch so that it can create its tables.
    """
    spark = target.spark
    snapshot = target.snapshot()
    reports = []
    max_bytes = (
        bytes_per_batch or spark.sparkContext.defaultParallelism * BULK_BYTES_PER_CORE
    )

    def commit_batch(batch: pa.Table) -> None:
        with scratch_scope(spark), target.transaction(on_progress) as changes:
            load_batch(batch, changes)
        reports.extend(changes.reports)

    with scratch_scope(spark):
        new_files, is_initial_load = _list_files(spark, path), not snapshot.has_table(
            ledger_table
        )
        if not is_initial_load:
            new_files = new_files.join(
                snapshot.read(ledger_table), FILE_KEY_COLUMNS, "anti"
            )
        for batch in batch_files(new_files, files_per_batch, max_bytes):
            commit_batch(batch)
        if is_initial_load and not reports:
            commit_batch(new_files.limit(0).toArrow())
    return reports


def load_folder(
    path: str, feed: Feed, target: Target, **batch_options
) -> list[LoadReport]:
    """Append the raw records from a folder's new files, each with its position in its source file.

    The ledger gets one row per file, including empty and rejected files, with ``n_bytes``, the
    valid (``n_good``) and quarantined (``n_set_aside``) record counts, and any file-level
    ``rejection`` reason. See ``load_in_batches`` for the options.
    """

    def load_batch(batch: pa.Table, changes: TargetTransaction) -> None:
        parsed = feed.read(target.spark, batch)
        files = target.spark.createDataFrame(batch)
        record_counts = count_items_per_file(parsed, "file_name")
        ledger_entries = files.join(record_counts, "file_name", "left").fillna(
            0, ["n_good", "n_set_aside"]
        )
        changes.append(feed.table, parsed.rows)
        changes.append(feed.quarantine, parsed.rejects)
        changes.append(feed.ledger, ledger_entries)

    return load_in_batches(path, target, feed.ledger, load_batch, **batch_options)


def audit_folder(path: str, feed: Feed, target: Target) -> DataFrame:
    """Reconcile the folder listing, ledger and stored rows without reading any source file.

    Returns every file found in any of the three, with its ledger entry, its stored row count
    (``n_stored``) and the first matching ``state``: 'miscounted' (stored and loaded counts differ),
    'waiting' (not loaded yet), 'gone' (missing from the folder), 'resized' (size changed after
    loading, e.g. the producer was still writing it), 'rejected', or otherwise 'loaded'.
    """
    snapshot = target.snapshot()
    current_files = _list_files(target.spark, path).withColumnRenamed(
        "n_bytes", "n_bytes_now"
    )
    stored_counts = (
        snapshot.read(feed.table)
        .groupBy(FILE_KEY_COLUMNS)
        .agg(count("*").alias("n_stored"))
    )
    state = (
        when(col("n_stored") != col("n_good"), "miscounted")
        .when(isnull("n_bytes"), "waiting")
        .when(isnull("n_bytes_now"), "gone")
        .when(col("n_bytes") != col("n_bytes_now"), "resized")
        .when(isnotnull("rejection"), "rejected")
        .otherwise("loaded")
    )
    count_columns = ["n_good", "n_set_aside", "n_stored"]
    return (
        snapshot.read(feed.ledger)
        .join(current_files, FILE_KEY_COLUMNS, "full")
        .join(stored_counts, FILE_KEY_COLUMNS, "full")
        .fillna(0, count_columns)
        .select(*FILE_KEY_COLUMNS, state.alias("state"), *count_columns, "rejection")
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).matches():
        raise BadInputError(f"{path} does not exist")
    return list_folder(spark, path)
