"""Load incoming rating files into the ratings tables.

Rows, quarantined records and the ledger of loaded files are committed atomically, so rerunning an
interrupted load never drops or duplicates a row.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from filmloom.jobs.folder_loads import FILE_KEY_COLUMNS, load_in_batches
from filmloom.operators.checked import Checked
from filmloom.operators.reshape import labelled_union
from filmloom.schemas import RATINGS
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.progress import ProgressCallback
from filmloom.sinks.targets import TargetTransaction, Target
from filmloom.sinks.warehouse import Snapshot, Transaction, Warehouse
from filmloom.sources.rating_csv import RatingFolder, parse_rating_files
from filmloom.workspace import materialize, stage

RATING_COLUMNS = tuple(RATINGS.fieldNames())


def _filter_new_files(
    ledger_table: str, files: DataFrame, keys: list[str], tables: Snapshot
) -> DataFrame:
    return (
        files.join(tables.read(ledger_table), keys, "anti")
        if tables.has_table(ledger_table)
        else files
    )


def _load_batch(files: DataFrame, parsed: Checked, changes: TargetTransaction) -> None:
    changes.append("rating_lines", parsed.rows.select("file_no", *RATING_COLUMNS))
    changes.append("rating_quarantine", parsed.rejects)
    changes.append("loaded_files", files.select(*FILE_KEY_COLUMNS))


def load_new_files(files: DataFrame, changes: Transaction) -> None:
    """Append the lines of files not yet in ``loaded_files`` to ``rating_lines``.

    ``files`` either has a ``file_text`` column or is a bounded batch of file names from
    ``stream_folder``.
    """
    file_keys = files.select(*FILE_KEY_COLUMNS)
    if changes.has_table("loaded_files"):
        loaded_files = stage(
            changes.look_up("loaded_files", file_keys.select("file_name"))
        )
        files, file_keys = (
            df.join(loaded_files, FILE_KEY_COLUMNS, "anti") for df in (files, file_keys)
        )
    if "file_text" in files.columns:
        _load_batch(file_keys, parse_rating_files(files).stored(), changes)
    else:
        _load_batch(
            file_keys,
            RatingFolder(files.sparkSession, files.toArrow()).parse(),
            changes,
        )


def bulk_load(
    path: str,
    target: Target,
    files_per_batch: int = 10_000,
    bytes_per_batch: int | None = None,
    on_progress: ProgressCallback = None,
) -> list[LoadReport]:
    """Load a folder's new files, regardless of size or count, with one commit per batch.

    Listing, the anti-join against loaded files and batching run as Spark jobs, so the driver holds
    only one batch of file names at a time. Loaded files are not reread, and an interrupted load
    keeps its committed batches. The initial load creates the tables even if there are no files.
    """

    def parse_and_load(batch: pa.Table, changes: TargetTransaction) -> None:
        folder = RatingFolder(target.spark, batch)
        _load_batch(folder.files.coalesce(1), folder.parse(), changes)

    batch_options = files_per_batch, bytes_per_batch, on_progress
    return load_in_batches(path, target, "loaded_files", parse_and_load, *batch_options)


def append_deliveries(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first file for each new file name to ``ratings`` and return the added rows.

    Rejected files are also recorded as processed, so they must be resent under a new name.
    """
    with warehouse.transaction() as changes:
        earliest_files = files.groupBy("file_name").agg(
            F.min("file_no").alias("file_no")
        )
        new_files = materialize(
            _filter_new_files("appended_names", earliest_files, ["file_name"], changes)
        )
        parsed = parse_rating_files(
            files.join(new_files, "file_no", "left_semi")
        ).stored()
        added_rows = parsed.rows.select(*RATING_COLUMNS)
        changes.append("ratings", added_rows)
        changes.append("rating_quarantine", parsed.rejects)
        changes.append("appended_names", new_files)
    return added_rows


def compare_row_counts_by_film(
    before: DataFrame, added: DataFrame, after: DataFrame
) -> DataFrame:
    """Count rows per ``movie_id`` before an append, in the appended data and after the append."""
    dfs_by_stage = {"rows_before": before, "rows_added": added, "rows_after": after}
    count_exprs = [count_if(col("stage") == name).alias(name) for name in dfs_by_stage]
    return labelled_union("stage", dfs_by_stage).groupBy("movie_id").agg(*count_exprs)


def summarize_ratings_table(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary: row, user and film counts, latest timestamp and column names."""
    return ratings.agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_films"),
        F.max("epoch_seconds").alias("last_epoch"),
        lit(ratings.columns).alias("column_names"),
    )
