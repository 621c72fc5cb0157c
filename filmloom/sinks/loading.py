"""Load reporting and nested column serialization shared by the warehouse and database sinks."""

import logging
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from filmloom.sinks.progress import ProgressTracker, ProgressCallback, Progress

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class NoSuchTableError(LookupError):
    """Raised when reading a table that does not exist."""


@dataclass(frozen=True)
class LoadReport:
    """Row count and duration of a single table write."""

    table_name: str
    rows_loaded: int
    seconds: float


def log_progress(progress: Progress) -> None:
    """Log intermediate progress. The final total is always logged by ``timed_load``."""
    if not progress.is_total:
        log_args = progress.rows_loaded, progress.table_name, progress.seconds
        log.info("%d rows so far into %s after %.1f s", *log_args)


def timed_load(
    table: str,
    write: Callable[[ProgressTracker], int],
    on_progress: ProgressCallback = None,
) -> LoadReport:
    """Time ``write``, which updates a tracker and returns its row count, and log the report."""
    with closing(ProgressTracker(table, on_progress)) as tracker:
        report = LoadReport(table, write(tracker), tracker.seconds)
        tracker.finish(report.rows_loaded)
    log.info(
        "loaded %d rows into %s in %.1f s", report.rows_loaded, table, report.seconds
    )
    return report


def nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize arrays and other nested columns to JSON strings, preserving nulls."""
    nested_types = ("array", "map", "struct", "variant")
    return df.withColumns(
        {
            name: to_json(name)
            for name, dtype in df.dtypes
            if dtype.startswith(nested_types)
        }
    )
