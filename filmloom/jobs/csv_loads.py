"""Jobs that load an entire CSV source into a table."""

from pyspark.sql import Observation
from pyspark.sql.functions import count, struct, to_json

from filmloom.operators.checked import Checked
from filmloom.sinks.loading import LoadReport, log_progress
from filmloom.sinks.progress import ProgressCallback
from filmloom.sinks.targets import Target
from filmloom.sources.csv_tables import read_csv_table
from filmloom.sources.numbered_csv import SPLIT_BYTES, read_numbered_csv
from filmloom.sources.rating_csv import RATING_FIELDS
from filmloom.workspace import scratch_scope


def load_rating_file(
    path: str,
    target: Target,
    table: str = "numbered_ratings",
    on_progress: ProgressCallback = log_progress,
    split_bytes: int = SPLIT_BYTES,
) -> list[LoadReport]:
    """Append one ratings file of any size, recording each row's position as ``row_index``.

    ``on_progress`` receives the cumulative row count and elapsed seconds after every
    ``split_bytes`` of input (after every part for a database target), then the totals. Lines that
    do not parse as four numbers go to ``<table>_quarantine``, which is only created when needed.
    """
    column_types = {
        header: text_type.sql_type for header, _, text_type in RATING_FIELDS
    }
    parsed = read_numbered_csv(target.spark, path, column_types, split_bytes)
    reject_metrics = Observation()
    observed = Checked(
        parsed.items.observe(reject_metrics, count("problem").alias("n")), parsed.place
    )
    column_mapping = {header: name for header, name, _ in RATING_FIELDS}
    with target.transaction(on_progress) as txn:
        txn.append(table, observed.rows.withColumnsRenamed(column_mapping))
        # Access the reports first: this blocks until the write finishes and raises if it fails.
        if txn.reports and reject_metrics.get["n"]:
            txn.append(f"{table}_quarantine", parsed.rejects)
    return txn.reports


def load_inferred_table(
    path: str, target: Target, table: str, **read_options
) -> list[LoadReport]:
    """Create a table from a CSV source, taking column names from the header and inferring types.

    Rows with more fields than the header go to ``<table>_quarantine``. See read_csv_table for the
    read options and type inference rules.
    """
    with scratch_scope(target.spark), target.transaction() as txn:
        source = read_csv_table(target.spark, path, **read_options)
        txn.create(table, source.rows.drop(*source.place))
        position = to_json(struct(*source.place)).alias("place")
        txn.replace(
            f"{table}_quarantine",
            source.rejects.select(position, "problem", "raw_text"),
        )
    return txn.reports
