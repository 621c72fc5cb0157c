"""Maintain an SCD Type 2 history of film metadata for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from filmloom.operators import versions
from filmloom.operators.dedup import keep_first
from filmloom.operators.layout import range_partition_by
from filmloom.plans.metadata import CLEAN_COLUMNS
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.warehouse import Warehouse
from filmloom.workspace import scratch_scope, stage

HISTORY_TABLE = "metadata_history"


def initialize_history(metadata: DataFrame, warehouse: Warehouse) -> list[LoadReport]:
    """Create the history table from the earliest clean row per id, unless it already exists."""
    if warehouse.snapshot().has_table(HISTORY_TABLE):
        return []
    earliest_rows = keep_first(metadata.filter("id IS NOT NULL"), ["id"], ["row_no"])
    initial_versions = versions.init_history(earliest_rows.select(*CLEAN_COLUMNS), "id")
    with warehouse.transaction() as changes:
        changes.create(HISTORY_TABLE, range_partition_by("id", initial_versions))
    return changes.reports


def upsert_history(
    updates: DataFrame, warehouse: Warehouse, rejects: DataFrame | None = None
) -> list[LoadReport]:
    """Close superseded versions and insert new ones from the cleaned ``updates`` in one commit.

    Each file is deduplicated to its last row per id. Only the affected films' history is read, and
    only changed versions are written. Files may be split across any number of batches or replayed,
    provided no new file is older than one already recorded. If given, ``rejects`` overwrites the
    quarantine table.
    """
    keyed_updates = updates.filter("id IS NOT NULL").withColumn(
        "file_no", col("row_no.file_no")
    )
    latest_per_file = keep_first(keyed_updates, ["id", "file_no"], [desc("row_no")])
    with scratch_scope(warehouse.spark), warehouse.transaction() as changes:
        revisions = stage(latest_per_file.select("file_no", *CLEAN_COLUMNS))
        current = stage(
            changes.look_up(HISTORY_TABLE, revisions.select("id")).filter(
                "to_file IS NULL"
            )
        )
        upserts = versions.compute_history_upserts(current, revisions, "id")
        changes.upsert(
            HISTORY_TABLE,
            range_partition_by("id", upserts, "version_no"),
            ["id", "version_no"],
        )
        if rejects is not None:
            changes.replace(f"{HISTORY_TABLE}_quarantine", rejects)
    return changes.reports


def read_metadata_as_of(warehouse: Warehouse, file_no: int | None) -> DataFrame:
    """Return the clean metadata as of ``file_no`` (inclusive), or its initial state if None."""
    return versions.as_of(warehouse.read(HISTORY_TABLE), file_no).select(*CLEAN_COLUMNS)
