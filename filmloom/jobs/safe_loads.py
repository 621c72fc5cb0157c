"""Fault-tolerant appends and full refreshes for both filesystem and database targets."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.operators.checked import BadInputError
from filmloom.operators.reshape import labelled_union
from filmloom.sinks.loading import LoadReport
from filmloom.sinks.progress import ProgressCallback
from filmloom.sinks.targets import Target
from filmloom.workspace import scratch_scope

# Callback that validates a refresh's staged tables and raises to prevent them from being published.
Audit = Callable[[Mapping[str, DataFrame]], None]

FILM_ID_COLUMNS = {"movies": "kaggle_id", "ratings": "movie_id"}


def append_idempotent(
    target: Target, table_name: str, df: DataFrame, load_name: str, part_no: int = 0
) -> list[LoadReport]:
    """Append one part of a named load, or return no reports if it was already committed.

    The part number is committed atomically with its rows, so a producer can safely retry when the
    outcome of its last write is unknown. The parts of a load must arrive in ascending order.
    """
    producer_id = f"{table_name}/{load_name}"
    with scratch_scope(target.spark), target.transaction() as changes:
        if not changes.has_batch(producer_id, part_no):
            changes.append(table_name, df)
            changes.mark_batch(producer_id, part_no)
    return changes.reports


def replace_tables_atomically(
    target: Target,
    tables: Mapping[str, DataFrame],
    audit: Audit | None = None,
    on_progress: ProgressCallback = None,
) -> list[LoadReport]:
    """Atomically overwrite the rows of all given tables, preserving the table definitions.

    Uses write-audit-publish: new rows are staged and passed to ``audit`` before becoming visible.
    An error in any phase propagates to the caller and leaves all existing rows readable.
    """
    with scratch_scope(target.spark), target.transaction(on_progress) as changes:
        for name, df in tables.items():
            changes.replace(name, df)
        if audit:
            audit({name: changes.read(name) for name in tables})
    return changes.reports


def make_row_loss_audit(target: Target, max_loss: float) -> Audit:
    """Build an audit that guards against truncated sources.

    It fails if any table's row count drops by more than the fraction ``max_loss``.
    """

    def check_row_loss(tables: Mapping[str, DataFrame]) -> None:
        snapshot = target.snapshot()
        for name in filter(snapshot.has_table, tables):
            n_old = snapshot.read(name).count()
            n_new = tables[name].count()
            if n_new < n_old * (1 - max_loss):
                raise BadInputError(f"{name} would shrink from {n_old} rows to {n_new}")

    return check_row_loss


def count_rows_by_film(target: Target) -> DataFrame:
    """Return ``n_movies`` and ``n_ratings`` per ``film_id`` in either table, including null."""
    counts_by_table = {
        table: target.count_by(table, column).toDF("film_id", "n_rows")
        for table, column in FILM_ID_COLUMNS.items()
    }
    sum_exprs = (
        expr(f"sum(IF(source = '{table}', n_rows, 0)) AS n_{table}")
        for table in counts_by_table
    )
    return labelled_union("source", counts_by_table).groupBy("film_id").agg(*sum_exprs)
