"""Slowly changing dimension (SCD Type 2) history for a table updated by numbered files.

A history has one row per key and ``version_no``, starting at 1. A version is valid from
``from_file`` (inclusive, null for the initial load) to ``to_file`` (exclusive, null if current).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from filmloom.operators.running import with_running_aggregates
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

VERSION_COLUMNS = ("version_no", "from_file", "to_file")


def init_history(df: DataFrame, key: str) -> DataFrame:
    """Create the initial history with one open version per row. ``key`` must be unique."""
    null_bounds = (
        lit(None).cast("bigint").alias(name) for name in ("from_file", "to_file")
    )
    return df.select(
        key, lit(1).alias("version_no"), *null_bounds, *df.drop(key).columns
    )


def compute_history_upserts(
    current: DataFrame, revisions: DataFrame, key: str
) -> DataFrame:
    """Return the history rows to insert or close when applying ``revisions``.

    ``revisions`` is unique by key and ``file_no``, and ``current`` holds the open versions of its
    keys. A revision creates a version unless it equals the previous row (null-safe). Revisions
    at or before the open version's ``from_file`` have already been applied and are ignored.

    Sorting uses row hashes and even range partitions, so it scales even if a key is in every file.
    """
    value_cols = revisions.drop(key, "file_no").columns
    current_starts = current.select(key, col("from_file").alias("since"))
    pending = lookup_join(revisions, current_starts, key, "left", spread_by=["file_no"])
    pending = pending.filter("since IS NULL OR file_no > since").drop("since")
    pending = pending.withColumnRenamed("file_no", "from_file")
    timeline = stage(
        current.drop("to_file").unionByName(pending, allowMissingColumns=True)
    )

    state = struct("from_file", _row_hash(timeline, value_cols).alias("digest")).alias(
        "state"
    )
    states = timeline.select(key, "from_file", "version_no", state)
    with_previous = with_running_aggregates(
        states, [key], ["from_file"], sums=[], maxima=["state"]
    )
    version_starts = with_previous.filter(
        "state.digest IS DISTINCT FROM state_before.digest"
    ).selectExpr(
        key,
        "from_file",
        "coalesce(version_no, 1) AS versions",
        "~from_file AS earliness",
    )
    # One descending pass gives both the number of later versions and the next version's from_file.
    intervals = with_running_aggregates(
        version_starts, [key], [desc("from_file")], ["versions"], maxima=["earliness"]
    )
    join_key = struct(key, "from_file").alias("place")
    intervals = intervals.select(
        join_key,
        expr("int(versions_total - versions_before) AS version_no"),
        expr("~earliness_before AS to_file"),
    )
    return (
        timeline.select(join_key, isnull("version_no").alias("is_new"), *value_cols)
        .join(intervals, "place")
        .filter("is_new OR to_file IS NOT NULL")
        .select(f"place.{key}", "version_no", "place.from_file", "to_file", *value_cols)
    )


def as_of(history: DataFrame, file_no: int | None) -> DataFrame:
    """Return the table snapshot after ``file_no`` was applied, or the initial snapshot if None."""
    has_started = isnull("from_file")
    has_ended = lit(False)
    if file_no is not None:
        has_started |= col("from_file") <= file_no
        has_ended = isnotnull("to_file") & (col("to_file") <= file_no)
    return history.filter(has_started & ~has_ended).drop(*VERSION_COLUMNS)


def _row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    dtypes = dict(df.dtypes)
    values = [(col(c) + 0.0).alias(c) if dtypes[c] == "double" else c for c in columns]
    return unhex(sha2(to_json(struct(*values)), 256))
