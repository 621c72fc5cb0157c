"""Joins that mitigate data skew by salting hot keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_SETTING = "spark.filmloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
ROWS_PER_TASK = 1_500_000
SALT = "_salt"

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200
# Assumed row size. An input smaller than this times the threshold cannot overload a task.
_BYTES_PER_ROW = 40
_SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20
_KEY_HASH = "_key_hash"
_SALTS_PER_PARTITION = 4


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_input(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input too small for Spark to split, so expensive parsing uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) < cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df.repartition(cores, unique_key)
    return df


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` (including null) that have too many rows for one task.

    Hot keys are estimated from a sample and only affect partitioning, never the output rows.
    Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
    """
    threshold = _hot_key_threshold(df.sparkSession)
    if estimate_input_bytes(df) < threshold * _BYTES_PER_ROW:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return find_hot_keys_by_count(
        sample_counts.withColumn("count", col("count") / fraction), key, "count"
    )


def find_hot_keys_by_count(counts: DataFrame, key: str, count: str) -> list:
    """Return hot keys like find_hot_keys, but from precomputed row counts per key."""
    hot_counts = counts.filter(col(count) >= _hot_key_threshold(counts.sparkSession))
    return [
        row[key]
        for row in hot_counts.orderBy(desc(count)).select(key).take(MAX_HOT_KEYS)
    ]


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: Sequence | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key, salting hot keys.

    Fact rows with a hot key are salted by a hash of the ``spread_by`` columns, and the lookup row
    is replicated once per salt. The salt is deterministic, so a retried task sends each row to
    the same partition; skew from rows with identical ``spread_by`` values is left to adaptive
    query execution. Without hot keys this is a plain join, broadcast only if a side is small.

    Pass ``hot`` if the hot keys are already known or are cheaper to find upstream of ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts, so it cannot be a {how} join")
    if hot is None:
        hot = find_hot_keys(facts, key)
    if not hot:
        return facts.join(table, key, how)

    salted, replicated = salt_join_sides(facts, table, key, spread_by, hot)
    return salted.join(replicated, [key, SALT], how).drop(SALT)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join, salting keys that produce too many output rows. Both sides are read twice.

    Adaptive query execution detects skew by input size, so it would leave such a key in one task.
    """
    key_counts = (
        left.groupBy(key)
        .count()
        .join(right.groupBy(key).count().toDF(key, "other"), key)
    )
    hot = find_hot_keys_by_count(
        key_counts.selectExpr(key, "double(count) * other AS pairs"), key, "pairs"
    )
    if not hot:
        return left.join(right, key)
    salted, replicated = salt_join_sides(left, right, key, spread_by, hot)
    n_tasks = _n_salts(left.sparkSession) // _SALTS_PER_PARTITION
    return (
        salted.repartition(n_tasks, key, SALT).join(replicated, [key, SALT]).drop(SALT)
    )


def anti_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    condition: str,
    *,
    may_be_hot: bool,
) -> DataFrame:
    """Anti-join ``facts`` to ``table`` on null-safe equality of ``keys`` plus ``condition``.

    The condition refers to the two sides as ``facts`` and ``other``. If ``may_be_hot`` is set,
    hot keys are detected and salted as in lookup_join.
    """
    sides = [side.withColumn(_KEY_HASH, xxhash64(*keys)) for side in (facts, table)]
    if may_be_hot and (hot := find_hot_keys(sides[0], _KEY_HASH)):
        hashable_cols = [
            name
            for name, dtype in facts.dtypes
            if not re.search(r"map<|\bvariant\b", dtype)
        ]
        sides, keys = salt_join_sides(*sides, _KEY_HASH, hashable_cols, hot), [
            *keys,
            SALT,
        ]
    key_condition = " AND ".join(f"facts.`{key}` <=> other.`{key}`" for key in keys)
    join_condition = expr(f"{key_condition} AND ({condition})")
    unmatched = (
        sides[0].alias("facts").join(sides[1].alias("other"), join_condition, "anti")
    )
    return unmatched.drop(_KEY_HASH, SALT)


def salt_join_sides(
    left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str], hot: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Add SALT to both sides, salting hot keys in ``left`` and replicating them in ``right``."""
    n_salts = _n_salts(left.sparkSession)
    max_salt = when(is_hot_key(key, hot), n_salts - 1).otherwise(0)
    return (
        left.withColumn(SALT, _salt(key, hot, spread_by, n_salts)),
        right.withColumn(SALT, explode(sequence(lit(0), max_salt))),
    )


def repartition_with_salt(
    df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by ``key`` and a SALT that splits hot keys, keeping partition sizes bounded.

    An aggregation whose grouping keys include both columns then needs no additional shuffle.
    """
    n_tasks = task_count(df.sparkSession, df.count(), ROWS_PER_TASK)
    salt = _salt(key, find_hot_keys(df, key), spread_by, _SALTS_PER_PARTITION * n_tasks)
    return df.withColumn(SALT, salt).repartition(n_tasks, key, SALT)


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the default parallelism, doubled until tasks average at most ``rows_per_task`` rows.

    Each possible count divides the larger ones, so their hash partitionings stay aligned.
    """
    n_tasks = spark.sparkContext.defaultParallelism
    while n_tasks * rows_per_task < n_rows:
        n_tasks *= 2
    return n_tasks


def _n_salts(spark: SparkSession) -> int:
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_hot_key(key: str, hot: Sequence) -> Column:
    return col(key).isin([value for value in hot if value is not None])


def _salt(key: str, hot: Sequence, spread_by: Sequence[str], n_salts: int) -> Column:
    row_salt = pmod(xxhash64(*spread_by), lit(n_salts)).cast("int")
    return when(is_hot_key(key, hot) | col(key).isNull(), row_salt).otherwise(0)
