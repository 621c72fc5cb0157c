"""Sessionize each user's ratings, starting a new session after a gap of over 30 minutes.

Bursts (ratings aggregated per time bucket) and sessions share one span schema: user_id,
first_epoch, last_epoch, n_ratings and rating_sum. New bursts can therefore be merged into
existing sessions without rereading the old ratings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    sequence,
    when,
)

from filmloom.functions.dates import SECONDS_PER_DAY
from filmloom.operators.layout import any_of
from filmloom.plans.ratings import filter_valid_with_time

SESSION_GAP_SECONDS = 1_800
PERIOD_SECONDS = 30 * 86_400

_SUM_COLUMNS = ("n_ratings", "rating_sum")


def aggregate_by_time_bucket(ratings: DataFrame) -> DataFrame:
    """Aggregate each user's ratings into gap-sized time buckets, which never span two sessions."""
    time_bucket = floor(col("epoch_seconds") / SESSION_GAP_SECONDS).alias("slot")
    return (
        filter_valid_with_time(ratings)
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("epoch_seconds").alias("first_epoch"),
            F.max("epoch_seconds").alias("last_epoch"),
            count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("slot")
    )


def find_affected_sessions(sessions: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return sessions within the session gap of a day on which the same user has a burst."""

    def explode_buckets(bucket_seconds: int, margin: int) -> Column:
        bounds = col("first_epoch") - margin, col("last_epoch") + margin
        return explode(sequence(*(floor(bound / bucket_seconds) for bound in bounds)))

    # Valid timestamps span fewer than 1,600 periods, so the collect is small. Filtering on the
    # affected periods lets the scan skip the files of all others.
    periods = (
        bursts.select(explode_buckets(PERIOD_SECONDS, SESSION_GAP_SECONDS))
        .distinct()
        .collect()
    )
    overlap_conditions = [
        expr(
            f"last_epoch >= {n * PERIOD_SECONDS} AND first_epoch < {(n + 1) * PERIOD_SECONDS}"
        )
        for (n,) in periods
    ]
    burst_days = bursts.select(
        "user_id", explode_buckets(SECONDS_PER_DAY, 0).alias("day")
    )
    candidates = sessions.filter(any_of(overlap_conditions))
    candidates = candidates.withColumn(
        "day", explode_buckets(SECONDS_PER_DAY, SESSION_GAP_SECONDS)
    )
    return (
        candidates.join(burst_days, ["user_id", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def sessionize(spans: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are within the session gap of each other.

    Spans are merged within each period first, and only those near a boundary are merged across
    periods. This limits window partitions to a few thousand rows, even for very active users.
    """
    first = col("first_epoch")
    last = col("last_epoch")
    period = col("period")
    first_period = floor(first / PERIOD_SECONDS)
    last_period = floor(last / PERIOD_SECONDS)
    # Explode each span into every period it overlaps, but count its ratings only in the first.
    exploded = spans.withColumn("period", explode(sequence(first_period, last_period)))
    first_period_totals = {
        name: when(period == first_period, col(name)).otherwise(0)
        for name in _SUM_COLUMNS
    }
    merged = _merge_spans(
        exploded.withColumns(first_period_totals), "user_id", "period"
    )

    period_start = period * PERIOD_SECONDS
    near_boundary = (first - period_start <= SESSION_GAP_SECONDS) | (
        period_start + PERIOD_SECONDS - last <= SESSION_GAP_SECONDS
    )
    interior_sessions = merged.filter(~near_boundary).drop("period")
    return interior_sessions.unionByName(
        _merge_spans(merged.filter(near_boundary), "user_id")
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_epoch", "last_epoch")
    prev_max_end = F.max("last_epoch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", col("first_epoch") - prev_max_end > SESSION_GAP_SECONDS
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .drop("session")
    )
