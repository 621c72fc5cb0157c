"""Exact similarity join for strings within edit distance 2, without a cross join.

Each string is split into five segments. Two edits affect at most two segments, so a match contains
the other three unchanged and at nearly the same offsets. Each combination of three is a join key.
Oversized buckets are refined by recursively splitting the two excluded segments.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from filmloom.operators.reshape import union_all
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

MAX_EDITS = 2
PAIRS_PER_BUCKET = 10_000

_SEGMENTS = 5


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, pairs_per_bucket: int = PAIRS_PER_BUCKET
) -> DataFrame:
    """Return distinct (block, probe, target, edit_distance) matches within ``MAX_EDITS`` per block.

    Both inputs have the columns ``block`` and ``text`` and are read several times. A probe yields
    about seven times as many join keys as a target, so pass the smaller side first.
    """
    length = F.length("text")
    min_length = greatest(length - MAX_EDITS, lit(0))
    target_widths = explode(sequence(min_length, length + MAX_EDITS))
    # Segmenting multiplies the rows, so fix the partition count to stop AQE from coalescing first.
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes, targets = (
        side.select("block", "text")
        .distinct()
        .repartition(n_partitions, "block", "text")
        .withColumn("width", width)
        .withColumns({"bucket": xxhash64("block", "width"), "rest": col("text")})
        for side, width in ((probes, target_widths), (targets, length))
    )

    match_dfs = []
    while True:
        probes, targets = _refine_buckets(probes, shifts=(-1, 0, 1)), _refine_buckets(
            targets, shifts=(0,)
        )
        oversized_buckets = stage(
            _find_oversized_buckets(probes, targets, pairs_per_bucket)
        )
        if oversized_buckets.isEmpty():
            return union_all(*match_dfs, _verify_candidates(probes, targets)).distinct()
        flagged_sides = [
            stage(
                lookup_join(
                    side, oversized_buckets, "bucket", "left", spread_by=["text"]
                )
            )
            for side in (probes, targets)
        ]
        match_dfs.append(
            _verify_candidates(
                *(side.filter("is_crowded IS NULL") for side in flagged_sides)
            )
        )
        probes, targets = (
            side.filter("is_crowded").drop("is_crowded") for side in flagged_sides
        )


def _segment_combinations_sql(shifts: tuple[int, ...]) -> str:
    """Build a SQL array of the retained segment boundaries for each pair of excluded segments.

    The retained segments form a head, a middle and a tail. An edit before the middle may shift it
    by one position.
    """
    boundaries = []
    for first, second in combinations(range(_SEGMENTS), 2):
        if second == first + 1:
            boundaries.append((first, first, first, second + 1, 0))
        else:
            boundaries += [
                (first, first + 1, second, second + 1, shift) for shift in shifts
            ]
    return f"array({', '.join(f'struct{bounds}' for bounds in boundaries)})"


def _refine_buckets(df: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
    """Hash the retained segments into the bucket key and store the excluded ones as ``rest``.

    ``width`` is the length of the target's ``rest`` and determines the segment boundaries.
    """
    edge_columns = "head_edge, from_edge, to_edge, tail_edge"
    return (
        df.selectExpr(
            "*",
            f"inline({_segment_combinations_sql(shifts)}) AS ({edge_columns}, shift)",
        )
        .selectExpr(
            "*",
            f"width * head_edge DIV {_SEGMENTS} AS head_end",
            f"width * from_edge DIV {_SEGMENTS} + shift AS middle_start",
            f"width * to_edge DIV {_SEGMENTS} + shift AS middle_end",
            f"width * tail_edge DIV {_SEGMENTS} + length(rest) - width AS tail_start",
        )
        .filter(
            "head_end <= middle_start AND middle_end <= tail_start"
            " AND (head_edge = to_edge OR abs(length(rest) - width - shift) <= 1)"
        )
        .selectExpr(
            "block",
            "text",
            """xxhash64(bucket, head_edge, tail_edge, left(rest, head_end),
                        substr(rest, middle_start + 1, middle_end - middle_start),
                        substr(rest, tail_start + 1)) AS bucket""",
            """substr(rest, head_end + 1, middle_start - head_end)
               || substr(rest, middle_end + 1, tail_start - middle_end) AS rest""",
            "width - head_end - (middle_end - middle_start) - (length(rest) - tail_start) AS width",
        )
    )


def _find_oversized_buckets(
    probes: DataFrame, targets: DataFrame, pairs_per_bucket: int
) -> DataFrame:
    """Return the buckets with more than ``pairs_per_bucket`` candidate pairs.

    Buckets whose remaining width is at most ``MAX_EDITS`` are skipped, because their candidates
    are essentially all matches already.
    """
    combined_df = probes.withColumn("probe", lit(1.0)).union(
        targets.withColumn("probe", lit(0.0))
    )
    n_pairs = F.sum("probe") * (count("*") - F.sum("probe"))
    return (
        combined_df.filter(col("width") > MAX_EDITS)
        .groupBy("bucket")
        .agg((n_pairs > pairs_per_bucket).alias("is_crowded"))
        .filter("is_crowded")
    )


def _verify_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    # Force a sort-merge join over a broadcast: Spark's size estimates ignore the segment fan-out.
    candidates = probes.selectExpr("bucket", "block", "text AS probe").join(
        targets.selectExpr("bucket", "block", "text AS target").hint("merge"),
        ["bucket", "block"],
    )
    distance = levenshtein("probe", "target", MAX_EDITS).alias("edit_distance")
    return candidates.select("block", "probe", "target", distance).filter(
        "edit_distance >= 0"
    )
