"""Exact set-overlap self-join: find items that share groups without exploding each group's pairs.

This computes one triangle of a sparse matrix product. Items are sorted by ascending size and
assigned as anchors to blocks of bounded cost. Each block receives the later members of its anchors'
groups as partners, and a single task counts the block using arrays. A pair is therefore counted
once and only becomes a row if it can reach the required overlap. It is shuffled at most once, as a
compressed delta between two small integer codes regardless of the item type; a group's anchors in
the same block share one partner list.

Both kinds of skew are handled. A hot item, which belongs to very many groups, is counted in slices.
A giant group becomes one bit in its items' bitmasks, and its contribution to an overlap is computed
from those masks.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmloom.operators.dedup import top_per_group
from filmloom.operators.pair_counts import count_pairs
from filmloom.operators.parcels import pack_by_key
from filmloom.operators.skew import (
    ROWS_PER_TASK,
    SALT,
    find_hot_keys_by_count,
    lookup_join,
    salt_join_sides,
    task_count,
)
from filmloom.workspace import stage

_MASK_BITS = 63


@dataclass(frozen=True)
class TilingConfig:
    """Tuning options for partitioning the work. None of them affects the result."""

    list_length: int = 1_024
    steps_per_block: int = 64_000_000
    steps_in_memory: int = 2_000_000
    steps_per_pass: int = 16_000_000


def overlapping_pairs(
    memberships: DataFrame,
    min_common: int,
    best_per_item: int | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ordered pairs of items with at least ``min_common`` groups in common.

    ``memberships`` holds distinct (group, item) rows and is read several times, so materialize
    it. The result has item, other, n_common, and each item's group count as size and
    other_size. Setting ``best_per_item`` to k allows pruning pairs that are provably outside
    their item's top k by Jaccard similarity, with ties broken by ascending ``other``.
    """
    group_stats = _compute_group_stats(memberships, tiling)
    items = _compute_item_stats(
        memberships, list(group_stats.giants), min_common, best_per_item
    )
    items, n_giant_partners, width = _encode_items(items)
    hot_items = find_hot_keys_by_count(items, "item", "size")
    hot_codes = find_hot_keys_by_count(items, "code", "size") if hot_items else []
    spark = memberships.sparkSession
    n_steps = group_stats.steps(n_giant_partners)
    n_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_steps / tiling.steps_per_block),
    )
    n_passes = max(1, math.ceil(n_steps / n_blocks / tiling.steps_per_pass))
    n_partitions = task_count(spark, group_stats.n_memberships, ROWS_PER_TASK)

    def with_item_stats(df: DataFrame) -> DataFrame:
        # Limit each slice of an item to half of a block's share of the memberships.
        n_slices = ceil(col("size") * (2 * n_blocks / group_stats.n_memberships))
        # A slice covers only some of its item's groups, so it must emit every partial count.
        min_count = when(n_slices > 1, 1).otherwise(min_common - bit_count("mask"))
        members = lookup_join(df, items, "item", spread_by=["group"], hot=hot_items)
        return members.withColumns({"slices": n_slices, "needed": min_count})

    small_group_df, large_group_df = _split_by_degree(
        memberships, group_stats, tiling.list_length
    )
    tiles = _with_later_partners(
        _small_group_tiles(with_item_stats(small_group_df), n_blocks, n_partitions)
    )
    if large_group_df is not None:
        members = _with_list_counts(
            with_item_stats(large_group_df),
            group_stats,
            n_giant_partners,
            tiling.list_length,
        )
        tiles = tiles.unionByName(
            _with_later_partners(_large_group_tiles(members, n_blocks))
        )
    pair_counts = _count_blocks(tiles, n_blocks, n_passes, width, tiling)

    # Reuse one shuffle for both the sum over an anchor's slices and the join on its partners.
    partner_stats = items.selectExpr(
        "code AS partner", "item AS other", "size AS other_size", "withheld"
    )
    pair_counts, partner_stats = salt_join_sides(
        pair_counts, partner_stats, "partner", ["code"], hot_codes
    )
    pairs = pair_counts.repartition("partner", SALT).groupBy("partner", SALT, "code")
    pairs = (
        pairs.agg(F.sum("n").alias("n"))
        .join(partner_stats, ["partner", SALT])
        .drop(SALT)
    )
    pairs = lookup_join(
        pairs, items.drop("withheld"), "code", spread_by=["other"], hot=hot_codes
    )
    pairs = pairs.withColumn("n_common", expr("n + bit_count(mask & withheld)"))
    return _symmetrize_pairs(pairs.filter(col("n_common") >= min_common))


def _encode_items(items: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign each item a small unique integer ``code``.

    Returns the encoded items, the number of items on the giant groups' partner lists, and an
    exclusive upper bound on the codes.

    Codes increase with size, so hot items are usually partners rather than anchors and frequent
    partners get nearby codes. Items on the giant groups' partner lists sort last, because an
    anchor is only paired with higher codes.
    """
    is_giant_partner = expr("mask != withheld")
    sort_keys = is_giant_partner, "size", "item"
    items = items.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    items = stage(items.withColumn("serial", monotonically_increasing_id()))
    # The lower 33 bits hold the row index within a partition. Closing the ID gaps aids compression.
    partition_id = shiftright("serial", 33)
    row_index = col("serial") % 2**33
    totals = items.agg(
        F.max(partition_id) + 1, F.max(row_index) + 1, count_if(is_giant_partner)
    ).first()
    n_partitions, max_rows, n_giant_partners = (total or 0 for total in totals)
    return (
        items.withColumn("code", partition_id * max_rows + row_index).drop("serial"),
        n_giant_partners,
        n_partitions * max_rows,
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    columns = "item", "other", "n_common", "size", "other_size"
    swapped_columns = "other", "item", "n_common", "other_size", "size"
    reversed_pair = struct(
        *(col(source).alias(name) for source, name in zip(swapped_columns, columns))
    )
    return pairs.select(inline(array(struct(*columns), reversed_pair)))


@dataclass(frozen=True)
class _GroupStats:
    """Item counts per group (``degree``) and the totals used to estimate the workload."""

    degrees: DataFrame
    n_memberships: int
    n_pairs: float
    largest: int
    giants: dict

    def steps(self, n_giant_partners: int) -> float:
        """Estimate the pairs to count when giant groups list only ``n_giant_partners`` partners."""
        return (
            self.n_pairs
            - sum(max(n - n_giant_partners, 0) ** 2 for n in self.giants.values())
        ) / 2


def _compute_group_stats(memberships: DataFrame, tiling: TilingConfig) -> _GroupStats:
    degrees = stage(memberships.groupBy("group").agg(count("*").alias("degree")))
    totals = degrees.agg(
        F.sum("degree"), F.sum(F.pow("degree", 2)), F.max("degree")
    ).first()
    n_memberships, n_pairs, max_degree = (total or 1 for total in totals)
    # A group is giant when its pair count alone would exceed the total number of memberships.
    giant_threshold = max(tiling.list_length, math.isqrt(n_memberships))
    giant_groups = {}
    if max_degree > giant_threshold:
        largest_groups = degrees.filter(col("degree") > giant_threshold).orderBy(
            desc("degree"), "group"
        )
        giant_groups = dict(largest_groups.take(_MASK_BITS))
    return _GroupStats(degrees, n_memberships, n_pairs, max_degree, giant_groups)


def _compute_item_stats(
    memberships: DataFrame,
    giant_groups: list,
    min_common: int,
    best_per_item: int | None,
) -> DataFrame:
    """Compute the group count and bitmasks of each item in at least ``min_common`` groups.

    ``mask`` marks the item's giant groups, and ``withheld`` those whose partner lists omit it.
    An item only needs to stay on those lists if giant groups alone can qualify it as a partner.
    Items with the same mask get the same overlap from them, so the smallest items rank highest.
    """
    group_bit = lit(0).cast("bigint")
    for bit_index, group in enumerate(giant_groups):
        group_bit = when(col("group") == group, 1 << bit_index).otherwise(group_bit)
    items = (
        memberships.groupBy("item")
        .agg(count("*").alias("size"), bit_or(group_bit).alias("mask"))
        .filter(col("size") >= min_common)
    )
    if len(giant_groups) < min_common:
        return items.withColumn("withheld", col("mask"))
    giant_partners = items.filter(bit_count("mask") >= min_common)
    if best_per_item is not None:
        giant_partners = top_per_group(
            giant_partners, ["mask"], ["size", "item"], best_per_item + 1
        )
    joined_df = items.join(
        giant_partners.select("item", lit(0).alias("withheld")), "item", "left"
    )
    return joined_df.withColumn("withheld", coalesce("withheld", "mask"))


def _split_by_degree(
    memberships: DataFrame, group_stats: _GroupStats, length: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split memberships into small groups (at most ``length`` items) and large groups.

    The second result includes each group's degree, and is None if there are no large groups.
    """
    if group_stats.largest <= length:
        return memberships, None
    large_groups = stage(group_stats.degrees.filter(col("degree") > length))
    hot_groups = find_hot_keys_by_count(large_groups, "group", "degree")
    joined_df = lookup_join(
        memberships, large_groups, "group", "left", spread_by=["item"], hot=hot_groups
    )
    return joined_df.filter("degree IS NULL"), joined_df.filter("degree IS NOT NULL")


def _with_list_counts(
    members: DataFrame, group_stats: _GroupStats, n_giant_partners: int, length: int
) -> DataFrame:
    """Add the anchor and partner list counts of each member's group, and an ``is_partner`` flag."""
    degree = col("degree")
    in_giant_group = col("group").isin(*group_stats.giants)
    n_partners = when(in_giant_group, least(degree, lit(n_giant_partners))).otherwise(
        degree
    )
    return members.withColumns(
        {
            "is_partner": ~in_giant_group | (col("withheld") == 0),
            "anchor_lists": ceil(degree / length),
            "partner_lists": ceil(n_partners / length),
        }
    )


def _hash_bucket(column: str, n: Column, seed: int) -> Column:
    # Guard against n = 0: Spark may evaluate a join key before the filter that drops those rows.
    return pmod(xxhash64(column, lit(seed)), greatest(n, lit(1)))


def _block_id(n_blocks: int) -> Column:
    block = pmod(col("code") + _hash_bucket("group", col("slices"), 2), lit(n_blocks))
    return block.cast("int").alias("block")


def _small_group_tiles(
    members: DataFrame, n_blocks: int, n_partitions: int
) -> DataFrame:
    """Build tiles pairing a group's anchors in each block with all its members, in one shuffle."""
    sorted_members = sort_array(
        collect_list(struct(_block_id(n_blocks), "code", "needed"))
    )
    n_anchors_sql = "size(blocks) - size(array_remove(blocks, block))"
    anchors_sql = f"slice(members, int(array_position(blocks, block)), {n_anchors_sql}) AS anchors"
    return (
        members.select("group", "code", "slices", "needed")
        .repartition(n_partitions, "group")
        .groupBy("group")
        .agg(sorted_members.alias("members"))
        .selectExpr(
            "members", "members.block AS blocks", "sort_array(members.code) AS partners"
        )
        .withColumn("block", explode(array_distinct("blocks")))
        .selectExpr("block", anchors_sql, "partners")
        .withColumn("lowest", expr("anchors[0].code"))
    )


def _large_group_tiles(members: DataFrame, n_blocks: int) -> DataFrame:
    """Build tiles that each pair a group's anchors in one block with one of its partner lists."""
    anchors = (
        members.filter("partner_lists > 0")
        .groupBy(
            "group",
            "partner_lists",
            _block_id(n_blocks),
            _hash_bucket("item", col("anchor_lists"), 3),
        )
        .agg(
            collect_list(struct("code", "needed")).alias("anchors"),
            F.min("code").alias("lowest"),
        )
        .withColumn("list_no", explode(sequence(lit(0), col("partner_lists") - 1)))
    )
    partners = (
        members.filter("is_partner")
        .groupBy(
            "group", _hash_bucket("item", col("partner_lists"), 3).alias("list_no")
        )
        .agg(sort_array(collect_list("code")).alias("partners"))
    )
    return anchors.join(partners, ["group", "list_no"])


def _with_later_partners(tiles: DataFrame) -> DataFrame:
    """Keep only the partners after each tile's ``lowest`` anchor, and drop tiles that have none."""
    tiles = tiles.filter("lowest < element_at(partners, -1)")
    # A slice is much faster than a filter, but requires the lowest anchor to be in this list.
    anchor_position = array_position("partners", col("lowest"))
    later_partners = when(
        anchor_position > 0, F.slice("partners", anchor_position + 1, size("partners"))
    ).otherwise(F.filter("partners", lambda code: code > col("lowest")))
    return tiles.withColumn("partners", later_partners).selectExpr(
        "block", "anchors.code AS anchors", "anchors.needed AS needed", "partners"
    )


def _count_blocks(
    tiles: DataFrame, n_blocks: int, n_passes: int, width: int, tiling: TilingConfig
) -> DataFrame:
    """Count anchor-partner co-occurrences per block, keeping counts of at least ``needed``."""
    blocks = pack_by_key(tiles, "block").repartitionById(n_blocks, "block")
    count_partition = partial(count_pairs, width, n_passes, tiling.steps_in_memory)
    return blocks.mapInArrow(count_partition, "code bigint, partner bigint, n bigint")
