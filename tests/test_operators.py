"""Test distributed operators against brute force, using skewed inputs in many small partitions."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from filmloom.operators import clique_rank, overlap, profile, reconcile
from filmloom.operators.clique_rank import clique_pagerank
from filmloom.operators.components import connected_components
from filmloom.operators.dedup import keep_first, top_per_group
from filmloom.operators.edit_join import edit_distance_join
from filmloom.operators.overlap import TilingConfig, overlapping_pairs
from filmloom.operators.running import with_running_aggregates
from filmloom.operators.skew import find_hot_keys, lookup_join, many_to_many_join
from filmloom.workspace import stage
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def facts(spark):
    key_sql = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    return spark.range(900).selectExpr("id", key_sql)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_huge, facts, how):
    lookup_df = spark.range(500).selectExpr("nullif(id, 0) AS key", "-id AS value")
    assert set(find_hot_keys(facts, "key")) == {1, None}
    salted_df = lookup_join(facts, lookup_df, "key", how, spread_by=["id"])
    assert_same_rows(salted_df, facts.join(lookup_df, "key", how))


def test_salting_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_huge, facts
):
    joined_df = lookup_join(
        facts, spark.range(5).toDF("key"), "key", "left", spread_by=["id"]
    )
    row_counts = Counter(rows_of(joined_df.select("key", spark_partition_id())))
    assert max(row_counts.values()) < 200


def test_many_to_many_join_distributes_high_fanout_key_across_partitions(spark):
    left, right = (
        spark.range(0, 1_500, 1, 1).selectExpr(f"id AS {c}", "1 AS key") for c in "ab"
    )
    joined_df = many_to_many_join(stage(left), stage(right), "key", spread_by=["a"])
    row_counts = dict(rows_of(joined_df.groupBy(spark_partition_id()).count())).values()
    assert sum(row_counts) == 1_500**2 and max(row_counts) < 1_500**2 / 2


def test_keep_first_drops_duplicates_before_shuffle(facts):
    deduplicated_df = keep_first(facts, ["key"], ["id"])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
    assert {(0, 1), (2, None)} <= set(rows_of(deduplicated_df))


def test_running_aggregates_carry_totals_across_range_partitions(
    spark, as_if_huge, rng
):
    groups = ["big"] * 6 + [None, None, "a", "z"]
    rows = [(rng.choice(groups), step, rng.choice([None, 1, 5])) for step in range(400)]
    expected = []
    for group, step, amount in rows:
        group_rows = [row for row in rows if row[0] == group]
        preceding = [row for row in group_rows if row[1] < step]
        sums = [sum(row[2] or 0 for row in frame) for frame in (preceding, group_rows)]
        expected.append(
            (group, step, amount, *sums, preceding[-1][1] if preceding else None)
        )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, step int, amount int"
    )
    assert_same_rows(
        with_running_aggregates(df, ["name"], ["step"], ["amount"], maxima=["step"]),
        expected,
    )


@pytest.mark.parametrize("values_per_task", [10, 1_000])
def test_describe_is_exact(spark, as_if_huge, rng, values_per_task):
    values = [rng.choice([3.0, rng.random() * 9, rng.random()]) for _ in range(502)]
    invalid_values = [None, float("nan"), float("inf")]
    df = spark.createDataFrame(
        [(value,) for value in values + invalid_values], "x double"
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    expected = (len(values), np.mean(values), np.std(values, ddof=1), *quantiles)
    assert_same_rows(profile.describe(df, "x", values_per_task), [expected])


@pytest.mark.parametrize(
    "values", [[0.5, 1.0, 2.75, 5.0, 5.0], [3.5, 3.5], [0.0, 1.0, 10.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=10)
    df = spark.createDataFrame(
        [(value,) for value in [*values, None, float("nan")]], "x double"
    )
    expected = list(zip(range(1, 11), edges, edges[1:], counts.tolist()))
    assert_same_rows(profile.histogram(df, "x"), expected)


def test_fill_zeros_replaces_only_zeros(spark):
    df = spark.createDataFrame(
        [(0, 7), (0, None), (None, 7), (5, 7)], "own int, other int"
    )
    assert rows_of(reconcile.fill_zeros(df, {"own": "other"})) == [
        (7,),
        (None,),
        (None,),
        (5,),
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, rng):
    nodes = rng.sample(range(1_000), 330)
    chain = nodes[:200]
    star = nodes[200:328]
    pair = nodes[328:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    expected = [
        (n, min(ids)) for ids in (chain, star, pair) for n in ids if n != min(ids)
    ]
    actual = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(actual, expected)


def skewed_groups(rng, n_giants):
    small_groups = [{0, *rng.sample(range(60), rng.randrange(6))} for _ in range(80)]
    size = max(50, 2 * n_giants)
    return small_groups + [
        set(rng.sample(range(size + 10), size)) for _ in range(n_giants)
    ]


def overlaps_by_brute_force(groups, min_common):
    sizes = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    return [
        (a, b, n, sizes[a], sizes[b])
        for (a, b), n in pair_counts.items()
        if n >= min_common
    ]


def memberships(spark, groups):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return spark.createDataFrame(rows, "group bigint, item bigint")


TINY_TILES = TilingConfig(list_length=4, steps_per_block=500, steps_in_memory=100)


@pytest.mark.parametrize("n_giants, min_common", [(0, 1), (2, 3), (4, 2), (70, 3)])
def test_overlaps_match_brute_force(spark, as_if_huge, rng, n_giants, min_common):
    groups = skewed_groups(rng, n_giants)
    actual = overlapping_pairs(
        memberships(spark, groups), min_common, tiling=TINY_TILES
    )
    assert_same_rows(actual, overlaps_by_brute_force(groups, min_common))


def test_multi_pass_overlaps_match_brute_force(spark, rng):
    groups = skewed_groups(rng, n_giants=2) + [{1, 2, 3}] * 300
    tiling = TilingConfig(list_length=8, steps_in_memory=50, steps_per_pass=100)
    actual = overlapping_pairs(memberships(spark, groups), 3, tiling=tiling)
    assert_same_rows(actual, overlaps_by_brute_force(groups, 3))


def test_each_pair_is_shuffled_at_most_once_per_group(spark, rng, monkeypatch):
    groups = [set(rng.sample(range(200), 4)) for _ in range(100)]
    shuffled_pair_counts = []
    count_blocks = overlap._count_blocks

    def count_blocks_spy(tiles_df, *args):
        shuffled_pair_counts.append(tiles_df.agg(F.sum(F.size("partners"))).first()[0])
        return count_blocks(tiles_df, *args)

    monkeypatch.setattr(overlap, "_count_blocks", count_blocks_spy)
    actual = overlapping_pairs(
        memberships(spark, groups), 1, tiling=TilingConfig(steps_per_block=40)
    )
    assert_same_rows(actual, overlaps_by_brute_force(groups, 1))
    assert shuffled_pair_counts[0] <= 6 * len(groups)


def test_pruning_large_groups_preserves_top_k_pairs_per_item(spark, rng):
    groups = skewed_groups(rng, n_giants=4)
    pruned_df = overlapping_pairs(
        memberships(spark, groups), 3, best_per_item=2, tiling=TINY_TILES
    )
    pruned_df = spark.createDataFrame(pruned_df.toArrow())
    full_df = spark.createDataFrame(
        overlaps_by_brute_force(groups, 3), pruned_df.schema
    )
    order_by = [expr("n_common / (size + other_size - n_common)").desc(), "other"]
    assert pruned_df.count() < full_df.count()
    assert_same_rows(
        *(top_per_group(df, ["item"], order_by, 2) for df in (pruned_df, full_df))
    )


@pytest.mark.parametrize("large", [3, 512])
def test_clique_pagerank_matches_edge_based_pagerank(
    spark, as_if_huge, rng, monkeypatch, large
):
    monkeypatch.setattr(clique_rank, "LARGE_CLIQUE", large)
    extras = [f"extra {n}" for n in range(30)]
    cliques = [
        ["star", *map(str, rng.sample(range(25), rng.randrange(5)))] for _ in range(30)
    ]
    cliques += [extras, extras[::-1], [*extras[5:], "3"], ["alone", "alone"], [], None]
    graph = defaultdict(set)
    for clique in cliques:
        for node, neighbor in permutations(set(clique or ()), 2):
            graph[node].add(neighbor)
    ranks = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(5):
        ranks = {
            node: 0.15 / len(graph)
            + 0.85 * sum(ranks[v] / len(graph[v]) for v in neighbors)
            for node, neighbors in graph.items()
        }
    df = spark.createDataFrame(
        [(clique,) for clique in cliques], "members array<string>"
    )
    expected = [(node, len(graph[node]), rank) for node, rank in ranks.items()]
    assert_same_rows(clique_pagerank(df, iterations=5), expected)


def test_overlap_of_two_large_cliques_adds_one_correction_clique(spark):
    groups = [range(3_000), range(1_000, 4_000), *({n, -n} for n in range(1, 4_000))]
    members_df = memberships(spark, groups)
    assert (
        clique_rank._weighted_memberships(members_df).count()
        == members_df.count() + 2_000
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j + 1] + 1, costs[j] + 1, prev[j] + (left_char != right_char))
            )
    return costs[-1]


@pytest.mark.parametrize("pairs_per_bucket", [10_000, 3])
def test_edit_distance_join_matches_brute_force(spark, rng, pairs_per_bucket):
    alphabet = "abé𠁫"
    base_strings = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 3, 5, 6, 9, 14, 31)
    ]

    def make_variant():
        chars = list(rng.choice(base_strings))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        return rng.randrange(2), "".join(chars)

    probes, targets = ([make_variant() for _ in range(300)] for _ in range(2))
    expected = [
        (probe_block, probe, target, distance)
        for probe_block, probe in set(probes)
        for target_block, target in set(targets)
        if probe_block == target_block
        and (distance := edit_distance(probe, target)) <= 2
    ]
    dfs = (
        spark.createDataFrame(rows, "block int, text string")
        for rows in (probes, targets)
    )
    assert_same_rows(edit_distance_join(*dfs, pairs_per_bucket), expected)
