"""PageRank on a graph represented as cliques, without enumerating each clique's edges.

A node receives a clique's total contribution minus its own, so an iteration is linear in the
number of memberships. This overcounts only nodes that share several cliques, which is offset by
negative-weight correction cliques. Small cliques are corrected pairwise. Large cliques are
corrected per equivalence class of members, so two huge overlapping cliques add only one clique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)

from filmloom.operators.overlap import overlapping_pairs
from filmloom.operators.reshape import union_all
from filmloom.operators.skew import find_hot_keys, lookup_join
from filmloom.workspace import materialize, stage

LARGE_CLIQUE = 512

_ITERATIONS_PER_STAGE = 4


def clique_pagerank(
    cliques: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each non-isolated ``member`` with its degree (``n_partners``) and its ``rank``.

    ``cliques`` has one array column, ``members``. A pair in several cliques counts as one edge.
    """
    memberships = materialize(
        cliques.select(sort_array(array_distinct("members")).alias("members"))
        .filter(size("members") > 1)
        .distinct()
        .withColumn("group", monotonically_increasing_id())
        .select("group", explode("members").alias("item"))
    )
    # Members of exactly the same cliques have the same rank, so collapse them into one
    # representative node. They are identified by a 128-bit fingerprint of their set of cliques.
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)))
    members = materialize(memberships.groupBy("item").agg(fingerprint.alias("cliques")))
    nodes = materialize(
        members.groupBy("cliques").agg(
            F.min("item").alias("item"), count("*").alias("copies")
        )
    )
    n_members = max(members.count(), 1)
    weighted_memberships = _weighted_memberships(
        materialize(
            lookup_join(memberships, nodes, "item", "left_semi", spread_by=["group"])
        )
    )
    hot = find_hot_keys(weighted_memberships, "item")

    degrees = _propagate_to_neighbours(
        weighted_memberships, nodes.withColumn("n_partners", lit(0)), lit(1), hot
    )
    state = degrees.withColumns(
        {"n_partners": col("received"), "rank": lit(1 / n_members)}
    )
    for iteration in range(1, iterations + 1):
        propagated = _propagate_to_neighbours(
            weighted_memberships, state, col("rank") / col("n_partners"), hot
        )
        state = propagated.withColumn(
            "rank", (1 - damping) / n_members + damping * col("received")
        )
        if iteration % _ITERATIONS_PER_STAGE == 0:
            state = stage(state)

    # Collapsed members share a clique, so rows per join key are bounded by one input array's size.
    ranks = state.join(nodes, "item").select("cliques", "n_partners", "rank")
    return members.join(ranks, "cliques").selectExpr(
        "item AS member", "n_partners", "rank"
    )


def _weighted_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships with weight 1, plus correction cliques that cancel duplicate edges."""
    large_cliques = stage(
        memberships.groupBy("group").count().filter(col("count") > LARGE_CLIQUE)
    )
    if large_cliques.isEmpty():
        corrections = [
            _pair_correction_cliques(overlapping_pairs(memberships, min_common=2))
        ]
    else:
        large_memberships, small_memberships = (
            stage(memberships.join(large_cliques, "group", how))
            for how in ("semi", "anti")
        )
        large_clique_ids = sort_array(collect_list("group")).alias("large")
        node_classes = stage(large_memberships.groupBy("item").agg(large_clique_ids))
        corrections = [
            _pair_correction_cliques(
                _candidate_duplicate_pairs(small_memberships, node_classes)
            ),
            _class_correction_cliques(node_classes),
        ]
    base_memberships = memberships.selectExpr(
        "string(group) AS group", "item", "1 AS weight"
    )
    return stage(union_all(base_memberships, *corrections))


def _pair_correction_cliques(pairs: DataFrame) -> DataFrame:
    duplicate_pairs = pairs.filter("item < other AND n_common > 1")
    return duplicate_pairs.selectExpr(
        "to_json(array(item, other)) AS group",
        "explode(array(item, other)) AS item",
        "1 - n_common AS weight",
    )


def _candidate_duplicate_pairs(
    small_memberships: DataFrame, node_classes: DataFrame
) -> DataFrame:
    """Find small-clique pairs that may be duplicated, counting all shared large cliques as one."""
    also_in_large = stage(
        lookup_join(
            small_memberships, node_classes, "item", "left_semi", spread_by=["group"]
        )
    )
    single_overlap_pairs = overlapping_pairs(also_in_large, min_common=1).filter(
        "n_common = 1"
    )
    pairs = stage(
        overlapping_pairs(small_memberships, min_common=2).unionByName(
            single_overlap_pairs
        )
    )
    pairs = lookup_join(pairs, node_classes, "item", "left", spread_by=["other"])
    pairs = lookup_join(
        pairs, node_classes.toDF("other", "theirs"), "other", "left", spread_by=["item"]
    )
    shares_large_clique = arrays_overlap("large", "theirs").eqNullSafe(True).cast("int")
    return pairs.withColumn("n_common", col("n_common") + shares_large_clique)


def _class_correction_cliques(node_classes: DataFrame) -> DataFrame:
    """Build correction cliques so that a pair sharing several large cliques is counted once.

    An equivalence class holds the nodes that belong to the same large cliques. The pairs between
    two classes are the pairs in their union minus the pairs within each class.
    """
    members = node_classes.selectExpr("item", "large", "to_json(large) AS class")
    classes = members.select("class", "large").distinct()
    class_memberships = stage(
        classes.selectExpr("explode(large) AS group", "class AS item")
    )
    unions = _pair_correction_cliques(
        overlapping_pairs(class_memberships, min_common=2)
    )
    unions = stage(unions.withColumnRenamed("item", "class"))
    intra_class = classes.selectExpr("class", "1 - size(large) AS weight")
    intra_class = intra_class.union(unions.selectExpr("class", "-weight")).groupBy(
        "class"
    )
    intra_class = intra_class.agg(F.sum("weight").alias("weight")).withColumn(
        "group", col("class")
    )
    cliques = unions.unionByName(intra_class).filter("weight != 0")
    return members.join(cliques, "class").selectExpr(
        "'class ' || group AS group", "item", "weight"
    )


def _propagate_to_neighbours(
    memberships: DataFrame, state: DataFrame, contribution: Column, hot: list
) -> DataFrame:
    """Send each node's ``contribution`` to its neighbours and sum incoming values in ``received``."""
    messages = state.select("item", "copies", "n_partners", contribution.alias("share"))
    own_contribution = col("copies") * col("share")
    # Each clique came from a single array value, so its window partition fits in one task.
    from_clique = col("weight") * (
        F.sum(own_contribution).over(Window.partitionBy("group")) - own_contribution
    )
    from_copies = F.max((col("copies") - 1) * col("share"))
    return (
        lookup_join(memberships, messages, "item", spread_by=["group"], hot=hot)
        .withColumn("from_clique", from_clique)
        .groupBy("item")
        .agg(
            F.max("copies").alias("copies"),
            F.max("n_partners").alias("n_partners"),
            (F.sum("from_clique") + from_copies).alias("received"),
        )
    )
