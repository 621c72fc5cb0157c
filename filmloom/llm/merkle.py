"""Build a Merkle manifest: a root digest for a corpus and an inclusion proof for each document.

The documents in each shard (such as a language) form the leaves of one tree, ordered by id. The
shard roots, or subroots, form the leaves of a top-level tree. An inner node's digest is the SHA-256
of its children's digests, encoded as lower-case hex.

Proofs are built by pointer jumping. Every node starts with a pointer to its parent and a segment
that holds its siblings. A self-join replaces each pointer with its target's and appends the target's
segment, doubling the distance covered, so a tree of height h takes log2(h) joins. Leaves make up
most of the nodes and are never pointer targets, so they are resolved last, in a single join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from filmloom.llm.corpus import long_id
from filmloom.operators.reshape import union_all, with_column_no_pushdown
from filmloom.operators.running import with_running_aggregates
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

DOCUMENT_FIELDS = ("source", "lang", "n_chars", "text")

_DIGEST_BYTES = 32
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: binary, after: binary>>)"
# Columns common to all nodes. Only leaves have a doc_id; pointer jumping fills in subroot.
_NODE_COLUMNS = ("node", "level", "doc_id", "digest", "subroot")


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if empty) and the nodes needed for inclusion proofs."""

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    inner_nodes: DataFrame

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each document.

        A proof has one step per level, with the siblings ``before`` and ``after`` the path.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a later corpus snapshot, returning proofs with ``folded_root`` and ``verified``.

        The root is recomputed from each id's current leaf digest in ``docs`` and the manifest's
        siblings; it is null for deleted documents. For duplicate ids, an unchanged row verifies
        every leaf with the same digest, and the other leaves use the smallest changed digest. An id
        missing from the manifest produces one unverified row without a proof.
        """
        actual = stage(_leaf_digests(docs, self.fields).distinct())
        expected = self.leaves.select("node", "doc_id", "digest")
        missing = lookup_join(
            expected, actual, "digest", "left_anti", spread_by=["node"]
        )
        unexpected = actual.join(
            expected.select("digest").distinct(), "digest", "left_anti"
        )

        join_key = _encode_field(col("doc_id")).alias("key")
        new_digests = stage(
            unexpected.groupBy(join_key, "doc_id").agg(F.min("digest").alias("offered"))
        )
        changed = lookup_join(
            missing.select("node", join_key),
            new_digests.drop("doc_id"),
            "key",
            "left",
            spread_by=["node"],
        )
        current_digest = when(isnull("key"), col("digest")).otherwise(col("offered"))
        leaves = self.leaves.join(changed, "node", "left").withColumn(
            "current", _hex(current_digest)
        )
        computed_root = compute_root_from_proof(col("current"), col("proof"))
        proofs = with_column_no_pushdown(
            self._with_proofs(leaves, "current"), "folded_root", computed_root
        )

        added = new_digests.join(
            expected.select(join_key).distinct(), "key", "left_anti"
        ).select("doc_id")
        is_verified = (col("folded_root") == col("root")).eqNullSafe(True)
        results = proofs.drop("current").unionByName(added, allowMissingColumns=True)
        return results.withColumn("verified", is_verified)

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        def hex_encode_step(step: Column) -> Column:
            return struct(
                *(_hex(step[side]).alias(side) for side in ("before", "after"))
            )

        # No hot keys: the number of leaves pointing at a node is bounded by the fan-out.
        return _jump(leaves, self.inner_nodes, hot=()).select(
            "doc_id",
            _hex("digest").alias("leaf"),
            _hex("subroot").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            transform("segment", hex_encode_step).alias("proof"),
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard: str = "lang",
    fan_out: int = 8,
) -> Manifest:
    """Build a Merkle manifest with one leaf per row of ``docs``.

    A leaf is the digest of ``doc_id`` and the ``fields``, each encoded as its UTF-8 byte length,
    a colon and its value, or as "-" if it is null, so null and empty text hash differently.
    Texts are hashed in full, and other columns are ignored. Until one node remains, each group of
    ``fan_out`` consecutive nodes gets a parent, including a partial last group. Shards are sorted
    bytewise. Null shards and ids sort first. Rows that share an id, including exact duplicates,
    become separate leaves ordered by digest. Empty input has no root and no proofs.
    """
    if fan_out < 2:
        raise ValueError(f"a node needs room for two children or more, not {fan_out}")
    digests = stage(
        _leaf_digests(docs, fields, col(shard).cast("string").alias("shard"))
    )
    leaves = _with_node_positions(
        digests.withColumn("tree", _encode_field(col("shard"))), ["doc_id", "digest"]
    )
    leaves = leaves.withColumns(
        _node_id_columns(0) | {"subroot": lit(None).cast("binary")}
    )
    shard_links, subroots = _build_trees(leaves, fan_out)

    subroots = subroots.withColumns({"tree": lit("top"), "subroot": col("digest")})
    top_links, root_node = _build_trees(
        _with_node_positions(subroots, ["shard"]), fan_out
    )
    root_link = root_node.selectExpr(
        *_NODE_COLUMNS, "string(NULL) AS ancestor", f"{_EMPTY_PROOF_SQL} AS segment"
    )

    links = union_all(*shard_links, *top_links, root_link)
    root = root_node.agg(F.max(_hex("digest"))).first()[0]
    leaf_links = union_all(*shard_links[:1], *top_links[:1], root_link).filter(
        "level = 0"
    )
    return Manifest(
        root,
        tuple(fields),
        leaf_links,
        _resolve_paths_to_root(links.filter("level > 0")),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof. No other rows are needed."""
    return aggregate(
        proof, leaf, lambda acc, step: _sha256(step.before, acc, step.after)
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered bottom-up and left to right."""
    steps = transform(proof, lambda step: concat(step.before, step.after))
    return _sha256(array_join(steps, ""))


def _sha256(*texts: Column) -> Column:
    return sha2(concat(*texts), 256)


def _hex(digests: Column | str) -> Column:
    """Hex-encode digests for hashing. They are otherwise kept binary to halve the shuffle size."""
    return lower(F.hex(digests))


def _encode_field(value: Column) -> Column:
    text = value.cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _leaf_digests(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    digest = unhex(_sha256(*(_encode_field(col(name)) for name in ("doc_id", *fields))))
    return docs.select(long_id(), digest.alias("digest"), *extra_cols)


def _with_node_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's index (``place``) and its tree's ``width``. Scales to trees of any size."""
    counted = with_running_aggregates(
        nodes.withColumn("n", lit(1)), ["tree"], order_by, sums=["n"]
    )
    return counted.withColumnsRenamed({"n_before": "place", "n_total": "width"}).drop(
        "n"
    )


def _node_id_columns(level: int) -> dict[str, Column]:
    return {"level": lit(level), "node": expr(f"concat('{level}/', place, '/', tree)")}


def _build_trees(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up, returning the child-to-parent links per level and each tree's root."""
    links, roots = [], []
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    for level in count(1):
        roots.append(nodes.filter("width = 1").select("shard", *_NODE_COLUMNS))
        if max_width <= fan_out ** (level - 1):
            return links, union_all(*roots)
        nodes = stage(_build_parent_nodes(nodes.filter("width > 1"), level, fan_out))
        links.append(_build_child_links(nodes))


def _build_parent_nodes(nodes: DataFrame, level: int, fan_out: int) -> DataFrame:
    parents = nodes.groupBy(
        "tree",
        expr(f"place DIV {fan_out} AS place"),
        expr(f"(width - 1) DIV {fan_out} + 1 AS width"),
    ).agg(
        sort_array(collect_list(struct("place", "shard", *_NODE_COLUMNS))).alias(
            "children"
        )
    )
    child_digests = aggregate(
        "children.digest", lit(b""), lambda acc, digest: concat(acc, digest)
    )
    return parents.withColumn("run", child_digests).withColumns(
        _node_id_columns(level)
        | {
            "shard": col("children")[0]["shard"],
            "digest": unhex(_sha256(_hex("run"))),
            "doc_id": lit(None).cast("bigint"),
            "subroot": lit(None).cast("binary"),
        }
    )


def _build_child_links(parents: DataFrame) -> DataFrame:
    offset = col("pos") * _DIGEST_BYTES
    step = struct(
        substr("run", lit(1), offset).alias("before"),
        substr("run", offset + _DIGEST_BYTES + 1).alias("after"),
    )
    children = parents.select(
        col("node").alias("ancestor"), "run", posexplode("children")
    )
    child_cols = (f"col.{name}" for name in _NODE_COLUMNS)
    return children.select(*child_cols, "ancestor", array(step).alias("segment"))


def _resolve_paths_to_root(links: DataFrame) -> DataFrame:
    """Apply pointer jumping until each node's segment covers its full path to the root."""
    nodes = stage(links.select("node", "ancestor", "segment", "subroot"))
    while not (unresolved := nodes.filter("ancestor IS NOT NULL")).isEmpty():
        nodes = stage(
            _jump(unresolved, nodes).unionByName(nodes.filter("ancestor IS NULL"))
        )
    return nodes


def _jump(
    nodes: DataFrame, targets: DataFrame, hot: Sequence | None = None
) -> DataFrame:
    """Point each node at its ancestor's ancestor, salting the hot keys near the root."""
    ancestors = targets.selectExpr(
        "node AS ancestor", "struct(ancestor, segment, subroot) AS onward"
    )
    joined = lookup_join(
        nodes, ancestors, "ancestor", "left", spread_by=["node"], hot=hot
    )
    return joined.withColumns(
        {
            "ancestor": col("onward.ancestor"),
            "segment": concat(
                "segment", coalesce("onward.segment", expr(_EMPTY_PROOF_SQL))
            ),
            "subroot": coalesce("subroot", "onward.subroot"),
        }
    ).drop("onward")
