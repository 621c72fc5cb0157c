"""Approximate nearest neighbours by cosine: learned binary codes, multi-index hashing, reranking.

A rotation learned by iterative quantisation (Gong and Lazebnik 2011) encodes every vector as 64
sign bits. A query retrieves all codes within a growing Hamming radius and reranks their vectors
exactly. Vectors at angle ``a`` differ in each bit with probability about ``a / pi``, so the search
stops at a radius that very likely contains every vector nearer than the current k-th best.

The first pass probes small radii by joining on code substrings, which pairs each query with nearby
candidates only. This resolves every query with k close neighbours. The remaining queries need a
radius too large to prune the index, so they are searched in blocks against every shard, using the
current k-th score as a lower bound. In both passes, a task holds one tile (an index shard paired
with a query block) of bounded size.
"""

import math
from dataclasses import dataclass
from itertools import takewhile
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from filmloom.llm.bit_slices import pack_bits
from filmloom.llm.code_probes import assign_join_cells, guaranteed_radius
from filmloom.llm.corpus import bounded_sample, long_id
from filmloom.llm.multi_index import CODE_BITS, SUBSTRINGS, MultiIndex
from filmloom.operators.dedup import keep_first, top_per_group
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

MAX_PROBE_BITS = 3

_QUANTISATION_STEPS = 30
# Sentinel lower than any valid cosine similarity.
_NO_MIN_COSINE = -2.0


@dataclass(frozen=True)
class VectorIndex:
    """A learned rotation and a materialised table of ``vec_id``, ``embedding`` and ``code``."""

    rows: DataFrame
    rotation: np.ndarray


def build_index(vectors: DataFrame, max_training_rows: int = 8192) -> VectorIndex:
    """Index all rows of ``vectors`` (``vec_id``, ``embedding``).

    Only the rotation is trained on a sample, of at most ``max_training_rows``. Rows are dropped if
    their id is null, or their vector is null, zero, or contains a null or non-finite component.
    Duplicate ids keep the vector that sorts first. The rotation is learned for the most common
    dimensionality; vectors of any other dimensionality use a fixed random rotation.
    """
    rows = stage(_deduplicate_vectors(vectors))
    length_counts = rows.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimensions = most_common.length if most_common else 1
    eligible_rows = rows.filter(size("embedding") == dimensions)
    sample = bounded_sample(eligible_rows, max_training_rows).toArrow()
    rotation = learn_rotation(_normalize_vectors(sample["embedding"], dimensions))
    return VectorIndex(stage(_with_codes(rows, rotation)), rotation)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.95,
    shard_rows: int = 2**15,
    block_queries: int = 2**15,
    probe_bits: int = 2,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in
    double precision. Ties go to the smaller id, and with fewer than ``k`` candidates all are
    returned. ``confidence`` is the target recall for the k-th neighbour; recall is higher for
    nearer ones. Queries are cleaned as in build_index and compared only with vectors of the same
    dimensionality. The result is empty if there are no queries or candidates.

    The join probes within ``probe_bits`` of each substring. At the default confidence, 1, 2 or 3
    bits resolve queries whose k-th cosine is about 0.98, 0.94 or 0.88, at a cost of 68, 548 or
    2,788 probes.
    """
    if k < 1:
        raise ValueError(f"ask for at least one neighbour, not {k}")
    if not 0 <= probe_bits <= MAX_PROBE_BITS:
        raise ValueError(f"probe 0 to {MAX_PROBE_BITS} bits, not {probe_bits}")
    search = _Search(k, NormalDist().inv_cdf(confidence), shard_rows, block_queries)
    query_df = stage(_with_codes(_deduplicate_vectors(queries), index.rotation))
    n_shards = max(1, math.ceil(index.rows.count() / shard_rows))
    probe_matches = stage(
        search.ranked(search.nearby(index.rows, query_df, n_shards, probe_bits))
    )

    kth_scores = probe_matches.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    query_df = query_df.join(kth_scores, "vec_id", "left").fillna(
        {"floor": _NO_MIN_COSINE}
    )
    min_resolved_cosine = _min_cosine_for_radius(
        guaranteed_radius(probe_bits), search.margin
    )
    unresolved = stage(query_df.filter(col("floor") < min_resolved_cosine))
    if unresolved.isEmpty():
        return probe_matches
    fallback_matches = search.everywhere(index.rows, unresolved, n_shards)
    return search.ranked(probe_matches.drop("rank").unionByName(fallback_matches))


@dataclass(frozen=True)
class _Search:
    k: int
    margin: float
    shard_rows: int
    block_queries: int

    def nearby(
        self, rows: DataFrame, queries: DataFrame, n_shards: int, bits: int
    ) -> DataFrame:
        """Search within the probe radius, splitting oversized join cells into multiple tiles."""
        cells = stage(assign_join_cells(rows, queries, bits, SUBSTRINGS * n_shards))
        rows, queries = (
            lookup_join(side, cells.filter(predicate), "code", spread_by=["vec_id"])
            for side, predicate in ((rows, "NOT is_query"), (queries, "is_query"))
        )
        # Identical vectors tie, so only the k smallest ids other than the query's own can rank.
        rows = top_per_group(
            rows, ["cell", "code", "embedding"], ["vec_id"], self.k + 1
        )
        rows, queries = stage(rows), stage(queries)
        split_counts = (
            ceil(count_if(~col("is_query")) / self.shard_rows).alias("n_shards"),
            ceil(count_if("is_query") / self.block_queries).alias("n_blocks"),
        )
        cell_members = rows.select("cell", "is_query").union(
            queries.select("cell", "is_query")
        )
        grids = stage(cell_members.groupBy("cell").agg(*split_counts))
        n_tiles = grids.selectExpr("sum(n_shards * n_blocks)").first()[0] or 1
        rows, queries = (
            lookup_join(s, grids, "cell", spread_by=["vec_id"]) for s in (rows, queries)
        )
        queries = queries.withColumn("floor", lit(_NO_MIN_COSINE))
        return self._in_tiles(rows, queries, n_tiles, guaranteed_radius(bits))

    def everywhere(
        self, rows: DataFrame, queries: DataFrame, n_shards: int
    ) -> DataFrame:
        """Search the whole index as one cell, bounding each query's radius by its minimum score."""
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(queries.count() / self.block_queries), math.ceil(cores / n_shards)
        )
        grid = {"cell": lit(0), "n_shards": lit(n_shards), "n_blocks": lit(n_blocks)}
        sides = (side.withColumns(grid) for side in (rows, queries))
        return self._in_tiles(*sides, n_shards * n_blocks, CODE_BITS)

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate candidates across tiles and return the top k for each query."""
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k = top_per_group(
            deduplicated, ["query_id"], [desc("score"), "vec_id"], self.k
        )
        return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")

    def _in_tiles(
        self, rows: DataFrame, queries: DataFrame, n_tiles: int, radius: int
    ) -> DataFrame:
        def hash_bucket(count_col: str) -> Column:
            return pmod(xxhash64("vec_id"), col(count_col)).cast("int")

        def explode_buckets(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col).cast("int") - 1))

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            sides = [
                (side, pc.list_value_length(side["embedding"]))
                for side in (shard, block)
            ]
            return pa.concat_tables(
                _search_shard(
                    *(side.filter(pc.equal(lengths, n)) for side, lengths in sides),
                    *(n, self.k, self.margin, radius),
                )
                for n in pc.unique(sides[1][1]).to_pylist() or [1]
            )

        def group_by_tile(side: DataFrame, *extra_cols: str) -> GroupedData:
            # Assign tiles to tasks round-robin: they are compute-heavy for their size, and hash
            # partitioning would give some tasks several tiles and others none.
            tile_keys = ["cell", "shard", "block"]
            task = expr(
                f"int((bigint(shard) * n_blocks + block + cell) % {n_tiles}) AS task"
            )
            side = side.select(
                task, *tile_keys, "vec_id", "embedding", "code", *extra_cols
            )
            return side.repartitionById(n_tiles, "task").groupBy("task", *tile_keys)

        shards = rows.withColumn("shard", hash_bucket("n_shards")).withColumn(
            "block", explode_buckets("n_blocks")
        )
        blocks = queries.withColumn("shard", explode_buckets("n_shards")).withColumn(
            "block", hash_bucket("n_blocks")
        )
        schema = "query_id bigint, vec_id bigint, score double"
        return (
            group_by_tile(shards)
            .cogroup(group_by_tile(blocks, "floor"))
            .applyInArrow(search_tile, schema)
        )


def learn_rotation(unit_vectors: np.ndarray) -> np.ndarray:
    """Learn an orthogonal map to CODE_BITS dimensions that minimises sign quantisation error."""
    # Duplicate vectors would bias the rotation.
    unit_vectors = np.unique(unit_vectors, axis=0)
    rotation = _random_rotation(unit_vectors.shape[1])
    for _ in range(_QUANTISATION_STEPS):
        # Regularise toward the previous rotation to constrain directions the sample does not span.
        rotation = _orthogonalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + 1e-3 * rotation
        )
    return rotation


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _random_rotation(dimensions: int) -> np.ndarray:
    return _orthogonalize(np.random.default_rng(0).normal(size=(dimensions, CODE_BITS)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    rows = vectors.select(long_id("vec_id"), "embedding").dropna()
    return rows.filter(is_finite & exists("embedding", lambda x: x != 0))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return keep_first(_filter_valid_vectors(vectors), ["vec_id"], ["embedding"])


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalise the vectors in double precision."""
    matrix = np.asarray(pc.list_flatten(vectors), float).reshape(-1, dimensions)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _with_codes(rows: DataFrame, rotation: np.ndarray) -> DataFrame:
    @arrow_udf("bigint")
    def encode(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.zeros(len(vectors), np.int64)
        for n in np.unique(lengths):
            projection = rotation if n == len(rotation) else _random_rotation(n)
            signs = _normalize_vectors(vectors.filter(lengths == n), n) @ projection > 0
            codes[lengths == n] = pack_bits(signs).view(np.int64)
        return pa.array(codes)

    return rows.withColumn("code", encode("embedding"))


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    dimensions: int,
    k: int,
    margin: float,
    max_radius: int,
) -> pa.Table:
    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = rows["code"].to_numpy().view(np.uint64)
        return (
            rows["vec_id"].to_numpy(),
            _normalize_vectors(rows["embedding"], dimensions),
            codes,
        )

    ids, unit_vectors, codes = to_arrays(shard)
    index = MultiIndex(codes)
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, code, min_score in zip(
        *to_arrays(block), block["floor"].to_numpy()
    ):
        top_ids = ids[:0]
        scores = np.zeros(0)
        search_radius = min(max_radius, _radius_for_cosine(min_score, margin))
        for radius, rows, distances in index.rings(code):
            rows = rows[(distances <= search_radius) & (ids[rows] != query_id)]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            cosines = np.einsum("ij,j->i", unit_vectors.take(rows, axis=0), query)
            top_ids = np.append(top_ids, ids[rows])
            scores = np.append(scores, cosines)
            if len(top_ids) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_ids = top_ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                search_radius = min(
                    search_radius, _radius_for_cosine(kth_score, margin)
                )
            if radius >= search_radius:
                break
        order = np.lexsort((top_ids, -scores))[: min(k, np.sum(scores >= min_score))]
        results.append((np.full(len(order), query_id), top_ids[order], scores[order]))
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["query_id", "vec_id", "score"]
    )


def _min_cosine_for_radius(radius: int, margin: float) -> float:
    """Return the lowest k-th neighbour cosine that needs a search radius of at most ``radius``."""
    cosines = np.linspace(1, 0, 2001).tolist()
    return min(
        takewhile(lambda cosine: _radius_for_cosine(cosine, margin) <= radius, cosines)
    )


def _radius_for_cosine(cosine: float, margin: float) -> int:
    """Return the expected Hamming distance at ``cosine``, plus ``margin`` standard deviations."""
    p = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return math.ceil(CODE_BITS * p + margin * math.sqrt(CODE_BITS * p * (1 - p)))
