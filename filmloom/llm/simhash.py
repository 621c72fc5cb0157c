"""Near-duplicate document detection with SimHash (Charikar 2002; Manku et al. 2007).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Two fingerprints
within the Hamming radius match on at least one of ``radius + 1`` disjoint bit sets, so each set is
used as a bucket key. Oversized buckets are split the same way on their remaining bits until all
fit the size limit. No match is missed, and task size is independent of duplicate group size.
Comparison within buckets is bit-sliced, and only a spanning forest of the matches is emitted.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from filmloom.llm import ragged
from filmloom.llm.bit_slices import find_pairs_within_radius, pack_bits
from filmloom.llm.corpus import (
    content_hash,
    long_id,
    unused_column_name,
    split_documents,
    sanitized_text,
)
from filmloom.llm.span_hashes import xxh64_spans
from filmloom.llm.words import to_space_delimited_bytes, split_words, slice_text_batches
from filmloom.operators.components import connected_components
from filmloom.operators.dedup import keep_first
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

HASH_SEED = 42
MAX_BUCKET_SIZE = 8192
LINKS_PER_TASK = 250_000

_LINK_SCHEMA = "child bigint, parent bigint"
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Assign a ``fingerprint`` and ``component_id`` to each row of ``docs`` (``doc_id``, ``text``).

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 of more than half the shingles. Fingerprints within Hamming distance
    ``radius`` are linked, and each connected component is identified by its smallest ``doc_id``.
    ``max_bucket`` limits memory per task and does not affect the result.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint 0
    and are grouped normally. Texts are never truncated. Duplicate rows are preserved, sharing an
    id does not link rows, and a component with only null ids has a null ``component_id``. Empty
    input returns no rows.
    """
    members = _assign_components(docs, shingle_words, radius, max_bucket)
    component_ids = stage(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    joined = lookup_join(
        members, component_ids, "root", spread_by=["doc_id", "content_hash"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group from near_duplicate_groups, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by content hash.
    """
    members = _assign_components(docs, shingle_words, radius, MAX_BUCKET_SIZE)
    keys = stage(members.groupBy("root", "doc_id", "content_hash").count())
    canonical = stage(
        keep_first(keys, ["root"], [asc_nulls_last("doc_id"), "content_hash"])
    )
    deduped, _ = split_documents(
        docs, keys.subtract(canonical.filter("count = 1")), content_hash()
    )

    # Rows with the same id and text share a key, so all were dropped above. Restore one of each.
    duplicate_keys = canonical.filter("count > 1")
    if duplicate_keys.isEmpty():
        return deduped
    _, duplicates = split_documents(docs, duplicate_keys, content_hash())
    window = Window.partitionBy("doc_id", content_hash()).orderBy(lit(0))
    rank_col = unused_column_name(docs)
    ranked = duplicates.withColumn(rank_col, row_number().over(window))
    return deduped.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def cluster_texts(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return one row per ``content_hash``, with a ``cluster_id`` shared by its near duplicates.

    Like near_duplicate_groups, but keyed by text, so null and duplicate ids have no effect.
    """
    members = _assign_components(docs, shingle_words, radius, MAX_BUCKET_SIZE)
    return members.groupBy("content_hash").agg(F.min("root").alias("cluster_id"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``content_hash`` and signed 64-bit SimHash ``fingerprint``."""

    def fingerprint_batches(batches):
        for batch in slice_text_batches(batches):
            fingerprints = _simhash(batch["text"], shingle_words).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = docs.select(long_id(), content_hash(), sanitized_text())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, content_hash bigint, fingerprint bigint"
    )


def find_connected_components(
    fingerprints: DataFrame,
    radius: int,
    max_bucket: int = MAX_BUCKET_SIZE,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the component's minimum; roots are omitted."""
    if not 0 <= radius < 16:
        raise ValueError(f"the radius must lie between 0 and 15 bits, not at {radius}")
    # A bucket with more fingerprints than this always has enough unmasked bits to be split again.
    max_bucket = max(max_bucket, 2**radius)
    buckets = _assign_bounded_buckets(
        stage(fingerprints.select("fingerprint").distinct()), radius, max_bucket
    )

    def find_links(batches):
        for bucket_ids, values in _rebatch_by_bucket(batches):
            bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), bucket_ends, radius
            ):
                yield _link_to_component_roots(values[left], values[right])

    def contract(links: pa.Table) -> pa.Table:
        return pa.table(
            _link_to_component_roots(
                links["child"].to_numpy(), links["parent"].to_numpy()
            )
        )

    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    links = stage(sorted_buckets.mapInArrow(find_links, _LINK_SCHEMA).distinct())
    # Contract bounded shards of links first, so connected_components needs fewer iterations.
    shard = pmod(
        xxhash64("child"), lit(max(1, math.ceil(links.count() / links_per_task)))
    )
    contracted = (
        links.withColumn("share", shard)
        .groupBy("share")
        .applyInArrow(contract, _LINK_SCHEMA)
    )
    return connected_components(contracted).toDF("fingerprint", "root")


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    roots = find_connected_components(fingerprints, radius, max_bucket)
    joined = lookup_join(
        fingerprints, roots, "fingerprint", "left", spread_by=["doc_id", "content_hash"]
    )
    return stage(joined.withColumn("root", coalesce("root", "fingerprint")))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, lengths = split_words(pc.ascii_lower(texts))
    data, offsets = to_space_delimited_bytes(words)
    shingle_counts = np.where(
        lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0
    )
    starts = ragged.concat_ranges(ragged.start_offsets(lengths), shingle_counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), shingle_counts)
    hashes = xxh64_spans(data, offsets[starts], offsets[ends] - 1, HASH_SEED)

    # For each of the eight hash bytes, derive per-bit counts from a per-text histogram of values.
    bin_offsets = ragged.sequence_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pack_bits(2 * np.hstack(bit_counts) > shingle_counts[:, None])


def _extend_mask(mask: int, radius: int) -> Column:
    """Split the bits outside ``mask`` into ``radius + 1`` sets; return ``mask`` plus each set."""
    free_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    extended_masks = [
        mask + sum(free_bits[start :: radius + 1]) for start in range(radius + 1)
    ]
    return lit(extended_masks).cast("array<bigint>")


def _assign_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Replicate each ``fingerprint`` so that any two within the radius share a ``bucket``."""

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", explode(masks).alias("mask"))
        return masked.withColumn("bucket", expr("xxhash64(mask, fingerprint & mask)"))

    completed, pending = [], assign_buckets(fingerprints, _extend_mask(0, radius))
    while True:
        sizes = pending.groupBy("bucket", "mask").count()
        oversized = stage(sizes.filter(col("count") > max_bucket))
        # Safe to collect: the possible masks depend on the radius and split depth, not the data.
        [masks] = oversized.agg(collect_set("mask")).first()
        if not masks:
            return reduce(DataFrame.unionByName, [*completed, pending]).drop("mask")
        within_limit, to_split = (
            lookup_join(
                pending,
                oversized.select("bucket"),
                "bucket",
                how,
                spread_by=["fingerprint"],
            )
            for how in ("left_anti", "left_semi")
        )
        completed.append(within_limit)
        next_masks = (
            when(col("mask") == mask, _extend_mask(mask, radius)) for mask in masks
        )
        pending = stage(assign_buckets(to_split, coalesce(*next_masks)).distinct())


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input at bucket boundaries into two-row arrays: buckets and fingerprints."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _link_to_component_roots(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one link from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[root]
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})
