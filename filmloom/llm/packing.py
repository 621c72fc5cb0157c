"""Pack documents into fixed-length training sequences, keeping related documents separate.

Uses best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) with
conflicts: a bin never contains two chunks from the same source or duplicate cluster. Chunks are
hash-partitioned into shards of bounded size, which spreads a large source or cluster across all
shards, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from filmloom.llm import ragged
from filmloom.llm.bloom import might_contain
from filmloom.llm.corpus import content_hash, long_id, sanitized_text
from filmloom.llm.tokens import count_tokens, tokenize_into_chunks, unpack_token_ids
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

_BINS_PER_SHARD = 2**24
_BINS_PER_BATCH = 128
# Estimate used only to choose the number of shards before tokenisation.
_BYTES_PER_TOKEN = 3
_PIECE_COLUMNS = ("doc_id", "doc_offset", "source", "content_hash")
_SEQUENCE_SCHEMA = (
    "bin_id bigint, token_ids array<int>, doc_ids array<bigint>, doc_offsets array<bigint>,"
    " lengths array<int>"
)


def pack_documents(
    sizes: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 4096,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``, ``source``, ``cluster_id``) to bins.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Returns
    one row per chunk with ``bin_id``, ``bin_offset``, ``doc_id``, ``doc_offset``, ``n_tokens``,
    ``source``, ``cluster_id`` and the passthrough columns in ``carry``. The result does not depend
    on input order or partitioning.

    A null source or cluster never conflicts. Documents are deduplicated on the input columns above
    and ``carry``. Those with a zero or null token count are dropped, and empty input returns no
    rows. Ties on size go to the smaller id, and ties on remaining capacity go to the older bin.
    """
    if capacity < 1:
        raise ValueError(f"a bin must hold at least one token, not {capacity}")
    metadata_cols = ["source", "cluster_id", *carry]
    docs = sizes.select(long_id(), long_id("n_tokens"), *metadata_cols)
    docs = stage(docs.filter("n_tokens > 0").distinct())
    offsets = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    chunks = docs.withColumn("doc_offset", explode(offsets))
    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    chunks = chunks.select(
        pmod(xxhash64(*chunks.columns), lit(n_shards)).alias("shard"),
        "doc_id",
        "doc_offset",
        least(col("n_tokens") - col("doc_offset"), lit(capacity)).alias("n_tokens"),
        *metadata_cols,
    )
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "doc_offset", *metadata_cols)
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        first_bin = shard["shard"][0].as_py() * _BINS_PER_SHARD
        shard = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        )
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        )
        bins, bin_offsets = zip(*best_fit(*columns, capacity))
        shard = shard.add_column(0, "bin_offset", pa.array(bin_offsets))
        return shard.add_column(
            0, "bin_id", pa.array([first_bin + bin_idx for bin_idx in bins])
        )

    output_template = chunks.selectExpr(
        "shard AS bin_id", "shard AS bin_offset", *chunks.columns[1:]
    )
    return chunks.groupBy("shard").applyInArrow(
        pack_shard, output_template.schema.toNullable()
    )


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) by the token count of each full text.

    Each count includes one end token, so a null or empty text has length 1. Identical texts form a
    cluster, as do texts whose ``content_hash`` maps to the same ``cluster_id`` in ``clusters`` (see
    simhash.cluster_texts). Rows are deduplicated on id, text and source. Returns the columns of
    pack_documents plus ``content_hash``.
    """
    sizes = count_tokens(_select_with_content_hash(docs), tokenizer_file)
    cluster = col("content_hash")
    if clusters is not None:
        lookup = clusters.select("content_hash", "cluster_id")
        sizes = lookup_join(
            stage(sizes), lookup, "content_hash", "left", spread_by=["doc_id"]
        )
        cluster = coalesce("cluster_id", cluster)
    return pack_documents(
        sizes.withColumn("cluster_id", cluster), capacity, carry=["content_hash"]
    )


def build_training_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    clusters: DataFrame | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack as in pack_texts and return one row per ``bin_id`` with its unpadded ``token_ids``.

    ``doc_ids``, ``doc_offsets`` and ``lengths`` describe the bin's chunks in order, for building
    attention masks. Every document ends with ``end_id``. Texts are tokenised once and their token
    ids shuffled once, to the shard that packs and concatenates them. Nulls, duplicates and empty
    input are handled as in pack_texts.
    """
    if capacity < 1:
        raise ValueError(f"a bin must hold at least one token, not {capacity}")
    estimated_chunks = (
        floor(octet_length(sanitized_text()) / (capacity * _BYTES_PER_TOKEN)) + 1
    )
    n_shards = math.ceil(
        (docs.agg(F.sum(estimated_chunks)).first()[0] or 1) / shard_pieces
    )
    chunks = tokenize_into_chunks(
        _with_cluster_ids(docs, clusters), tokenizer_file, end_id, capacity
    )
    sharded = chunks.withColumn("shard", pmod(xxhash64(*_PIECE_COLUMNS), lit(n_shards)))

    def build_sequences(shard: pa.Table) -> pa.Table:
        metadata = shard.drop_columns("ids").append_column(
            "row", pa.array(np.arange(len(shard)))
        )
        metadata = metadata.group_by(
            [*_PIECE_COLUMNS, "cluster_id", "n_tokens"], use_threads=False
        )
        order = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _PIECE_COLUMNS),
        ]
        metadata = metadata.aggregate([("row", "min")]).sort_by(order)
        columns = (
            metadata[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        )
        bins = np.array([bin_idx for bin_idx, _ in best_fit(*columns, capacity)])

        packed = metadata.take(np.argsort(bins, kind="stable"))
        counts = np.bincount(bins)
        lengths = packed["n_tokens"].to_numpy()
        ids = unpack_token_ids(
            (shard["ids"][row] for row in packed["row_min"].to_pylist()), lengths
        )
        sequences = {
            "bin_id": shard["shard"][0].as_py() * _BINS_PER_SHARD
            + np.arange(len(counts)),
            "token_ids": ragged.as_lists(ids, ragged.segment_sums(lengths, counts)),
            "doc_ids": ragged.as_lists(packed["doc_id"].combine_chunks(), counts),
            "doc_offsets": ragged.as_lists(packed["doc_offset"].to_numpy(), counts),
            "lengths": ragged.as_lists(lengths, counts),
        }
        return pa.Table.from_batches(pa.table(sequences).to_batches(_BINS_PER_BATCH))

    return sharded.groupBy("shard").applyInArrow(build_sequences, _SEQUENCE_SCHEMA)


def _with_cluster_ids(docs: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Add ``cluster_id``, using a Bloom filter so that only likely near-duplicates are shuffled."""
    texts = _select_with_content_hash(docs)
    if clusters is None:
        return texts.withColumn("cluster_id", col("content_hash"))
    clusters = stage(clusters.select("content_hash", "cluster_id"))
    duplicate_clusters = clusters.groupBy("cluster_id").count().filter("count > 1")
    lookup = lookup_join(
        clusters,
        duplicate_clusters,
        "cluster_id",
        "left_semi",
        spread_by=["content_hash"],
    )
    lookup = stage(lookup)
    is_candidate = might_contain(col("content_hash"), lookup.select("content_hash"))
    candidates = lookup_join(
        stage(texts.filter(is_candidate)),
        lookup,
        "content_hash",
        "left",
        spread_by=["doc_id"],
    )
    all_texts = candidates.unionByName(
        texts.filter(~is_candidate), allowMissingColumns=True
    )
    return all_texts.withColumn("cluster_id", coalesce("cluster_id", "content_hash"))


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Assign each chunk, in order, to the best-fitting conflict-free bin and yield (bin, offset).

    Open bins are sorted by remaining capacity and track their sources and clusters in bitmasks.
    The search scans forward from the first bin with enough free space.
    """
    open_bins, n_bins = [], 0
    for size, source, cluster in zip(
        sizes, _conflict_bitmasks(sources), _conflict_bitmasks(clusters)
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free, bin_idx, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source or cluster_mask & cluster):
                del open_bins[i]
                break
        else:
            free = capacity
            bin_idx = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_idx, capacity - free
        if free > size:
            insort(
                open_bins,
                (free - size, bin_idx, source_mask | source, cluster_mask | cluster),
            )


def _select_with_content_hash(docs: DataFrame) -> DataFrame:
    return docs.select(long_id(), "source", content_hash(), "text")


def _conflict_bitmasks(values: Sequence[Hashable]) -> list[int]:
    """Assign a bit to each repeated value. Unique and null values cannot conflict and map to 0."""
    repeated = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    mask_by_value = {value: 1 << i for i, value in enumerate(repeated)}
    return [mask_by_value.get(value, 0) for value in values]
