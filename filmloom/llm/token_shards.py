"""Sharded storage for a tokenized corpus, with support for reading, counting and searching tokens.

Each shard is a single-row, zstd-compressed Parquet file containing a wavelet matrix of its token
ids, plus its document ids and lengths. There is no other copy of the tokens and no separate index.
Spark writes the files, so any file system works and task retries leave no orphaned output.

Documents are range-partitioned by doc_id, and each partition (``part``) is written by one task. A
shard stores its offset within its partition; global offsets are derived from the partition sizes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from filmloom.llm import ragged
from filmloom.llm.corpus import content_hash, long_id, sanitized_text
from filmloom.llm.tokens import EncodedTexts, Encoder, broadcast_tokenizer
from filmloom.llm.wavelet import WaveletMatrix

SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, planes binary, directory binary,"
    " doc_ids array<bigint>, doc_lengths array<bigint>"
)
_TOKENS_PER_BATCH = 2**19


class _Shard(NamedTuple):
    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_lengths: np.ndarray


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of write_token_shards. Token positions are corpus-wide and 0-based."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def decode(shard: _Shard):
            ids = shard.matrix.decode()
            starts = ragged.start_offsets(shard.doc_lengths)
            for doc_slice, token_slice in ragged.batch_slices(
                shard.doc_lengths, _TOKENS_PER_BATCH
            ):
                lengths = shard.doc_lengths[doc_slice]
                tokens_by_doc = np.split(
                    ids[token_slice].astype("<u4"), np.cumsum(lengths)[:-1]
                )
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + starts[doc_slice],
                    "n_tokens": lengths,
                    "token_ids": [tokens.tobytes() for tokens in tokens_by_doc],
                }

        return self._scan(
            decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping out-of-range positions.

        Matrices are read only from partitions that contain a requested position.
        """
        targets = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: _Shard):
            in_shard = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.size)
            ]
            yield {
                "position": in_shard,
                "token_id": shard.matrix.access(in_shard - shard.start),
            }

        return self._scan(
            read_tokens, "position bigint, token_id bigint", around=targets
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the count ``n`` of each ``token_id``, using rank queries to avoid decoding."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard):
            yield {
                "token_id": unique_ids,
                "n": shard.matrix.rank(unique_ids, shard.matrix.size),
            }

        shard_counts = self._scan(count_tokens, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard):
            [count] = shard.matrix.rank(np.array([token_id]), shard.matrix.size)
            local_positions = shard.matrix.select(token_id, np.arange(count))
            starts = ragged.start_offsets(shard.doc_lengths)
            doc_indices = np.searchsorted(starts, local_positions, side="right") - 1
            yield {
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": local_positions - starts[doc_indices],
            }

        return self._scan(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _scan(
        self,
        read_shard: Callable[[_Shard], Iterator[dict]],
        schema: str,
        around: np.ndarray | None = None,
    ) -> DataFrame:
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)
        # Safe to collect: there is only one row per writer task.
        sizes = dict(sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect()))
        partition_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        if around is not None:
            n_hits = np.diff(
                np.searchsorted(
                    around, [*partition_offsets.values(), sum(sizes.values())]
                )
            )
            shards = shards.filter(col("part").isin(list(compress(sizes, n_hits))))

        def scan_batches(batches):
            for row in (row for batch in batches for row in batch.to_struct_array()):
                buffers = row["planes"].as_buffer(), row["directory"].as_buffer()
                shard = _Shard(
                    partition_offsets[row["part"].as_py()]
                    + row["start_in_part"].as_py(),
                    WaveletMatrix(row["n_tokens"].as_py(), *buffers),
                    row["doc_ids"].values,
                    row["doc_lengths"].values.to_numpy(),
                )
                yield from map(pa.record_batch, read_shard(shard))

        return shards.mapInArrow(scan_batches, schema)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 2**22,
) -> TokenShards:
    """Tokenize each ``text``, append ``eos_id``, and write shards in ascending ``doc_id`` order.

    A shard ends with the document that brings its partition's token count to or past a multiple
    of ``shard_tokens``, so documents never span shards. Null and empty texts encode to just
    ``eos_id``. All rows are written, including duplicates; null ids sort first, and ties are broken
    by content hash. Empty input produces a directory with no shards. ``path`` must not exist.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def build_shards(batches):
        start = 0
        encoded = Encoder(tokenizer_broadcast.value).encode(batches)
        for rows, ids, lengths in _group_into_shards(encoded, eos_id, shard_tokens):
            matrix = WaveletMatrix.build(ids)
            yield pa.record_batch(
                {
                    "part": rows["part"][:1],
                    "start_in_part": [start],
                    "n_tokens": [matrix.size],
                    "planes": [matrix.planes.tobytes()],
                    "directory": [matrix.directory.tobytes()],
                    "doc_ids": ragged.as_lists(rows["doc_id"], [len(rows)]),
                    "doc_lengths": [lengths],
                }
            )
            start += matrix.size

    sort_keys = ["doc_id", "content_hash"]
    partitioned = docs.select(long_id(), content_hash(), "text").repartitionByRange(
        *sort_keys
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select(
        spark_partition_id().alias("part"), "doc_id", sanitized_text()
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.options(**options).parquet(
        path
    )
    return TokenShards(docs.sparkSession, path)


def _group_into_shards(
    encoded: Iterable[EncodedTexts], eos_id: int, shard_tokens: int
) -> Iterator[EncodedTexts]:
    """Append ``eos_id`` to each text and regroup the texts into one batch per shard."""
    pending, total_tokens = [], 0
    for rows, ids, lengths in encoded:
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        lengths = lengths + 1
        ids = ids.astype(np.min_scalar_type(ids.max()))
        while len(lengths):
            free_capacity = shard_tokens - total_tokens % shard_tokens
            ends = np.cumsum(lengths)
            n_docs = min(int(np.searchsorted(ends, free_capacity)) + 1, len(lengths))
            n_tokens = int(ends[n_docs - 1])
            pending.append((rows[:n_docs], ids[:n_tokens], lengths[:n_docs]))
            rows = rows[n_docs:]
            ids = ids[n_tokens:]
            lengths = lengths[n_docs:]
            total_tokens += n_tokens
            if n_tokens >= free_capacity:
                yield _flush_pending(pending)
    if pending:
        yield _flush_pending(pending)


def _flush_pending(pending: list) -> EncodedTexts:
    rows, ids, lengths = zip(*pending)
    pending.clear()
    return EncodedTexts(
        pa.concat_batches(rows), np.concatenate(ids), np.concatenate(lengths)
    )
