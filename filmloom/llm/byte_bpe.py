"""Byte-level BPE encoding and decoding, with long documents distributed across tasks.

Each document is split into overlapping chunks that are pre-tokenised independently. A chunk that
starts mid-word initially produces incorrect piece boundaries. The pattern has no lookbehind,
however, so adjacent chunks agree from their first shared boundary onward, and that boundary becomes
the split point. Each chunk then encodes the pieces between its two split points. Single-chunk
documents have no split points and are never shuffled.

If an overlap has no shared boundary, e.g. inside a very long word, the document is retried with
larger chunks. The token ids therefore always match those of the unchunked text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    flatten,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.llm import ragged
from filmloom.llm.byte_pairs import SPLIT_PATTERN, BytePairs, PreTokeniser, concat_bytes
from filmloom.llm.corpus import long_id, stage_numbered, sanitized_text
from filmloom.llm.words import slice_text_batches
from filmloom.operators.reshape import union_all
from filmloom.workspace import stage

_WIDENING_FACTOR = 16
# Pieces are deduplicated per batch of this many bytes, so BPE merges run once per distinct piece.
_BYTES_PER_DICTIONARY = 2**22
_IDS_PER_BATCH = 2**17
# A chunk's trailing pieces may be truncated and split differently: "'r" is two pieces, "'re" one.
_UNSTABLE_PIECES = 2
_CHUNK_SCHEMA = (
    "row_no bigint, doc_id bigint, chunk_no bigint, start bigint, text string"
)


def encode_documents(
    docs: DataFrame,
    vocabulary: BytePairs,
    pattern: str = SPLIT_PATTERN,
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Encode each row's full ``text`` without special tokens; return ``doc_id`` and ``token_ids``.

    The pattern must match every character and must not use lookbehind. Null or empty text yields no
    token ids, and invalid UTF-8 is replaced before encoding. Rows are encoded independently,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no rows. Chunk and overlap sizes never affect the token ids.
    """
    if not 4 <= overlap_bytes <= chunk_bytes // 2:
        raise ValueError(
            f"an overlap holds 4 bytes to half a chunk, not {overlap_bytes}"
        )
    pre_tokeniser = PreTokeniser(pattern)
    texts = docs.select(long_id(), sanitized_text())

    def encode_short_docs(batches):
        return _encode_pieces(_pre_tokenise(batches, pre_tokeniser), vocabulary)

    encoded_dfs = []
    while True:
        is_single_chunk = octet_length("text") <= chunk_bytes + overlap_bytes
        short_docs = texts.filter(is_single_chunk)
        encoded_dfs.append(
            short_docs.mapInArrow(
                encode_short_docs, "doc_id bigint, token_ids array<int>"
            )
        )
        long_docs = stage_numbered(texts.filter(~is_single_chunk))
        if long_docs.isEmpty():
            return union_all(*encoded_dfs)

        chunks = stage(
            _pre_tokenise_chunks(long_docs, pre_tokeniser, chunk_bytes, overlap_bytes)
        )
        boundaries = stage(_find_chunk_boundaries(chunks))
        retry_rows = boundaries.filter("first IS NULL").select("row_no").distinct()
        encoded_dfs.append(
            _encode_and_merge_chunks(
                chunks, boundaries.join(retry_rows, "row_no", "left_anti"), vocabulary
            )
        )
        if retry_rows.isEmpty():
            return union_all(*encoded_dfs)
        texts = long_docs.join(retry_rows, "row_no", "left_semi").drop("row_no")
        chunk_bytes = chunk_bytes * _WIDENING_FACTOR
        overlap_bytes = overlap_bytes * _WIDENING_FACTOR


def decode_tokens(token_ids: Column | str, vocabulary: BytePairs) -> Column:
    """Decode a list of token ids to raw bytes, which may end in an incomplete character.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, gives null.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            lengths = token_lists.value_lengths().fill_null(0).to_numpy()
            for batch_slice, _ in ragged.batch_slices(lengths, _IDS_PER_BATCH):
                yield vocabulary.decode(token_lists[batch_slice])
            pa.default_memory_pool().release_unused()

    return decode(token_ids)


def _pre_tokenise(
    batches: Iterable[pa.RecordBatch], pre_tokeniser: PreTokeniser
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield batch.append_column("sizes", pre_tokeniser.piece_sizes(batch["text"]))


def _encode_pieces(
    batches: Iterable[pa.RecordBatch], vocabulary: BytePairs
) -> Iterator[pa.RecordBatch]:
    """Encode pre-tokenised batches, replacing ``text`` and piece ``sizes`` with ``token_ids``."""
    for batch in _coalesce_batches(batches):
        offsets = np.cumulative_sum(
            batch["sizes"].flatten(), dtype=np.int32, include_initial=True
        )
        buffers = [None, pa.py_buffer(offsets), concat_bytes(batch["text"])]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        dictionary_tokens = vocabulary.encode(pieces.dictionary)
        n_pieces = batch["sizes"].value_lengths().to_numpy()
        for row_slice, piece_slice in ragged.batch_slices(n_pieces, _IDS_PER_BATCH):
            piece_tokens = dictionary_tokens.take(pieces.indices[piece_slice])
            lengths = ragged.segment_sums(
                piece_tokens.value_lengths().to_numpy(), n_pieces[row_slice]
            )
            passthrough = batch[row_slice].drop_columns(["text", "sizes"])
            yield passthrough.append_column(
                "token_ids", ragged.as_lists(piece_tokens.flatten(), lengths)
            )
        pa.default_memory_pool().release_unused()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for batch in slice_text_batches(batches):
        pending.append(batch)
        n_bytes += batch["text"].nbytes
        if n_bytes >= _BYTES_PER_DICTIONARY:
            batch = pa.concat_batches(pending)
            pending = []
            n_bytes = 0
            yield batch
    if pending:
        yield pa.concat_batches(pending)


def _split_into_chunks(
    text: str, chunk_bytes: int, overlap_bytes: int
) -> Iterator[dict]:
    data = text.encode()

    def align_to_char(offset: int) -> int:
        while offset < len(data) and data[offset] & 0xC0 == 0x80:
            offset += 1
        return offset

    offsets = range(0, len(data) - overlap_bytes, chunk_bytes)
    for chunk_no, offset in enumerate(offsets):
        start = align_to_char(offset)
        end = align_to_char(offset + chunk_bytes + overlap_bytes)
        chunk_text = data[start:end].decode()
        yield {"chunk_no": chunk_no, "start": start, "text": chunk_text}


def _pre_tokenise_chunks(
    texts: DataFrame, pre_tokeniser: PreTokeniser, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split texts into chunks, each with piece ``sizes`` and ``head`` and ``tail`` boundary maps.

    Both map a byte offset in the full text to the index of the piece that starts there.
    """
    chunk_schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def split_texts(batches):
        for batch in slice_text_batches(batches):
            chunks = [
                row | chunk
                for row in batch.to_pylist()
                for chunk in _split_into_chunks(row["text"], chunk_bytes, overlap_bytes)
            ]
            yield from slice_text_batches(
                [pa.RecordBatch.from_pylist(chunks, chunk_schema)]
            )

    def add_piece_boundaries(batches):
        for batch in _pre_tokenise(batches, pre_tokeniser):
            heads, tails = [], []
            for start, sizes in zip(batch["start"].to_pylist(), batch["sizes"]):
                offsets = np.cumulative_sum(
                    sizes.values, dtype=np.int64, include_initial=True
                )
                # Aligning to a UTF-8 character boundary shifts a chunk edge by up to 3 bytes.
                n_head, first_tail = np.searchsorted(
                    offsets, [overlap_bytes, chunk_bytes - 3]
                )
                heads.append([(start + offsets[i], i) for i in range(n_head)])
                stable_indices = range(first_tail, len(sizes) - _UNSTABLE_PIECES)
                tails.append([(start + offsets[i], i) for i in stable_indices])
            boundary_type = pa.map_(pa.int64(), pa.int32())
            batch = batch.append_column("head", pa.array(heads, boundary_type))
            yield batch.append_column("tail", pa.array(tails, boundary_type))

    repartitioned = texts.mapInArrow(split_texts, _CHUNK_SCHEMA).repartition(
        "row_no", "chunk_no"
    )
    extra_fields = "sizes array<int>, head map<bigint, int>, tail map<bigint, int>"
    return repartitioned.mapInArrow(
        add_piece_boundaries, f"{_CHUNK_SCHEMA}, {extra_fields}"
    )


def _find_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return the half-open byte range ``[first, after)`` that each chunk should encode.

    ``first`` is null if the chunk shares no boundary with the previous one. ``after`` is null for
    the last chunk.
    """
    previous_tails = chunks.selectExpr(
        "row_no", "chunk_no + 1 AS chunk_no", "map_keys(tail) AS offered"
    )
    split_point_expr = "IF(chunk_no = 0, 0, array_min(array_intersect(offered, map_keys(head)))) AS seam"
    bounds_expr = "stack(2, chunk_no, seam, NULL, chunk_no - 1, NULL, seam) AS (chunk_no, first, after)"
    return (
        chunks.join(previous_tails, ["row_no", "chunk_no"], "left")
        .selectExpr("row_no", "chunk_no", split_point_expr)
        .selectExpr("row_no", bounds_expr)
        .filter("chunk_no >= 0")
        .groupBy("row_no", "chunk_no")
        .agg(F.max("first").alias("first"), F.max("after").alias("after"))
    )


def _encode_and_merge_chunks(
    chunks: DataFrame, boundaries: DataFrame, vocabulary: BytePairs
) -> DataFrame:
    """Encode each chunk within its boundaries and concatenate the token ids per document."""
    n_bytes = "coalesce(after, start + octet_length(text)) - first"
    n_pieces = "coalesce(tail[after], size(sizes)) - head[first]"
    trimmed_chunks = chunks.join(boundaries, ["row_no", "chunk_no"]).selectExpr(
        *("row_no", "doc_id", "chunk_no"),
        f"substr(binary(text), int(first - start + 1), int({n_bytes})) AS text",
        f"slice(sizes, head[first] + 1, {n_pieces}) AS sizes",
    )
    encoded_chunks = trimmed_chunks.mapInArrow(
        lambda batches: _encode_pieces(batches, vocabulary),
        "row_no bigint, doc_id bigint, chunk_no bigint, token_ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("chunk_no", "token_ids")))["token_ids"]
    encoded_docs = encoded_chunks.groupBy("row_no", "doc_id").agg(
        flatten(ordered_ids).alias("token_ids")
    )
    return encoded_docs.drop("row_no")
