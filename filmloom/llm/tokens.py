"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

The library takes about one microsecond per character. A tokenizer that lowercases and marks word
endings produces the same ids for a word regardless of context, so each distinct word is encoded
only once per chunk. Other tokenizers encode the full texts. Both paths produce identical ids.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from filmloom.llm import ragged
from filmloom.llm.corpus import sanitized_text
from filmloom.llm.words import dictionary_encode_chunks, split_words, slice_text_batches

# Latin-1 letters followed by punctuation. Normalisation and merges never cross that boundary.
_PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-&(-/:;?]*)$"
# Per-word encoding is used only if it matches the library's full-text encoding of this sample.
_PROBE_TEXT = "The  quick,\nBROWN Éclair's straße... (42 foxes) jumped?! A"
_STEMS_PER_STRING = 100
_BYTES_PER_CALL = 2**16
_WORDS_PER_RUN = 2**16


class EncodedTexts(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts; ``rows`` holds the non-text columns."""

    rows: pa.RecordBatch
    ids: np.ndarray
    lengths: np.ndarray


class Encoder:
    """Per-task tokenizer built from the contents of a vocabulary file."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedTexts]:
        """Encode the ``text`` column without special tokens, preserving row order."""
        if not self._encodes_words_alone():
            for batch in slice_text_batches(batches):
                yield EncodedTexts(
                    batch.drop_columns("text"), *self._encode_strings(batch["text"])
                )
            return
        for chunk in dictionary_encode_chunks(batches, lower=False):
            ids, token_counts = self._encode_words(chunk.words)
            ids_by_word = ragged.as_lists(ids, token_counts)
            for text_slice, word_slice in ragged.batch_slices(
                chunk.lengths, _WORDS_PER_RUN
            ):
                id_lists = ids_by_word.take(chunk.codes[word_slice])
                lengths = ragged.segment_sums(
                    id_lists.value_lengths().to_numpy(), chunk.lengths[text_slice]
                )
                yield EncodedTexts(
                    chunk.rows[text_slice], id_lists.flatten().to_numpy(), lengths
                )

    def _encodes_words_alone(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._ends_word.any() and np.array_equal(
            self._encode_words(split_words(probe)[0])[0], self._encode_strings(probe)[0]
        )

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice, _ in ragged.batch_slices(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            texts = strings[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode stems in space-joined batches, recovering boundaries from end-of-word tokens."""
        offsets = np.append(np.arange(0, len(stems), _STEMS_PER_STRING), len(stems))
        ids, _ = self._encode_strings(
            pc.binary_join(ragged.as_lists(stems, np.diff(offsets)), " ")
        )
        lengths = np.zeros(len(stems), np.int64)
        is_non_empty = pc.binary_length(stems).to_numpy() > 0
        lengths[is_non_empty] = np.diff(
            np.flatnonzero(self._ends_word[ids]), prepend=-1
        )
        return ids, lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.extract_regex(words, _PLAIN_WORD)
        stems = pc.utf8_lower(
            pc.struct_field(parts, "stem").fill_null("")
        ).dictionary_encode()
        remainders = pc.coalesce(
            pc.struct_field(parts, "rest"), words
        ).dictionary_encode()
        ids_by_part = pa.concat_arrays(
            [
                ragged.as_lists(*self._encode_stems(stems.dictionary)),
                ragged.as_lists(*self._encode_strings(remainders.dictionary)),
            ]
        )
        part_indices = stems.indices.to_numpy(), remainders.indices.to_numpy() + len(
            stems.dictionary
        )
        id_lists = ids_by_part.take(np.column_stack(part_indices).ravel())
        return id_lists.flatten().to_numpy(), np.diff(id_lists.offsets.to_numpy()[::2])


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so executors do not need access to ``path``."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, including one EOS token. Null text counts as empty."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.drop("n_tokens").withColumn("text", sanitized_text())

    def count_partition_tokens(batches):
        for encoded in Encoder(tokenizer_broadcast.value).encode(batches):
            yield encoded.rows.append_column("n_tokens", pa.array(encoded.lengths + 1))

    output_fields = [*texts.drop("text").schema, StructField("n_tokens", LongType())]
    return texts.mapInArrow(count_partition_tokens, StructType(output_fields))


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into chunks of at most ``max_tokens``.

    Returns one row per chunk, replacing ``text`` with ``doc_offset`` (the token offset within the
    document), ``n_tokens`` and ``ids``, packed in the smallest integer type that fits. Null text
    is treated as empty. The other columns must uniquely identify the text: each task deduplicates
    on them and encodes only the first row per key.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    chunk_schema = StructType.fromDDL("doc_offset bigint, n_tokens int, ids binary")
    texts = docs.drop(*chunk_schema.names).withColumn("text", sanitized_text())

    def tokenize_partition(batches):
        for rows, ids, lengths in Encoder(tokenizer_broadcast.value).encode(
            _deduplicate_batches(batches)
        ):
            ids = np.insert(ids, np.cumsum(lengths), eos_id)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            n_chunks = lengths // max_tokens + 1
            doc_indices = ragged.sequence_indices(n_chunks)
            offsets = max_tokens * ragged.concat_ranges(0, n_chunks)
            chunk_sizes = np.minimum(
                lengths[doc_indices] + 1 - offsets, max_tokens
            ).astype(np.int32)
            packed_ids = [
                chunk.tobytes() for chunk in np.split(ids, np.cumsum(chunk_sizes)[:-1])
            ]
            columns = [
                *rows.take(doc_indices).columns,
                *map(pa.array, (offsets, chunk_sizes, packed_ids)),
            ]
            yield pa.record_batch(
                columns, names=[*rows.schema.names, *chunk_schema.names]
            )

    return texts.mapInArrow(
        tokenize_partition, StructType([*texts.drop("text").schema, *chunk_schema])
    )


def unpack_token_ids(
    chunks: Iterable[pa.BinaryScalar], lengths: np.ndarray
) -> np.ndarray:
    """Concatenate packed ``ids`` from tokenize_into_chunks, inferring id width from byte size."""
    buffers = (chunk.as_buffer() for chunk in chunks)
    arrays = [
        np.frombuffer(data, f"u{len(data) // n}") for data, n in zip(buffers, lengths)
    ]
    return np.concatenate(arrays, dtype=np.int32)


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_seen = {}
    for batch_idx, batch in enumerate(slice_text_batches(batches)):
        keys = enumerate(zip(*batch.drop_columns("text").to_pydict().values()))
        yield batch.filter(
            [
                first_seen.setdefault(key, (batch_idx, i)) == (batch_idx, i)
                for i, key in keys
            ]
        )
