"""Vectorized word splitting within a task, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.llm import ragged
from filmloom.llm.corpus import sanitized_text

# Slices are sized so temporary arrays fit in the CPU cache. Texts in a chunk share one dictionary.
SLICE_BYTES = 2**20
CHUNK_WORDS = 6_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"


class DictionaryEncodedTexts(NamedTuple):
    """Texts as ``codes`` indexing a ``words`` dictionary; ``rows`` holds the non-text columns."""

    rows: pa.RecordBatch
    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


class HashedTexts(NamedTuple):
    """Texts represented as 64-bit word ``hashes``, with each word's size in bytes."""

    hashes: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about SLICE_BYTES of ``text`` each."""
    for batch in batches:
        for row_slice, _ in ragged.batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def to_space_delimited_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the strings as one UTF-8 buffer, each followed by a space, and their byte offsets."""
    if not len(strings):
        return b"", np.zeros(1, np.int32)
    delimited = pc.binary_join_element_wise(strings.cast(pa.string()), "", " ")
    _, offsets_buffer, data = delimited.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(delimited) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def dictionary_encode_chunks(
    batches: Iterable[pa.RecordBatch], lower: bool
) -> Iterator[DictionaryEncodedTexts]:
    """Split ``text`` with split_words and dictionary-encode the words in chunks.

    This lets callers process each distinct word only once per chunk.
    """
    pending, n_words = [], 0
    for batch in slice_text_batches(batches):
        words, lengths = split_words(
            pc.ascii_lower(batch["text"]) if lower else batch["text"]
        )
        encoded = words.dictionary_encode()
        # Copy the columns, because a view would keep the whole batch's texts in memory.
        other_columns = batch.drop_columns("text").take(np.arange(len(batch)))
        pending.append(
            DictionaryEncodedTexts(
                other_columns, encoded.dictionary, encoded.indices.to_numpy(), lengths
            )
        )
        n_words += len(words) + len(batch)
        if n_words >= CHUNK_WORDS:
            yield _flush_parts(pending)
            n_words = 0
    if pending:
        yield _flush_parts(pending)


def _flush_parts(parts: list[DictionaryEncodedTexts]) -> DictionaryEncodedTexts:
    """Merge ``parts`` into one chunk with a shared dictionary and clear the list in place."""
    unified = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
    code_mappings = np.split(
        unified.indices.to_numpy(), np.cumsum([len(part.words) for part in parts])
    )
    merged = DictionaryEncodedTexts(
        pa.concat_batches([part.rows for part in parts]),
        unified.dictionary,
        np.concatenate(
            [mapping.take(part.codes) for mapping, part in zip(code_mappings, parts)]
        ),
        np.concatenate([part.lengths for part in parts]),
    )
    parts.clear()
    pa.default_memory_pool().release_unused()
    return merged


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``text`` column, ASCII-lowercased, with its count ``n``.

    Counts are pre-aggregated per chunk, so frequent words do not become hot keys in the shuffle.
    """

    def count_partition_words(batches):
        for chunk in dictionary_encode_chunks(batches, lower=True):
            counts = np.bincount(chunk.codes, minlength=len(chunk.words))
            yield pa.record_batch({"word": chunk.words, "n": counts})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition_words, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def hash_words(texts: pa.Array) -> HashedTexts:
    """Hash the alphanumeric words in each text, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, text_offsets = to_space_delimited_bytes(normalized)
    in_word = np.frombuffer(b"\0" + data.translate(_IS_WORD_BYTE), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    byte_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    sizes = ends - starts
    hashes = _mix_bits(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    # Mix the remaining 8-byte blocks with their offsets and sum them, so long words need no loop.
    long_word_idx = np.flatnonzero(sizes > 8)
    n_blocks = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_blocks)
    offset = 8 * ragged.concat_ranges(1, n_blocks)
    blocks = (
        byte_windows[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
    )
    block_hashes = _mix_bits(_mix_bits(_mix_bits(blocks) + offset.astype(np.uint64)))
    hashes[long_word_idx] += ragged.segment_sums(block_hashes, n_blocks, np.uint64)
    return HashedTexts(hashes, sizes, np.diff(np.searchsorted(starts, text_offsets)))


def hash_ngrams(texts: HashedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text and the n-gram count per text."""
    n_windows = max(len(texts.hashes) - n + 1, 0)
    hashes = texts.hashes[:n_windows]
    for shift in range(1, n):
        hashes = _mix_bits(hashes) + texts.hashes[shift : shift + n_windows]
    ngram_counts = np.maximum(texts.lengths - n + 1, 0)
    return (
        _mix_bits(
            hashes[
                ragged.concat_ranges(ragged.start_offsets(texts.lengths), ngram_counts)
            ]
        ),
        ngram_counts,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
