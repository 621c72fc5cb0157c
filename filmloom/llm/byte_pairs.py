"""Byte-level BPE tokenisation: pre-tokenisation, encoding and decoding.

A piece that is already in the vocabulary maps directly to its token. Any other piece is split into
bytes, and the adjacent pair whose concatenation has the lowest rank is merged until no merge
applies. Ties go to the leftmost pair.
"""

import base64
import heapq
import sys
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from filmloom.llm import ragged

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then
# whitespace. The standard 50,000-token rank files were trained with this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging is quadratic in the piece length, so longer pieces use a heap.
_MATRIX_BYTES = 48


class PreTokeniser:
    """Splits texts with a regex that must have no capture groups and cover every character."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = self._narrowed = pattern
        self._disputed = _newer_unicode_ranges()
        for category in (r"\p{L}", r"\p{N}") if self._disputed else ():
            self._narrowed = self._narrowed.replace(
                category, f"[{category}--[{self._disputed}]]"
            )

    def piece_sizes(self, texts: pa.Array) -> pa.ListArray:
        """Return the byte length of each piece of each text."""
        patterns = regex.compile(self._pattern), regex.compile(
            self._narrowed, regex.VERSION1
        )
        use_narrowed = [False] * len(texts)
        if self._disputed:
            use_narrowed = pc.match_substring_regex(
                texts, f"[{self._disputed}]"
            ).to_pylist()
        matches = [
            patterns[idx].findall(text)
            for idx, text in zip(use_narrowed, texts.to_pylist())
        ]
        pieces = pa.array(matches, pa.list_(pa.string()))
        sizes = pc.binary_length(pieces.values)
        if pc.sum(sizes, min_count=0) != pc.sum(pc.binary_length(texts), min_count=0):
            raise ValueError(
                f"the split pattern leaves characters out: {self._pattern}"
            )
        return pa.ListArray.from_arrays(pieces.offsets, sizes)


@cache
def _newer_unicode_ranges() -> str:
    """Return regex ranges for the letters and digits newer than tiktoken's Unicode tables.

    Models use their rank files with tiktoken, which treats these characters as symbols, so we must
    do the same.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    alnum = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    byte_ranks = _single_byte_ranks()
    encoding = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    missing = np.array(
        sorted(
            map(ord, set(alnum) - set(bytes(encoding.encode_ordinary(alnum)).decode()))
        )
    )
    runs = np.split(missing, np.flatnonzero(np.diff(missing) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


def _single_byte_ranks() -> dict[bytes, int]:
    return {bytes([byte]): byte for byte in range(256)}


class BytePairs:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not ranks.keys() >= _single_byte_ranks().keys():
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[byte] for byte in _single_byte_ranks()], np.int64
        )
        merges = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # get_indexer returns -1 for unknown pairs, which selects the trailing sentinel.
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str) -> "BytePairs":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece as a list of token ids."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        sizes = np.where(vocab_ids < 0, pc.binary_length(pieces).to_numpy(), 0)
        encoded = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])]
        encoded += self._merge_short(pieces, np.where(sizes <= _MATRIX_BYTES, sizes, 0))
        if len(long_indices := np.flatnonzero(sizes > _MATRIX_BYTES)):
            merges = dict(zip(self._pairs.tolist(), self._merged.tolist()))
            encoded += [
                ([i], self._merge_long(pieces[i].as_py(), merges)) for i in long_indices
            ]

        lengths = np.zeros(len(pieces), np.int64)
        for indices, tokens in encoded:
            lengths[indices] = tokens.shape[1]
        starts = ragged.start_offsets(lengths)
        ids = np.zeros(lengths.sum(), np.int32)
        for indices, tokens in encoded:
            ids[starts[indices, None] + np.arange(tokens.shape[1])] = tokens
        return ragged.as_lists(ids, lengths)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to raw bytes, or to null if it is null or has an unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        token_lists = ragged.as_lists(
            tokens, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    def _pair(self, left, right):
        return left * len(self._tokens) + right

    def _merge_short(self, pieces: pa.BinaryArray, sizes: np.ndarray) -> list[tuple]:
        """Merge short pieces, vectorising each step over all pieces with the same token count."""
        encoded, max_width = [], sizes.max(initial=0)
        indices = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(sizes == width)
            raw = np.frombuffer(
                concat_bytes(pieces.take(new_indices)), np.uint8
            ).reshape(-1, width)
            indices = np.append(indices, new_indices)
            tokens = np.vstack([tokens, self._byte_ids[raw]])

            pairs = self._pair(tokens[:, :-1], tokens[:, 1:])
            ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_pos = ranks.argmin(axis=1, keepdims=True)
            merged_ids = np.take_along_axis(ranks, merge_pos, axis=1)
            next_tokens = np.where(
                np.arange(width - 1) < merge_pos, tokens[:, :-1], tokens[:, 1:]
            )
            np.put_along_axis(next_tokens, merge_pos, merged_ids, axis=1)

            has_merge = merged_ids[:, 0] != _NO_MERGE
            encoded.append((indices[~has_merge], tokens[~has_merge]))
            indices = indices[has_merge]
            tokens = next_tokens[has_merge]
        return [*encoded, (indices, tokens)]

    def _merge_long(self, piece: bytes, merges: Mapping[int, int]) -> np.ndarray:
        """Merge one piece using a linked list and a heap of candidates, skipping stale entries."""
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(tokens)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                pair = tokens[left], tokens[next_idx[left]]
                if (rank := merges.get(self._pair(*pair))) is not None:
                    heapq.heappush(heap, (rank, left, next_idx[left], pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left, right, pair = heapq.heappop(heap)
            if (tokens[left], tokens[right]) == pair:
                tokens[left], tokens[right] = rank, None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return np.array([[token for token in tokens if token is not None]])


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Concatenate all string or binary values into a single buffer."""
    single_list = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_buffer()
