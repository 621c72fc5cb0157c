"""Tests for byte-level BPE. All texts, including the malformed ones, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from filmloom.llm import byte_bpe
from filmloom.llm.byte_bpe import decode_tokens, encode_documents
from filmloom.llm.byte_pairs import BytePairs, PreTokeniser
from filmloom.llm.queries import byte_token_digests, rank_file
from tests.llm.by_hand import load_tiktoken_encoder, sha256
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of

# Special cases of the split pattern, plus a letter defined only in recent Unicode versions.
FRAGMENTS = [*"'''  \n\t\x1f \u0085stré1٣.🎬漢࢏", "'re", "'ll", "   ", "the", "\r\n"]
TEXTS = st.text() | st.text("abet=", min_size=30) | st.text("".join(FRAGMENTS))


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs.from_file(rank_file())


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoder(rank_file())


def encode_with_tiktoken(encoder, rows):
    return [(doc_id, encoder.encode_ordinary(text or "")) for doc_id, text in rows]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    pieces = byte_bpe._pre_tokenise([pa.record_batch({"text": texts})], PreTokeniser())
    [encoded] = byte_bpe._encode_pieces(pieces, vocabulary)
    assert encoded["token_ids"].to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(encoded["token_ids"]).to_pylist() == list(
        map(str.encode, texts)
    )


@pytest.mark.parametrize("chunk_bytes, overlap_bytes", [(8, 4), (83, 41)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, library, as_if_huge, chunk_bytes, overlap_bytes
):
    rng = random.Random(chunk_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(300)]
    rows = list(
        enumerate([*texts, "a " + "ab" * 900 + " c", " " * 700 + "x", "'s" * 400])
    )
    actual = encode_documents(
        make_dataframe(spark, rows),
        vocabulary,
        chunk_bytes=chunk_bytes,
        overlap_bytes=overlap_bytes,
    )
    assert_same_rows(actual, encode_with_tiktoken(library, rows))


def test_long_text_spans_partitions_and_boundaries_align_in_one_pass(spark, as_if_huge):
    df = make_dataframe(
        spark,
        [(1, 1, generate_text(5_000, 13))],
        "row_no bigint, doc_id bigint, text string",
    )
    chunks = byte_bpe._pre_tokenise_chunks(
        df.select(df.columns[:3]), PreTokeniser(), 512, 64
    )
    assert chunks.select(spark_partition_id()).distinct().count() == 4
    boundaries = rows_of(
        byte_bpe._find_chunk_boundaries(chunks)
        .orderBy("chunk_no")
        .select("first", "after")
    )
    assert len(boundaries) > 50 and [first for first, _ in boundaries] == [
        0,
        *(b[1] for b in boundaries[:-1]),
    ]
    assert None not in [first for first, _ in boundaries]


def test_custom_vocabulary_with_pattern_that_misaligns_across_chunks(spark):
    path = Path(rank_file()).with_name("byte_bpe_multi_50k.tiktoken")
    pattern = r" ?\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]+|\s+"
    rows = [(1, "pi " + "3141592653" * 200), (2, generate_text(300, 2) + " 漢字")]
    actual = encode_documents(
        make_dataframe(spark, rows), BytePairs.from_file(path), pattern, 64, 32
    )
    assert_same_rows(
        actual, encode_with_tiktoken(load_tiktoken_encoder(path, pattern), rows)
    )


def test_handles_edge_case_documents_and_empty_input(spark, vocabulary, library):
    rows = [
        *edge_case_documents(),
        *[(None, generate_text(9_000, "long and repeated"))] * 2,
        (5, "x" * 70_000),
    ]
    encoded = encode_documents(make_dataframe(spark, rows), vocabulary)
    assert_same_rows(encoded, encode_with_tiktoken(library, rows))
    decoded = encoded.select("doc_id", decode_tokens("token_ids", vocabulary))
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )
    assert encode_documents(make_dataframe(spark, []), vocabulary).count() == 0

    invalid_utf8 = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = encode_with_tiktoken(library, [(1, "a\ufffdb")])
    assert rows_of(encode_documents(invalid_utf8, vocabulary)) == expected


def test_decode_returns_raw_bytes_or_null(spark, vocabulary, library):
    partial_char_ids = library.encode_ordinary("🎬")[:1]
    rows = [(ids,) for ids in (partial_char_ids, [], None, [1, None], [-1], [50_256])]
    decoded = decode_tokens("ids", vocabulary)
    actual = rows_of(make_dataframe(spark, rows, "ids array<int>").select(decoded))
    assert actual == [(library.decode_bytes(partial_char_ids),), (b"",), *[(None,)] * 4]


def test_rejects_invalid_settings(spark, vocabulary):
    with pytest.raises(ValueError, match="overlap"):
        encode_documents(
            make_dataframe(spark, []), vocabulary, chunk_bytes=100, overlap_bytes=51
        )
    with pytest.raises(ValueError, match="leaves characters out"):
        PreTokeniser(r"\p{L}+").piece_sizes(pa.array(["a b"]))
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairs({b"a": 0})


def test_sample_digests_match_reference(spark, sample_dir, library):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        for (doc_id, ids), (_, text) in zip(encode_with_tiktoken(library, rows), rows)
    ]
    assert_same_rows(byte_token_digests(spark, sample_dir), expected)
