import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmloom.llm import words
from filmloom.llm.queries import token_shard_checksums, tokenizer_file
from filmloom.llm.token_shards import write_token_shards
from filmloom.llm.tokens import Encoder
from filmloom.llm.wavelet import WaveletMatrix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of, count_scanned_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("size, bound", [(1, 1), (511, 2), (512, 300), (70_000, 2**17)])
def test_wavelet_matrix_queries_match_plain_array(size, bound):
    values = np.random.default_rng(size).zipf(1.2, size) % bound
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix(
        size, original.planes.tobytes(), original.directory.tobytes()
    )
    assert np.array_equal(matrix.decode(), values)
    assert np.array_equal(matrix.access(np.arange(size)), values)
    queries = np.array([0, 1, 2, values[-1], values.max(), 4 * bound, -1])
    for end in (0, size // 2, size):
        assert list(matrix.rank(queries, end)) == [
            (values[:end] == value).sum() for value in queries
        ]
    for value in queries.tolist():
        positions = np.flatnonzero(values == value)
        assert np.array_equal(
            matrix.select(value, np.arange(len(positions))), positions
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 40)
    monkeypatch.setattr(words, "CHUNK_WORDS", 15)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*"aAsStéÉßÿİJ\u030c\u0301×1.,'!<| \n\x1c\x85\xa0", "<|endoftext|>"]
    )
    text_strategy = (
        st.lists(fragments).map("".join)
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1))
    def check_token_ids(texts):
        encoded = list(
            encoder.encode([pa.record_batch({"copy": texts, "text": texts})])
        )
        id_batches = [
            np.split(batch.ids, np.cumsum(batch.lengths)[:-1]) for batch in encoded
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for batch in id_batches for ids in batch] == expected

    check_token_ids()


def test_shards_support_reads_counts_and_token_search(
    spark, tmp_path, ids_of, as_if_huge
):
    rows = edge_case_documents() + [
        (n, generate_text(200, n)) for n in range(40, 0, -1)
    ]
    path = tmp_path / "shards"
    shards = write_token_shards(
        make_dataframe(spark, rows), str(path), tokenizer_file(), 2, 3000
    )
    assert len(list(path.glob("*.parquet"))) > 6

    docs = sorted(rows_of(shards.documents()), key=lambda doc: doc[1])
    decoded = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in docs
    ]
    assert_same_rows(decoded, [(doc_id, ids_of(text)) for doc_id, text in rows])
    assert [doc[0] for doc in docs] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [doc[1] for doc in docs] == [0, *np.cumsum([doc[2] for doc in docs])[:-1]]

    tokens = [
        (doc_id, offset, token)
        for doc_id, ids in decoded
        for offset, token in enumerate(ids)
    ]
    valid_positions = [0, 1, 2999, 3000, 20_000, len(tokens) - 1]
    actual = shards.tokens_at([-1, *valid_positions, len(tokens)])
    assert_same_rows(
        actual, [(position, tokens[position][2]) for position in valid_positions]
    )
    assert rows_of(shards.tokens_at(valid_positions[-1:])) == [(valid_positions[-1], 2)]
    assert count_scanned_rows(
        shards.tokens_at(valid_positions[-1:])
    ) < count_scanned_rows(shards.documents())
    assert shards.tokens_at([]).count() == 0
    counts = Counter(token for _, _, token in tokens)
    [(top_token, _)] = counts.most_common(1)
    query_tokens = [2, top_token, 49_000, 2**20]
    assert_same_rows(
        shards.counts(query_tokens), [(token, counts[token]) for token in query_tokens]
    )
    occurrences = [
        (i, *token[:2]) for i, token in enumerate(tokens) if token[2] == top_token
    ]
    assert_same_rows(shards.occurrences(top_token), occurrences)


def test_empty_table_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        make_dataframe(spark, []), str(tmp_path / "none"), tokenizer_file(), 2
    )
    assert shards.documents().count() == 0


def test_checksums_match_reference_on_sample_data(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(token_shard_checksums(spark, sample_dir), expected)
