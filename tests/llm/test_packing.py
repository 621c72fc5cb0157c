import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from tokenizers import Tokenizer

from filmloom.llm.corpus import content_hash
from filmloom.llm.packing import (
    best_fit,
    pack_documents,
    pack_texts,
    build_training_sequences,
)
from filmloom.llm.queries import packed_sequences, tokenizer_file
from filmloom.llm.simhash import near_duplicate_groups, cluster_texts
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of

SIZE_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"
TEXT_SCHEMA = "doc_id bigint, text string, source string"


def reference_best_fit(chunks, capacity):
    bins = []
    for chunk in chunks:
        candidates = [
            (-sum(other[0] for other in items), bin_id)
            for bin_id, items in enumerate(bins)
            if sum(other[0] for other in items) + chunk[0] <= capacity
            and not any(
                chunk[i] is not None and chunk[i] == o[i] for o in items for i in (1, 2)
            )
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(chunk)
        yield bin_id, -neg_offset


def check_packing(placements, sizes, capacity):
    """Assert each token is packed once with no bin overflow or conflict; return the fill ratio."""
    chunks = [
        (n, i, min(capacity, size - i))
        for n, size in sizes
        for i in range(0, size, capacity)
    ]
    assert_same_rows([row[2:5] for row in placements], chunks)
    bins = defaultdict(list)
    for row in sorted(placements, key=lambda row: row[:2]):
        items = bins[row[0]]
        assert row[1] == sum(other[4] for other in items) <= capacity - row[4]
        assert not [
            o for o in items for i in (5, 6) if row[i] is not None and row[i] == o[i]
        ]
        items.append(row)
    return sum(size for _, size in sizes) / (len(bins) * capacity)


def token_counts(rows):
    encode = Tokenizer.from_file(tokenizer_file()).encode
    return [
        (n, len(encode(text or "", add_special_tokens=False)) + 1) for n, text in rows
    ]


def test_best_fit_selects_tightest_compatible_bin():
    rng = random.Random(4)
    sources = [None, *"aaabcde"]
    for _ in range(30):
        chunks = [
            (rng.randint(1, 12), rng.choice(sources), rng.randint(0, 25) or None)
            for _ in range(80)
        ]
        assert list(best_fit(*zip(*chunks), 20)) == list(reference_best_fit(chunks, 20))


def test_sharded_packing_handles_source_and_cluster_skew(spark):
    rng = random.Random(5)
    docs = [
        (n, rng.randint(1, 250), f"s{max(0, rng.randint(-9, 20))}", n if n % 3 else -1)
        for n in range(1500)
    ]
    docs += [(None, 7, None, None), (3, 100, None, None), (4, 20_000, "s1", 4)]
    df = make_dataframe(
        spark, [*docs, docs[0], (5, 0, "s1", 5), (6, None, "s1", 6)], SIZE_SCHEMA
    )
    placements = rows_of(pack_documents(df, 100, shard_pieces=500))
    assert check_packing(placements, [doc[:2] for doc in docs], 100) > 0.95
    assert_same_rows(
        pack_documents(df.repartition(3), 100, shard_pieces=500), placements
    )


def test_handles_edge_case_texts_and_empty_table(spark):
    docs = make_dataframe(
        spark, [(*row, None) for row in edge_case_documents()], TEXT_SCHEMA
    )
    placements = rows_of(pack_texts(docs, tokenizer_file(), 512))
    check_packing(placements, token_counts(set(edge_case_documents())), 512)
    assert (
        pack_texts(make_dataframe(spark, [], TEXT_SCHEMA), tokenizer_file()).count()
        == 0
    )


def test_near_duplicates_never_share_a_sequence(spark, as_if_huge):
    text = generate_text(6000, "original")
    near_duplicates = [
        (1, text),
        (2, text.replace(" ", "\n")),
        (None, f"{text} the"),
        (None, f"{text} of"),
    ]
    rows = [
        *near_duplicates,
        *((n, text) for n in range(3, 7)),
        (10, generate_text(50, 10)),
        (11, None),
    ]
    docs = make_dataframe(spark, [(*row, None) for row in rows], TEXT_SCHEMA)
    assert near_duplicate_groups(docs).filter("component_id = 1").count() == 8

    placements = rows_of(
        pack_texts(docs, tokenizer_file(), 500_000, cluster_texts(docs))
    )
    check_packing(placements, token_counts(rows), 500_000)
    assert len({row[0] for row in placements if row[2] not in (10, 11)}) == 8
    assert (
        pack_texts(docs, tokenizer_file(), 500_000).select("bin_id").distinct().count()
        == 5
    )


def check_sequences(sequences, docs, capacity):
    """Assert sequences hold exactly the input token IDs with no conflicts; return the fill ratio."""
    encode = Tokenizer.from_file(tokenizer_file()).encode
    expected = {}
    for doc_id, text, source in set(docs):
        ids = (*encode(text or "", add_special_tokens=False).ids, 2)
        for offset in range(0, len(ids), capacity):
            expected[doc_id, offset, ids[offset : offset + capacity]] = source, text

    actual = []
    for _, ids, doc_ids, offsets, lengths in sequences:
        assert len(ids) == sum(lengths) <= capacity
        spans = (
            tuple(ids[start:end])
            for start, end in pairwise(accumulate(lengths, initial=0))
        )
        chunks = list(zip(doc_ids, offsets, spans, strict=True))
        for values in zip(*map(expected.get, chunks)):
            assert all(
                n == 1 for value, n in Counter(values).items() if value is not None
            )
        actual += chunks
    assert Counter(actual) == Counter(list(expected))
    return sum(len(row[1]) for row in sequences) / (len(sequences) * capacity)


def test_sequences_contain_all_token_ids(spark):
    docs = [(*row, None) for row in edge_case_documents()]
    duplicated_df = make_dataframe(spark, docs * 2, TEXT_SCHEMA)
    sequences = build_training_sequences(
        duplicated_df, tokenizer_file(), 2, 64, shard_pieces=300
    )
    check_sequences(rows_of(sequences), docs, 64)
    assert (
        build_training_sequences(
            make_dataframe(spark, [], TEXT_SCHEMA), tokenizer_file(), 2
        ).count()
        == 0
    )


def test_sequences_match_reference_best_fit_bins(spark):
    rows = [(n, generate_text(n % 17 + 3, n), f"s{n % 9}") for n in range(60)]
    rows += [(60 + n, rows[n][1].upper(), "other") for n in range(20)]
    sizes = dict(token_counts([row[:2] for row in rows]))
    sorted_rows = sorted(rows, key=lambda row: (-sizes[row[0]], row[0]))
    expected = defaultdict(list)
    chunks = [(sizes[doc_id], source, doc_id % 60) for doc_id, _, source in sorted_rows]
    for row, (bin_id, _) in zip(sorted_rows, reference_best_fit(chunks, 128)):
        expected[bin_id].append(row[0])

    docs = make_dataframe(spark, rows, TEXT_SCHEMA)
    clusters = docs.select(content_hash(), (docs.doc_id % 60).alias("cluster_id"))
    actual = build_training_sequences(docs, tokenizer_file(), 2, 128, clusters)
    assert dict(rows_of(actual.select("bin_id", "doc_ids"))) == expected


def test_sequences_are_densely_packed_on_sample_data(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert (
        check_sequences(rows_of(packed_sequences(spark, sample_dir)), docs, 2048) > 0.98
    )
