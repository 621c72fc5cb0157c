"""Tests for contamination detection. All benchmark items and their edited copies are synthetic."""

import random
import re
from itertools import permutations, product

import pyarrow as pa

from filmloom.llm.alignment import align, score_upper_bounds
from filmloom.llm.contamination import drop_contaminated, find_contamination
from filmloom.llm.queries import find_benchmark_contamination
from filmloom.llm.words import hash_words
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_word_hashes_ignore_case_and_punctuation():
    texts = ["“Été”—incomprehensibilities,\u00a0x_1", "", "été X incomprehensibilitieZ"]
    hashed = hash_words(pa.array(texts))
    accented, long, x, _, other_accented, other_x, other_long = hashed.hashes
    assert hashed.lengths.tolist() == [4, 0, 3]
    assert accented == other_accented and x == other_x and long != other_long


def test_long_word_hash_depends_on_every_byte_and_its_position():
    permuted_words = [
        "".join(order) for order in permutations(letter * 8 for letter in "abcdef")
    ]
    edited_words = [
        "x" * i + "y" + "x" * (size - i) for size in range(40) for i in range(size + 1)
    ]
    long_words = ["z" * 4_000_000 + suffix for suffix in "ab"]
    words = permuted_words + edited_words + long_words
    hashes = hash_words(pa.array([" ".join(words), ",".join(words)])).hashes.reshape(
        2, -1
    )
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_alignment_matches_smith_waterman_reference():
    rng = random.Random(9)
    items, passages = (
        [rng.choices(range(4), k=rng.randint(1, n)) for _ in range(300)]
        for n in (15, 60)
    )
    for item, passage, alignment in zip(
        items, passages, align(pa.array(items), pa.array(passages)).T
    ):
        score, start, end = alignment
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(11)
    vocabularies = [range(rng.randint(2, 40)) for _ in range(3000)]
    items, passages = (
        pa.array([rng.choices(words, k=rng.randint(1, n)) for words in vocabularies])
        for n in (15, 40)
    )
    assert (
        score_upper_bounds(items[5:], passages[5:]) >= align(items, passages)[0, 5:]
    ).all()


def test_upper_bound_prunes_isolated_seed_and_scattered_matches():
    item, filler = list(range(30)), [99] * 20
    scattered = [word for item_word in item for word in (item_word, 99, 99)]
    passages = [[*filler, 4, 5, 6, *filler], scattered, [], [*filler, *item]]
    assert score_upper_bounds(pa.array([item] * 4), pa.array(passages)).tolist() == [
        7,
        3,
        1,
        61,
    ]


def test_flags_edited_copies_and_keeps_clean_documents(spark, as_if_huge):
    question = generate_text(40, "question").split()
    essay = generate_text(120, "essay").split()
    stopword_text = "the of and to in a the a of in and to the"
    items = [(1, " ".join(question)), (2, " ".join(essay)), (None, stopword_text)]
    reworded = ["changed" if i % 5 == 4 else word for i, word in enumerate(question)]
    copies = [
        (1, 1, " ".join(question)),
        (2, 1, " — ".join(question).upper()),
        (3, 1, " ".join(reworded)),
        (
            4,
            1,
            " ".join([*question[:12], "so to speak", *question[12:25], *question[28:]]),
        ),
        (5, 2, " ".join(essay[50:65])),
        (None, None, stopword_text),
    ]
    contaminated = [
        (n, f"{generate_text(30, n or 0)} {copy} {generate_text(30, 'after')}")
        for n, _, copy in copies
    ]
    clean = [(20, " ".join(question[:6])), (21, " ".join(sorted(question)))]
    clean += [(1, generate_text(50, "same id")), *edge_case_documents()]
    docs = make_dataframe(
        spark, [*contaminated, contaminated[0], *clean], "doc_id bigint, text string"
    )
    benchmark = make_dataframe(
        spark, [*items, items[0], (3, None), (4, "the of")], ITEM_SCHEMA
    )

    actual = rows_of(find_contamination(docs, benchmark))
    expected = [
        (
            n,
            item_id,
            reference_score(split_words(dict(items)[item_id]), split_words(text)),
        )
        for (n, item_id, _), (_, text) in zip(copies, contaminated)
    ]
    assert_same_rows(
        [(row[0], row[1], row[3]) for row in actual], [*expected, expected[0]]
    )
    assert {row[2:6] for row in actual if row[0] == 1} == {(1.0, 80, 30, 70)}
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)


def test_finds_item_repeated_across_corpus_and_at_end_of_long_text(spark):
    item = generate_text(20, "item")
    docs = make_dataframe(
        spark,
        [(n, item) for n in range(2000)] + [(-1, f"{generate_text(20_000, 0)} {item}")],
    )
    actual = rows_of(
        find_contamination(docs, make_dataframe(spark, [(1, item)], ITEM_SCHEMA))
    )
    assert len(actual) == 2001 and min(actual)[4:6] == (20_000, 20_020)


def test_shared_prompt_alone_is_not_contamination(spark):
    prompt = (
        "Read the following question with care and then answer it in one short sentence"
    )
    questions = [generate_text(8, n) for n in range(40)]
    items = [(n, f"{prompt}: {question}") for n, question in enumerate(questions)]
    items += [
        (40, f"{prompt}: why?"),
        *((50 + n, generate_text(20, "repeated item")) for n in range(12)),
    ]
    clean = [
        (n, f"{generate_text(20, -n)} {prompt}. {generate_text(20, 100 + n)}")
        for n in range(1, 60)
    ]
    contaminated = [
        (100, f"{generate_text(9, 'a')} {items[7][1]}"),
        (101, items[40][1]),
        (102, items[-1][1]),
    ]
    actual = find_contamination(
        make_dataframe(spark, clean + contaminated),
        make_dataframe(spark, items, ITEM_SCHEMA),
    )
    expected = [(100, 7, 1.0), (101, 40, 1.0), *((102, 50 + n, 1.0) for n in range(12))]
    assert_same_rows(actual.select("doc_id", "item_id", "similarity"), expected)


def test_handles_cjk_short_long_and_repeated_items(spark):
    chinese = "一列火车每小时行驶六十公里，三小时后它一共行驶了多少公里"
    essay = generate_text(1_500, "essay")
    items = [(1, chinese), (2, "Define photosynthesis."), (3, "Why not?"), (4, essay)]
    texts = [
        f"老师问道{chinese}呢",
        "So:" + " define photosynthesis;" * 2,
        "Why not?",
        essay,
    ]
    actual = find_contamination(
        make_dataframe(spark, list(enumerate(texts, 1))),
        make_dataframe(spark, items, ITEM_SCHEMA),
    )
    assert_same_rows(
        actual.select("doc_id", "item_id", "similarity", "start_word", "end_word"),
        [(1, 1, 1.0, 4, 31), (2, 2, 1.0, 1, 3), (4, 4, 1.0, 0, 1_500)],
    )


def test_recall_on_edited_copies_against_brute_force(spark):
    rng = random.Random(10)
    items = [(n, generate_text(24, n)) for n in range(12)]

    def apply_random_edits(text, rate):
        edits = [[], ["changed"], ["one", "more"]]
        word_groups = (
            rng.choice(edits) if rng.random() < rate else [w] for w in text.split()
        )
        return " ".join(word for group in word_groups for word in group)

    docs = [
        (n, f"{generate_text(10, -n)} {apply_random_edits(items[n % 12][1], n / 250)}")
        for n in range(1, 110)
    ]
    pairs = product(docs, items)
    expected = {
        (d, i)
        for (d, a), (i, b) in pairs
        if reference_score(split_words(b), split_words(a)) >= 24
    }
    actual = find_contamination(
        make_dataframe(spark, docs), make_dataframe(spark, items, ITEM_SCHEMA)
    )
    actual = set(rows_of(actual.select("doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 60


def test_handles_empty_input(spark):
    rows = [(1, generate_text(20, 1))]
    assert (
        find_contamination(
            make_dataframe(spark, []), make_dataframe(spark, rows, ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_dataframe(spark, rows), make_dataframe(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_sample_contamination_matches_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = split_words(text)
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = [
        (n, extract_ngrams(text))
        for n, text in read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    docs = [
        (n, extract_ngrams(text))
        for n, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc, item)
        for doc, doc_ngrams in docs
        for item, item_ngrams in items
        if item_ngrams & doc_ngrams
    ]
    assert expected
    assert_same_rows(
        find_benchmark_contamination(spark, sample_dir).select("doc_id", "item_id"),
        expected,
    )
