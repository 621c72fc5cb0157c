"""Tests for spelling variant grouping. The words and typos defined here are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from filmloom.llm import spellings
from filmloom.llm.spellings import group_spellings, extract_words
from tests.llm.by_hand import reference_letter_runs, reference_spelling_groups
from tests.llm.samples import make_dataframe, edge_case_documents, read_stored_rows
from tests.support import assert_same_rows, rows_of, settings


def occurrences(spark, counts):
    return make_dataframe(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {"station": 200, "statiom": 20, "statom": 2, "stations": 21, "xtation": 1}
    counts |= {
        "bottle": 30,
        "battle": 30,
        "bttle": 3,
        "battel": 2,
        None: 5,
        "": 5,
        "ab": 9,
    }
    assert_same_rows(
        group_spellings(occurrences(spark, counts), min_length=5),
        [
            ("station", None, "station", 200, 2, None),
            ("statiom", "station", "station", 20, 2, 200),
            ("statom", "statiom", "station", 2, 1, 20),
            ("stations", None, "stations", 21, 1, None),
            ("bottle", None, "bottle", 30, 2, None),
            ("battle", None, "battle", 30, 2, None),
            ("bttle", "battle", "battle", 3, 2, 30),
            ("battel", None, "battel", 2, 0, None),
        ],
    )


@pytest.mark.parametrize("block_words", [2, 1_000])
def test_single_edit_pairs_are_counted_once_for_any_block_size(
    spark, as_if_huge, block_words
):
    rng = random.Random(11)
    words = ("".join(rng.choices("aab é🎬\0", k=rng.randint(1, 6))) for _ in range(450))
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16]) for word in words}
    single_edit_pairs = [
        pair for pair in combinations(counts, 2) if edit_distance(*pair) == 1
    ]
    n_neighbours = Counter(word for pair in single_edit_pairs for word in pair)

    actual = rows_of(group_spellings(occurrences(spark, counts), 1, 1, 2, block_words))
    assert {row[0]: row[4] for row in actual} == {
        word: n_neighbours[word] for word in counts
    }
    assert_same_rows(actual, reference_spelling_groups(counts, 1, 1, 2))


def test_common_prefix_does_not_create_oversized_blocks(spark, monkeypatch):
    counts = {"overreach" + "".join(suffix): 2 for suffix in product("abcde", repeat=5)}
    words = make_dataframe(spark, list(counts.items()), "word string, n bigint").select(
        "word", "n"
    )
    block_sizes = spellings._assign_blocks(words, 20).groupBy("block").count()
    assert block_sizes.agg(F.max("count")).first()[0] <= 20

    monkeypatch.setattr(spellings, "_ROWS_AT_A_TIME", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 77}):
        actual = group_spellings(occurrences(spark, counts))
    assert_same_rows(actual, reference_spelling_groups(counts))


def test_very_long_words_are_compared_without_truncation(spark):
    word = "ab" * 150_000
    counts = {
        word: 20,
        word[:-1]: 2,
        f"{word[:777]}x{word[778:]}": 2,
        f"x{word[1:-1]}x": 2,
    }
    actual = group_spellings(occurrences(spark, counts))
    assert_same_rows(
        actual.selectExpr("length(word)", "n_near", "length(form)"),
        [
            (300_000, 2, None),
            (299_999, 1, 300_000),
            (300_000, 1, 300_000),
            (300_000, 0, None),
        ],
    )


def test_handles_edge_case_documents_and_empty_table(spark):
    rows = [*edge_case_documents(), (7, "ÉCLAIR Éclair éclair×2 naïve-NAÏVE")]
    word_rows = [
        (doc_id, word) for doc_id, text in rows for word in reference_letter_runs(text)
    ]
    assert_same_rows(extract_words(make_dataframe(spark, rows)), word_rows)
    expected = reference_spelling_groups(Counter(word for _, word in word_rows), 4)
    assert_same_rows(
        group_spellings(extract_words(make_dataframe(spark, rows), 4), 4), expected
    )
    assert group_spellings(extract_words(make_dataframe(spark, []))).count() == 0
    with pytest.raises(ValueError):
        group_spellings(occurrences(spark, {}), min_ratio=1)


def test_spelling_groups_match_reference_on_sample_data(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "text")
    counts = Counter(word for (text,) in texts for word in reference_letter_runs(text))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        group_spellings(extract_words(docs, 7)), reference_spelling_groups(counts)
    )
