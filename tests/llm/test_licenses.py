import random
import re

import pytest

from filmloom.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    VARIANT_OF,
)
from filmloom.llm.licenses import BLOCK_END, matching_blocks, scan_licenses
from filmloom.llm.queries import document_licenses
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def ngram_set(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force_matches(text, templates, threshold, ngram_size=2):
    tokenized = [
        (label, t, split_words(t)) for label, texts in templates.items() for t in texts
    ]
    for block_no, block in enumerate(re.split(BLOCK_END, text or "")):
        block_ngrams = set().union(
            *(ngram_set(split_words(block), n + 1) for n in range(ngram_size))
        )
        for label, template, words in tokenized:
            ngrams = ngram_set(words, min(ngram_size, len(words)))
            if (
                words
                and (containment := len(ngrams & block_ngrams) / len(ngrams))
                >= threshold
            ):
                yield block_no, label, template, containment


def reference_scan(doc_id, text):
    words = split_words(text)
    phrase_hits = [
        (i, label)
        for phrase, label in [
            (split_words(p), label) for p, label in LICENSE_PHRASES.items()
        ]
        for i, word in enumerate(words)
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]
    matches = list(brute_force_matches(text, LICENSE_TEMPLATES, 0.8))
    superseded = {(block_no, VARIANT_OF.get(label)) for block_no, label, *_ in matches}
    starts = [i for i, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    return (
        *(
            doc_id,
            len(words),
            len(phrase_hits),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(phrase_labels)),
        ",".join(
            sorted(
                phrase_labels
                | {match[1] for match in matches if match[:2] not in superseded}
            )
        ),
        max((match[3] for match in matches), default=0.0),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
@pytest.mark.parametrize(("token_words", "n_words"), [(1, 25), (2, 5), (3, 3)])
def test_candidate_filters_preserve_all_matches(spark, threshold, token_words, n_words):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(n_words)]
    weights = range(1, n_words + 1)

    def random_text(max_words):
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, max_words)))

    templates = {f"t{n}": sorted({random_text(14), random_text(5)}) for n in range(8)}
    rows = [(n, "\n\n".join(random_text(30) for _ in range(4))) for n in range(80)]
    search_args = templates, threshold, token_words
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute_force_matches(text, *search_args)
    ]
    assert len(expected) > 50
    assert_same_rows(
        matching_blocks(make_dataframe(spark, rows), *search_args), expected
    )


def test_scan_handles_phrases_templates_and_edge_cases(spark):
    # Synthetic license notices; one is line-wrapped and slightly reworded.
    reworded = (
        "Redistribution and use in source or binary\nform, with or without modification,\n"
        "are permitted provided that the following conditions are met:"
    )
    notices = [
        (1, "See the MIT\nLicense, or CC-BY.\nNot the mit licenses; cc by"),
        (2, reworded),
        (3, generate_text(30_000, 3) + ".\nAll rights reserved."),
        (4, "All is well.\nHuman rights matter.\nSeats are reserved."),
    ]
    rows = notices + edge_case_documents()
    actual = rows_of(scan_licenses(make_dataframe(spark, rows)))
    assert_same_rows(actual, [reference_scan(*row) for row in rows])
    by_id = {row[0]: row[1:] for row in actual}
    assert by_id[1] == (13, 3, 2, 11, "cc-by,mit", "cc-by,mit", 0.0)
    assert by_id[2][-2:] == ("bsd", 16 / 20)
    assert (by_id[3][-2], by_id[4][-2]) == ("all-rights-reserved", "")


def test_ignores_scattered_words_and_distinguishes_license_variants(spark):
    # Synthetic test sentences.
    lgpl_notice = LICENSE_TEMPLATES["gpl"][1].replace("GNU", "GNU Lesser")
    labels = {
        "We reserved a table for six. All of the guests came. They talked about human rights.": "",
        "The general public saw a lesser kudu and a gnu. You need a license to hunt.": "",
        "Creative Commons Attribution-ShareAli\N{KELVIN SIGN}e": "",
        "Licensed under the GNU Lesser General Public License": "lgpl",
        "Licensed under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        lgpl_notice: "lgpl",
        f"{lgpl_notice}, or under the GNU General Public License": "gpl,lgpl",
        f"{lgpl_notice}.\n{lgpl_notice.replace('Lesser', 'Plain')}": "gpl,lgpl",
    }
    actual = scan_licenses(make_dataframe(spark, list(enumerate(labels)))).select(
        "doc_id", "labels"
    )
    assert_same_rows(actual, list(enumerate(labels.values())))


def test_handles_empty_table_and_empty_templates(spark):
    assert scan_licenses(make_dataframe(spark, [])).count() == 0
    actual = scan_licenses(
        make_dataframe(spark, [(1, "MIT License")]), templates={}, phrases={}
    )
    assert rows_of(actual) == [(1, 2, 0, None, None, "", "", 0.0)]


def test_licenses_match_reference_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        document_licenses(spark, sample_dir), [reference_scan(*row) for row in rows]
    )
