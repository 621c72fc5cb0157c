"""Tests for quality scoring. Junk text is synthetic: all-caps, repetitive or symbol-heavy."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pytest
import regex

from filmloom.llm.corpus import bounded_sample, read_table
from filmloom.llm.quality import drop_low_quality, score_quality
from filmloom.llm.queries import document_quality
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_junk_text(seed):
    words = generate_text(80, seed).split()
    return ["!! ".join(words).upper(), " ".join(words[:2] * 40), "### ".join(words)][
        seed % 3
    ]


def generate_sites():
    """Generate documents and labels from (document count, junk count) per host and path."""
    sites = {
        "good": {"a": (30, 1), "b": (30, 2), "forum": (30, 20)},
        "farm": {"a": (30, 28), "b": (30, 26), "new": (1, 0)},
        "blog": {"a": (30, 3), "b": (30, 0)},
        "tiny": {"a": (1, 1)},
    }
    doc_specs = [
        (host, path, i >= n_junk)
        for host, paths in sites.items()
        for path, (n_docs, n_junk) in paths.items()
        for i in range(n_docs)
    ]
    docs = [
        (n, generate_text(80, n) if is_good else generate_junk_text(n), *site)
        for n, (*site, is_good) in enumerate(doc_specs)
    ]
    return docs, [(n, int(is_good)) for n, (*_, is_good) in enumerate(doc_specs)]


def reference_prior_strength(p, groups, parents):
    def sum_of_squares(fine, coarse):
        return sum(
            (p[fine == f].mean() - p[coarse == c].mean()) ** 2
            for f, c in zip(fine, coarse)
        )

    n_groups = len(set(groups))
    n_parents = len(set(parents))
    within_var = sum_of_squares(np.arange(len(p)), groups) / (len(p) - n_groups)
    size_correction = sum(
        (groups == g).sum() / (parents == c).sum() for g, c in zip(groups, parents)
    )
    between_var = (
        sum_of_squares(groups, parents) - (n_groups - n_parents) * within_var
    ) / (len(p) - size_correction)
    return max(2, within_var / between_var) if between_var > 1e-12 else 1e12


def reference_features(text):
    prose_punct = ".,;:?'\"()-"
    size = len(text.encode()) + 1
    char_classes = (
        ascii_uppercase,
        digits,
        prose_punct,
        set(punctuation) - set(prose_punct),
        "\n",
    )
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    trigrams = list(zip(words, words[1:], words[2:]))
    word_stats = [
        sum(len(word.encode()) <= 3 for word in words),
        sum(len(word.encode()) > 12 for word in words),
        sum(word == previous for previous, word in zip(words, words[1:])),
        len(words) - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    char_ratios = [sum(map(text.count, chars)) / (size + 50) for chars in char_classes]
    return [
        np.log(size),
        *np.sqrt(char_ratios + [n / (len(words) + 8) for n in word_stats]),
    ]


def reference_text_probabilities(texts, train_idx, targets):
    """Fit ridge logistic regression on hinge features by IRLS and return the probabilities."""
    features = np.array([reference_features(text or "") for text in texts])
    knots = np.quantile(features[train_idx], [0, 0.25, 0.75], axis=0)
    hinges = np.hstack([np.maximum(features - knot, 0) for knot in knots])
    hinges = (hinges - hinges[train_idx].mean(axis=0)) / (
        hinges[train_idx].std(axis=0) + 0.02
    )
    design = np.column_stack([hinges, np.ones(len(texts))])
    ridge = np.diag([1.0] * hinges.shape[1] + [1e-3**0.5])
    beta = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design[train_idx] @ beta))
        weight = np.sqrt(p * (1 - p) + 1e-12)
        system = np.vstack([design[train_idx] * weight[:, None], ridge])
        beta += (
            np.linalg.lstsq(system, np.append((targets - p) / weight, -ridge @ beta))[0]
            / 2
        )
    return 1 / (1 + np.exp(-design @ beta))


def test_site_rate_shrinkage_matches_reference(spark, as_if_huge):
    docs, labels = generate_sites()
    scored = score_quality(
        make_dataframe(spark, docs, DOCUMENT_SCHEMA),
        make_dataframe(spark, labels[::2], LABEL_SCHEMA),
    )
    _, keep, quality, p, host_rate, path_rate, _ = map(
        np.array, zip(*sorted(rows_of(scored)))
    )
    assert keep.tolist() == [bool(label) for _, label in labels]

    hosts = np.array([d[2] for d in docs])
    sites = np.array([f"{d[2]}/{d[3]}" for d in docs])
    expected = np.full(len(p), p.mean())
    for actual, groups, parents in [
        (host_rate, hosts, np.zeros(len(p))),
        (path_rate, sites, hosts),
    ]:
        weight = reference_prior_strength(p, groups, parents)
        leave_one_out = (groups == groups[:, None]) & ~np.eye(len(p), dtype=bool)
        expected = (leave_one_out @ p + weight * expected) / (
            leave_one_out.sum(axis=1) + weight
        )
        assert actual == pytest.approx(expected)
    assert path_rate[sites == "farm/new"] < 0.3
    assert path_rate[sites == "tiny/a"] == pytest.approx(p.mean())

    base_rate = np.mean([label for _, label in labels[::2]])
    odds = p / (1 - p) * (1 - base_rate) / base_rate * path_rate / (1 - path_rate)
    assert quality == pytest.approx(odds / (1 + odds), abs=1e-8)


def test_edge_case_rows_are_scored_individually(spark):
    docs, labels = generate_sites()
    edge_cases = [(doc_id, text, None, None) for doc_id, text in edge_case_documents()]
    junk = [
        (2000, generate_junk_text(0), None, None),
        (None, generate_junk_text(1), "good", None),
    ]
    df = make_dataframe(spark, docs + edge_cases + junk, DOCUMENT_SCHEMA)
    labels = make_dataframe(
        spark, [*labels, (None, 0), (5, None), (6, 0), (6, 1)], LABEL_SCHEMA
    )
    assert score_quality(df, labels).dropna(subset="keep").count() == len(
        docs + edge_cases + junk
    )
    filtered_df = drop_low_quality(df, labels)
    assert filtered_df.columns == df.columns
    assert_same_rows(
        [row[:4] for row in rows_of(filtered_df) if row[0] in (2000, None)],
        edge_cases[-4:],
    )


def test_keeps_all_documents_when_a_label_class_is_missing(spark):
    docs = make_dataframe(
        spark,
        [(1, generate_junk_text(1), "a", "b"), (2, None, "a", "c")],
        DOCUMENT_SCHEMA,
    )
    for labels in ([], [(1, 0)]):
        actual = score_quality(
            docs, make_dataframe(spark, labels, LABEL_SCHEMA)
        ).select("keep", "quality")
        assert rows_of(actual) == [(True, 0.5)] * 2
    assert (
        score_quality(
            make_dataframe(spark, [], DOCUMENT_SCHEMA),
            make_dataframe(spark, [(1, 0)], LABEL_SCHEMA),
        ).count()
        == 0
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows_of(bounded_sample(spark.range(0, 5000, 1, n_partitions), 100))
        for n_partitions in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_scores_match_reference_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text", "source", "lang")
    )
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    train_idx = [i for i, row in enumerate(rows) if labels.get(row[0]) is not None]
    targets = np.array([labels[rows[i][0]] for i in train_idx])
    p = reference_text_probabilities([row[1] for row in rows], train_idx, targets)

    rate = np.full(len(p), p.mean())
    parents = np.zeros(len(p))
    for depth in (3, 4):
        groups = np.unique([str(row[2:depth]) for row in rows], return_inverse=True)[1]
        weight = reference_prior_strength(p, groups, parents)
        leave_one_out = (groups == groups[:, None]) & ~np.eye(len(p), dtype=bool)
        rate = (leave_one_out @ p + weight * rate) / (
            leave_one_out.sum(axis=1) + weight
        )
        parents = groups
    pos_score = p * rate / targets.mean()
    neg_score = (1 - p) * (1 - rate) / (1 - targets.mean())
    expected = pos_score / (pos_score + neg_score)

    ids, keep, quality, *_ = zip(*sorted(rows_of(document_quality(spark, sample_dir))))
    assert (
        list(ids) == [row[0] for row in rows]
        and list(keep) == (expected >= 0.5).tolist()
    )
    assert np.array(quality) == pytest.approx(expected, abs=1e-4)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    keep_by_id = {
        row[0]: row[1]
        for row in rows_of(score_quality(docs, labels.filter("doc_id % 2 = 0")))
    }
    held_out = [
        row
        for row in read_stored_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    assert np.mean([keep_by_id[n] for n, label in held_out if label]) >= 0.99
    assert np.mean([keep_by_id[n] for n, label in held_out if not label]) <= 0.1
    assert document_quality(spark, sample_dir).count() == len(keep_by_id)
