"""Tests for Merkle manifests. All documents and tampering scenarios are synthetic."""

import random

import pytest

from filmloom.llm import merkle
from filmloom.llm.merkle import build_manifest, compute_root_from_proof, proof_digest
from tests.llm.by_hand import (
    reference_root_from_proof,
    reference_leaf_hash,
    reference_proofs,
    sha256,
)
from tests.llm.samples import make_dataframe, edge_case_documents
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def documents(**lang_counts):
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    random.Random(12).shuffle(langs)
    return [(3 * i - 20, "web", lang, i, f"Text {i}") for i, lang in enumerate(langs)]


def collect_proofs(manifest):
    proof_rows = rows_of(manifest.proofs())
    return [
        (*row, [tuple(step.values()) for step in proof]) for *row, proof in proof_rows
    ]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 9}, {"en": 1, "de": 1}, {"en": 65, "de": 64, "fr": 8, "es": 1}],
)
def test_proofs_match_reference_for_single_leaf_partial_and_full_trees(spark, sizes):
    rows = documents(**sizes)
    manifest = build_manifest(make_dataframe(spark, rows, DOCUMENT_SCHEMA))
    assert_same_rows(collect_proofs(manifest), reference_proofs(rows))
    assert manifest.root == reference_proofs(rows)[0][3]


def test_deep_tree_with_skewed_shard_needs_few_pointer_jumps(
    spark, as_if_huge, monkeypatch
):
    rows = documents(en=130, **{f"small {n}": n % 3 + 1 for n in range(9)})
    jump_calls, real_jump = [], merkle._jump
    monkeypatch.setattr(
        merkle, "_jump", lambda *a, **k: jump_calls.append(1) or real_jump(*a, **k)
    )
    actual = collect_proofs(
        build_manifest(make_dataframe(spark, rows, DOCUMENT_SCHEMA), fan_out=2)
    )
    assert_same_rows(actual, reference_proofs(rows, fan_out=2))
    assert max(len(row[-1]) for row in actual) == 12 and len(jump_calls) == 5


def test_handles_nulls_duplicates_long_texts_and_bytewise_ordering(spark):
    langs = [None, "", "-", "top", "\uffff", "🎬", "Z"]
    rows = [
        (n, None, langs[(n or 0) % 7], None, text) for n, text in edge_case_documents()
    ]
    manifest = build_manifest(make_dataframe(spark, rows, DOCUMENT_SCHEMA))
    expected = reference_proofs(rows)
    assert_same_rows(collect_proofs(manifest), expected)

    actual = manifest.verify(make_dataframe(spark, rows, DOCUMENT_SCHEMA))
    assert_same_rows(
        actual.select(
            "verified",
            compute_root_from_proof(actual.leaf, actual.proof),
            proof_digest(actual.proof),
        ),
        [(True, manifest.root, sha256(*map("".join, row[-1]))) for row in expected],
    )


def test_verify_detects_modified_missing_and_added_documents(spark, as_if_huge):
    rows = [*documents(en=20, de=3), *((None, "web", "en", 1, text) for text in "ab")]
    changes = {
        rows[0]: (*rows[0][:4], "text 0"),
        rows[1]: (rows[1][0], None, *rows[1][2:]),
        rows[2]: None,
        rows[-1]: (None, "web", "en", 1, "c"),
    }
    tampered_rows = [changes.get(row, row) for row in rows if changes.get(row, row)]
    manifest = build_manifest(make_dataframe(spark, rows, DOCUMENT_SCHEMA))
    actual = manifest.verify(
        make_dataframe(
            spark, [*tampered_rows, (999, "web", "en", 3, "new")], DOCUMENT_SCHEMA
        )
    )

    current_by_leaf = {reference_leaf_hash(row): changes.get(row, row) for row in rows}
    expected = [(999, None, None, False)]
    for doc_id, leaf, _, root, steps in reference_proofs(rows):
        computed_root = current_by_leaf[leaf] and reference_root_from_proof(
            reference_leaf_hash(current_by_leaf[leaf]), steps
        )
        expected.append((doc_id, leaf, computed_root, computed_root == root))
    assert_same_rows(
        actual.select("doc_id", "leaf", "folded_root", "verified"), expected
    )
    assert sum(not row[-1] for row in expected) == 5


def test_empty_table_has_no_root(spark):
    empty_df = make_dataframe(spark, [], DOCUMENT_SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).count() == 0
    with pytest.raises(ValueError):
        build_manifest(empty_df, fan_out=1)
