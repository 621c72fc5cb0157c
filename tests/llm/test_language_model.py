import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm import recurrent
from filmloom.llm.language_model import score_documents, train_language_model
from filmloom.llm.queries import language_model_scores
from filmloom.llm.recurrent import (
    END,
    Network,
    NetworkShape,
    Trainer,
    branch_log_odds,
    hash_to_row,
)
from tests.llm.samples import (
    make_dataframe,
    edge_case_documents,
    split_ascii_words,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, rows_of

TINY_SHAPE = NetworkShape(classes=3, class_size=4, hidden=5, depth=3, hashed_rows=7)


def random_network():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, len(Network(TINY_SHAPE).vector))
    return Network(TINY_SHAPE, weights, branch_log_odds(rng.uniform(1, 9, (3, 8))))


def leaf(unit, leaf_index):
    return (8 + leaf_index) * 2**16 + unit


def reference_log_likelihood(network, tokens):
    def log_softmax(weights, bias):
        logits = weights @ state + bias[:, 0]
        return logits - np.log(np.exp(logits).sum())

    def get_row_index(key):
        return hash_to_row(np.array([key]), TINY_SHAPE.hashed_rows)[0]

    total, tokens = 0.0, list(map(int, tokens))
    for previous, token in zip([END, *tokens], tokens):
        if previous == END:
            state = np.zeros(network.shape.hidden)
        embedding = network.embedding[previous % 2**16]
        embedding = (
            embedding
            + (previous >= 2**16) * network.leaf_embedding[get_row_index(previous)]
        )
        input_proj = embedding @ network.from_input + network.gate_bias[:, 0]
        state_proj = state @ network.from_state
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        path, unit = divmod(token, 2**16)
        class_id, index_in_class = divmod(unit, network.shape.class_size)
        total += log_softmax(network.class_weights, network.class_bias)[class_id]
        total += log_softmax(
            network.unit_weights[class_id], network.unit_bias[class_id]
        )[index_in_class]
        while path > 1:
            (path, branch), tree = divmod(path, 2), unit - TINY_SHAPE.units + len(
                network.odds
            )
            log_odds = (
                network.odds[tree, path]
                + network.branch_weights[get_row_index(tree * 8 + path)] @ state
            )
            total -= np.logaddexp(0, -log_odds if branch else log_odds)
    return total


def leaf_log_prior(network, token):
    """Return the context-independent log-probability of a token's leaf within its unit."""
    (path, unit), total = divmod(int(token), 2**16), 0.0
    while path > 1:
        path, branch = divmod(path, 2)
        total -= np.logaddexp(
            0, float(network.odds[unit - TINY_SHAPE.units, path]) * (-1) ** branch
        )
    return total


def unigram_scores(train_rows, rows):
    counts = Counter(
        token for _, text in train_rows for token in [*split_ascii_words(text), b""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_ascii_words(text), b""]]
        score = sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        yield doc_id, len(token_counts), sum(
            n > 0 for n in token_counts
        ), counts.total(), score


def test_scoring_preserves_hidden_state_across_windows(monkeypatch):
    monkeypatch.setattr(recurrent, "_SCORED_PER_WINDOW", 12)
    monkeypatch.setattr(recurrent, "_MAX_LANES", 3)
    network = random_network()
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(1, 12, n), END] for n in (30, 0, 7, 7, 61, 1, 13)]
    texts = [[leaf(u, rng.integers(8)) if u > 8 else u for u in text] for text in texts]
    lengths = np.array([*map(len, texts)])
    unit_scores, leaf_adjustments = network.log_likelihoods(
        np.concatenate(texts), lengths
    )
    leaf_scores = leaf_adjustments + [
        leaf_log_prior(network, token) for token in np.concatenate(texts)
    ]
    actual = unit_scores + [
        scores.sum() for scores in np.split(leaf_scores, np.cumsum(lengths)[:-1])
    ]
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_next_token_probabilities_sum_to_one():
    network = random_network()
    context = [3, leaf(10, 5)]
    tokens = [
        *range(9),
        *(leaf(unit, leaf_index) for unit in (9, 10, 11) for leaf_index in range(8)),
    ]
    total = sum(
        math.exp(reference_log_likelihood(network, [*context, t])) for t in tokens
    )
    assert total == pytest.approx(math.exp(reference_log_likelihood(network, context)))


def test_gradient_matches_finite_differences():
    sequences = [
        [3, 7, END, leaf(11, 6), 2, 2],
        [leaf(9, 1), leaf(10, 4), 4, 4, 6, END],
    ]
    network, sequences = random_network(), np.array(sequences)
    inputs = np.pad(sequences, ((0, 0), (1, 0)))[:, :-1]
    gradient, _ = network.gradient(inputs.T, sequences.T, network.blank_state(2))

    def compute_loss(delta):
        perturbed = Network(TINY_SHAPE, network.vector + delta, network.odds)
        return -sum(
            reference_log_likelihood(perturbed, sequence) for sequence in sequences
        )

    numerical = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical, abs=1e-6)


def test_training_learns_long_range_dependency():
    first_units = np.random.default_rng(3).integers(1, 5, 3000)
    units = np.array(
        [[first, 9, 9, 9, first + 4, END] for first in first_units]
    ).ravel()
    trainer = Trainer(
        Network.untrained(NetworkShape(3, 4, 12), np.ones(12)), 0.03, window=12
    )
    for _ in range(6):
        trainer.learn(units)
    eval_tokens = np.array([1, 9, 9, 9, 5, END, 1, 9, 9, 9, 6, END])
    (matched, mismatched), _ = trainer.network.log_likelihoods(
        eval_tokens, np.array([6, 6])
    )
    assert matched > math.log(0.15) and mismatched < math.log(0.01)


def test_scores_match_reference_with_edge_case_documents(spark, as_if_huge):
    rows = [(n, generate_text(80, n)) for n in range(30)] + edge_case_documents()
    train_rows = rows[10:-2]
    model = train_language_model(make_dataframe(spark, train_rows), TINY_SHAPE)
    actual = rows_of(
        score_documents(model, make_dataframe(spark, rows), shared_words=50)
    )
    assert_same_rows(
        [row[:5] for row in actual], list(unigram_scores(train_rows, rows))
    )

    counts = Counter(
        word.decode() for _, text in train_rows for word in split_ascii_words(text)
    )
    vocabulary_units = model.lexicon.units_of(pa.array(list(counts)))
    unit_counts = np.bincount(
        vocabulary_units, np.array(list(counts.values())) + 0.5, TINY_SHAPE.units
    )
    unit_counts[len(model.lexicon.shortlist) + 1 :] += 0.5
    words = rows[10][1].split()
    units = model.lexicon.units_of(pa.array(words))
    network = Network(TINY_SHAPE, model.weights, model.odds)
    tokens = [*model.lexicon.tokens_of(pa.array(words)), END]
    context_score = reference_log_likelihood(network, tokens) - sum(
        leaf_log_prior(network, t) for t in tokens
    )
    expected = context_score / math.log(10)
    expected += sum(
        math.log10((counts[w] + 0.5) / unit_counts[unit])
        for w, unit in zip(words, units)
    )
    assert [row[5] for row in actual if row[0] == 10] == pytest.approx(
        [expected], rel=1e-5
    )

    # An out-of-vocabulary word is fed to the network as usual, but only its unit is predicted.
    words = rows[0][1].split()
    tokens, expected = [*model.lexicon.tokens_of(pa.array(words)), END], 0.0
    for i, (word, token) in enumerate(zip([*words, None], tokens)):
        target = token if counts[word] else token % 2**16
        expected += reference_log_likelihood(network, [*tokens[:i], target])
        expected -= reference_log_likelihood(network, tokens[:i]) + leaf_log_prior(
            network, target
        )
        expected += (
            math.log((counts[word] + 0.5) / unit_counts[token % 2**16]) if word else 0
        )
    assert not all(counts[word] for word in words)
    scores = [row[5] for row in actual if row[0] == 0]
    assert scores == pytest.approx([expected / math.log(10)], rel=1e-5)


def test_context_distinguishes_rare_words_with_same_prefix(spark):
    phrases = ["moonlight stars", "morning stalls"]
    swapped = ["moonlight stalls", "morning stars"]
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices(phrases, k=40))) for n in range(300)]
    # With four units the shortlist holds only two words, so the words above all share one unit.
    rows += [(-1, "the of " * 7_000)]
    shape = NetworkShape(classes=2, class_size=2, hidden=8, depth=6, hashed_rows=64)
    model = train_language_model(
        make_dataframe(spark, rows).coalesce(1), shape, schedule=[(1, 0.05)] * 6
    )
    assert len(set(model.lexicon.units_of(pa.array(" ".join(phrases).split())))) == 1
    scores_df = score_documents(
        model, make_dataframe(spark, list(enumerate(phrases + swapped)))
    )
    scores = [row[5] for row in sorted(rows_of(scores_df))]
    assert scores[0] > scores[2] + 0.5 and scores[1] > scores[3] + 0.5


def test_handles_empty_input(spark):
    model = train_language_model(make_dataframe(spark, []), TINY_SHAPE)
    assert score_documents(model, make_dataframe(spark, [])).count() == 0
    [row] = rows_of(score_documents(model, make_dataframe(spark, [(1, "a b")])))
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and -math.inf < row[5] < 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 5 == 1}
    expected = unigram_scores([row for row in rows if row[0] not in held_out], rows)
    actual = rows_of(language_model_scores(spark, sample_dir))
    assert_same_rows(
        [row[:6] for row in actual], [(n, n in held_out, *r) for n, *r in expected]
    )
    baseline_score, model_score = (
        sum(row[i] for row in actual if row[1]) for i in (5, 6)
    )
    assert 0.99 * baseline_score < model_score < 0
