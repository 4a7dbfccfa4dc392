"""Test the GRU language model's gradients, probabilities, token counts and training."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import gru
from clickmill.llm.gru import END, TOKEN, init_unigram_network
from clickmill.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import WORDS, index_by_id, documents, generate_text, split_words
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture
def network():
    network, params = init_unigram_network(np.arange(12, 0, -1), hidden=3, n_classes=4)
    return network, np.random.default_rng(0).normal(0, 0.7, len(params))


def tokenize(text):
    return [word.encode().lower().decode() for word in split_words(text)] + [None]


def reference_log_probability(network, params, tokens):
    """Compute a sequence's log probability token by token, using the standard GRU equations."""
    weights = network.views(params)
    state = np.zeros(network.hidden)
    log_prob = 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = weights.embedding[prev_token] @ weights.input_gates
        state_proj = state @ weights.state_gates
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_index = np.searchsorted(network.class_bounds, token, side="right") - 1
        class_exp_logits = np.exp(weights.class_output @ state + weights.class_bias)
        token_exp_logits = np.exp(weights.token_output @ state + weights.token_bias)
        in_class_exp_logits = token_exp_logits[
            slice(*network.class_bounds[class_index : class_index + 2])
        ]
        log_prob += np.log(
            class_exp_logits[class_index]
            / class_exp_logits.sum()
            * token_exp_logits[token]
            / in_class_exp_logits.sum()
        )
    return log_prob


def test_hidden_state_carries_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 16)
    monkeypatch.setattr(gru, "_MOST_LANES", 4)
    sequences = [
        [*random.Random(length).choices(range(1, 12), k=length), END]
        for length in (0, 5, 200, 1, 0, 33, 17, 40)
    ]
    actual = network[0].log_likelihoods(
        network[1],
        np.concatenate(sequences).astype(TOKEN),
        np.array([*map(len, sequences)]),
    )
    assert actual == pytest.approx(
        [reference_log_probability(*network, tokens) for tokens in sequences]
    )


def test_gradient_matches_finite_differences(network):
    network, params = network
    lanes = [[[3, 1, 11, END], [5, 5]], [[7, 2, 9, 4, 10]]]
    targets = np.array([[3, 1, 11, END, 5, 5], [7, 2, 9, 4, 10, 8]], TOKEN).T
    inputs = np.vstack([[END, END], targets[:-1]])
    mask = np.arange(12).reshape(6, 2) < 11

    def compute_loss(params):
        return -sum(
            reference_log_probability(network, params, tokens)
            for lane in lanes
            for tokens in lane
        )

    numerical_gradient = [
        (compute_loss(params + delta) - compute_loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert network.gradient(params, inputs, targets, mask, np.zeros((2, 3)))[
        0
    ] == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(shortlist=20, held_words=50)]
)
def test_token_counts_and_base_scores_match_reference(spark, training):
    zipf_words = [
        word for rank, word in enumerate(WORDS[:300], 1) for _ in range(300 // rank)
    ]
    train_rows = [
        (doc_id, generate_text(60, doc_id, zipf_words)) for doc_id in range(30)
    ]
    train_rows += [
        train_rows[0],
        (None, "The THE the É é"),
        (40, None),
        (41, ""),
        (42, "a b\x0bc </s>"),
    ]
    rows = [*train_rows, (50, "unseen THE unseen"), (51, generate_text(30_000, 1))]
    model = train_language_model(documents(spark, train_rows, clashing=True), training)
    actual = collect_sorted_rows(
        score_documents(documents(spark, rows, clashing=True), model)
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    smoothed_total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    )
    assert model.n_tokens == counts.total()
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_untrained_network_matches_unigram_model(spark):
    docs_df = documents(
        spark, [generate_text(200, seed, WORDS[:900]) for seed in range(9)]
    )
    model = train_language_model(
        docs_df.filter("doc_id < 6"),
        TrainingConfig(rate=0.0, shortlist=50, held_words=200),
    )
    rows = score_documents(docs_df, model).collect()
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-5
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    def generate_words(seed):
        # The first word of each triple determines the third, which a bigram model cannot capture.
        rng = random.Random(seed)
        pair_ids = [rng.randrange(6) for _ in range(40)]
        return [
            word
            for pair_id in pair_ids
            for word in (f"open{pair_id}", "and", f"shut{pair_id}")
        ]

    model = train_language_model(
        documents(spark, [" ".join(generate_words(seed)) for seed in range(200)])
    )
    words = generate_words(999)
    shuffled = random.Random(0).sample(words, len(words))
    rows_by_id = index_by_id(
        score_documents(documents(spark, [" ".join(words), " ".join(shuffled)]), model)
    )
    assert (
        rows_by_id[1].score
        < rows_by_id[1].base_score
        == pytest.approx(rows_by_id[0].base_score)
    )
    assert rows_by_id[0].score > 1.3 * 40 * math.log10(1 / 6) > rows_by_id[0].base_score


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(score_documents(documents(spark, ["two words"]), model))[
        0
    ][:4] == (0, 3, 0, 0.0)
    assert score_documents(documents(spark, []), model).collect() == []
