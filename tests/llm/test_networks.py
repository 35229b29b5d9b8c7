"""Tests for the gradients of both recurrent networks and the probabilities of the language model."""

import numpy as np
import pytest

from innmart.llm import word_network
from innmart.llm.language_id import PAD_BYTE, LanguageTagger
from innmart.llm.recurrent import Adam, Gru
from innmart.llm.word_network import WordNetwork

END_TOKEN = 0


@pytest.fixture
def rng():
    return np.random.default_rng(0)


@pytest.fixture
def network(rng):
    untrained = WordNetwork.from_frequencies(
        np.ones((2, 3)), END_TOKEN, units=4, seed=0
    )
    return untrained.with_flat(rng.normal(size=len(untrained.flat())))


def assert_gradients_match_finite_differences(gradients, weights, loss_fn):
    for gradient, weight in zip(gradients, weights, strict=True):
        direction = np.random.default_rng(1).normal(size=weight.shape)
        base_loss = loss_fn()
        weight += 1e-7 * direction
        assert (loss_fn() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_tagger_gradients_match_finite_differences(rng):
    forward, backward = (
        Gru(rng.normal(size=(3, 256, 3)), rng.normal(size=(3, 3, 3))) for _ in range(2)
    )
    tagger = LanguageTagger(
        ("a", "b", "c"), forward, backward, rng.normal(size=(2, 3, 3))
    )
    tokens = rng.choice(np.array([1, 2, 3, PAD_BYTE], np.uint8), (7, 4))
    labels = np.array([0, 2, 1, 0])

    def loss_fn():
        return -(
            np.log(tagger.probabilities(tokens)[0][labels, :, np.arange(4)]).T
            * (tokens != PAD_BYTE)
        ).sum()

    assert_gradients_match_finite_differences(
        tagger.gradients(tokens, labels), tagger.weights(), loss_fn
    )


def test_language_model_gradients_match_finite_differences(network):
    tokens = np.array([3, 5, 1, END_TOKEN, END_TOKEN, 4, 4, 2, END_TOKEN])
    lengths = np.array([4, 1, 4])
    gradients, _ = network.gradients(
        np.roll(tokens, 1)[:, None], tokens[:, None], network.gru.at_rest(1)
    )
    assert_gradients_match_finite_differences(
        gradients,
        network.weights(),
        lambda: -network.log_likelihoods(tokens, lengths).sum(),
    )


def test_windowed_scoring_matches_single_pass(network, rng, monkeypatch):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    def reference_log_likelihood(document):
        state, total = network.gru.at_rest(1), 0
        for prev_token, token in zip([END_TOKEN, *document], document):
            state = network.gru.step(np.array([prev_token]), state)
            features, (class_id, member_id) = np.append(state, 1), divmod(token, 3)
            total += log_softmax(network.class_outputs @ features)[class_id]
            total += log_softmax(network.member_outputs[class_id] @ features)[member_id]
        return total

    monkeypatch.setattr(word_network, "SCORING_WINDOW", 5)
    sequences = [
        [*rng.integers(1, 6, size), END_TOKEN] for size in (3, 40, 0, 17, 40, 1, 2)
    ]
    scores = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert scores == pytest.approx(list(map(reference_log_likelihood, sequences)))


def test_training_learns_a_dependency_across_windows(rng):
    network = WordNetwork.from_frequencies(np.ones((2, 3)), END_TOKEN, units=8, seed=0)
    tokens = np.concatenate(
        [
            [first_token, 3, 4, 5, first_token, END_TOKEN]
            for first_token in rng.integers(1, 3, 5_000)
        ]
    )
    network.learn(tokens, Adam(network.weights()), rate=0.05, lanes=17, window=8)
    match_score, mismatch_score = network.log_likelihoods(
        np.array([1, 3, 4, 5, 1, END_TOKEN, 1, 3, 4, 5, 2, END_TOKEN]), np.array([6, 6])
    )
    assert np.exp(match_score) > 0.35 and np.exp(mismatch_score) < 0.05
