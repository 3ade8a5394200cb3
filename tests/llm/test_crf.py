from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from loadwright.llm.crf import fit_crf, negative_log_likelihood, viterbi


def path_score(path, scores, transitions, starts):
    transition_scores = (
        transitions[path[i - 1], path[i]] for i in np.flatnonzero(~starts)
    )
    return scores[np.arange(len(path)), list(path)].sum() + sum(transition_scores)


def make_random_chain(length: int, seed: int):
    rng = np.random.default_rng(seed)
    starts = (rng.random(length) < 0.2) | (np.arange(length) == 0)
    return rng.integers(-99, 99, (length, 3)), rng.integers(-99, 99, (3, 3)), starts


@pytest.mark.parametrize("items", range(1, 9))
def test_viterbi_finds_highest_scoring_path(items):
    chain = make_random_chain(items, items)
    best_score = max(
        path_score(path, *chain) for path in product(range(3), repeat=items)
    )
    assert path_score(viterbi(*chain), *chain) == best_score


def test_blockwise_viterbi_matches_sequential_pass():
    scores, transitions, starts = chain = make_random_chain(5003, 0)
    best_scores = np.zeros(3)
    for emissions, is_start in zip(scores, starts):
        best_scores = (best_scores[:, None] + transitions * (not is_start)).max(
            axis=0
        ) + emissions
    assert path_score(viterbi(*chain), *chain) == best_scores.max()


def test_loss_and_gradients_match_brute_force():
    scores, transitions, starts = make_random_chain(5, 1)
    scores, transitions, true_labels = (
        scores / 50,
        transitions / 50,
        np.array([0, 2, 1, 1, 0]),
    )

    def compute_reference_loss():
        path_scores = [
            path_score(path, scores, transitions, starts)
            for path in product(*[range(3)] * 5)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            true_labels, scores, transitions, starts
        )

    loss, *gradients = negative_log_likelihood(scores, transitions, starts, true_labels)
    assert loss == pytest.approx(compute_reference_loss())
    for weights, gradient in zip((scores, transitions), gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (compute_reference_loss() - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_transitions_resolve_ambiguous_features():
    features = np.array([[1, 0, 0, 2, 0, 0] * 40])
    starts = np.array([True, False, False] * 80)
    true_labels = np.array([0, 0, 0, 1, 1, 1] * 40)
    assert list(
        fit_crf(features, starts, true_labels, labels=2).decode(features, starts)
    ) == list(true_labels)


def test_empty_input_returns_no_labels():
    empty_inputs = np.zeros((1, 0), int), np.zeros(0, bool)
    assert (
        len(fit_crf(*empty_inputs, np.zeros(0, int), labels=2).decode(*empty_inputs))
        == 0
    )
