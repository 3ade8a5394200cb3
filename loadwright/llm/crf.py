"""A linear-chain conditional random field over categorical features.

Sequences are concatenated into one chain: `features` has a row per template and a column per item,
and `starts` marks the first item of each sequence. The chain is reshaped into blocks and vectorised
across them, so runtime depends on the total number of items rather than the longest sequence.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Decoding uses fixed-point integers so that sums do not depend on a sequence's batch position.
_SCALE = 1 << 12
_IMPOSSIBLE_SCORE = -(1 << 30)
_DECODING_BLOCK = 256
_TRAINING_BLOCK = 48


@dataclass(frozen=True)
class Crf:
    """Weights: emissions [template, feature value, label], transitions [previous label, label]."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """Return the labels of the highest-scoring path through each sequence."""
        scores = np.zeros((len(starts), len(self.transitions)), np.int32)
        for table, values in zip(self.emissions, features, strict=True):
            scores += table.take(values, axis=0, mode="clip")
        return viterbi(scores, self.transitions, starts)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Run exact Viterbi decoding on `scores` [item, label], choosing label 0 if all scores tie.

    Each block is solved for every possible preceding label. A second Viterbi pass over whole
    blocks selects those labels, and then all blocks are backtracked at once.
    """
    n_items, n_labels = scores.shape
    block_size = min(math.isqrt(n_items) + 1, _DECODING_BLOCK)
    emissions = _reshape_to_blocks(scores, block_size).transpose(0, 2, 1).copy()
    has_prev = _reshape_to_blocks(~starts, block_size)
    blocks = np.arange(has_prev.shape[1])

    best = np.where(np.eye(n_labels, dtype=bool), 0, _IMPOSSIBLE_SCORE).astype(
        np.int32
    )[:, :, None]
    backpointers = np.zeros((block_size, n_labels, n_labels, len(blocks)), np.int8)
    for step in range(block_size):
        step_transitions = transitions[:, :, None] * has_prev[step]
        step_best = best[:, 0, None] + step_transitions[0]
        for prev_label in range(1, n_labels):
            candidate = best[:, prev_label, None] + step_transitions[prev_label]
            np.putmask(backpointers[step], candidate > step_best, prev_label)
            np.maximum(step_best, candidate, out=step_best)
        best = step_best + emissions[step]

    path_scores = np.zeros(n_labels, np.int64)
    block_backpointers = []
    for block in blocks:
        candidate_scores = path_scores[:, None] + best[:, :, block]
        block_backpointers.append(candidate_scores.argmax(axis=0))
        path_scores = candidate_scores.max(axis=0)
    boundary_labels = [path_scores.argmax()]
    for pointers in reversed(block_backpointers):
        boundary_labels.append(pointers[boundary_labels[-1]])

    entry_label = np.array(boundary_labels[:0:-1], int)
    label = np.array(boundary_labels[-2::-1], int)
    path = np.empty((len(blocks), block_size), np.int8)
    for step in reversed(range(block_size)):
        path[:, step] = label
        label = backpointers[step, entry_label, label, blocks]
    return path.ravel()[:n_items]


def fit_crf(
    features: np.ndarray,
    starts: np.ndarray,
    targets: np.ndarray,
    labels: int,
    l2_penalty: float = 1.0,
    iterations: int = 40,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised likelihood of `targets` in blocks of 48 items.

    All weights are 0 if `targets` has fewer than two distinct labels. Unseen feature values also
    score 0.
    """
    shape = (len(features), int(features.max(initial=0)) + 2, labels)

    def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return weights[labels**2 :].reshape(shape), weights[: labels**2].reshape(
            labels, labels
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions, transitions = unpack_weights(weights)
        scores = sum(
            table.take(values, axis=0) for table, values in zip(emissions, features)
        )
        loss, score_grad, trans_grad = negative_log_likelihood(
            scores, transitions, starts, targets
        )
        label_grads = score_grad.T.copy()
        emission_grad = [
            [np.bincount(v, grad, shape[1]) for grad in label_grads] for v in features
        ]
        gradient = np.append(trans_grad, np.swapaxes(emission_grad, 1, 2))
        return (
            loss + l2_penalty * _dot(weights, weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights = np.zeros(labels**2 + math.prod(shape))
    if len(np.unique(targets)) > 1:
        features = np.ascontiguousarray(features, np.intp)
        weights = _minimise_lbfgs(objective, weights, iterations)
    return Crf(*unpack_weights(np.rint(weights * _SCALE).astype(np.int32)))


def negative_log_likelihood(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients with a forward-backward pass."""
    n_items, n_labels = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    potentials = np.exp(_reshape_to_blocks(scores, _TRAINING_BLOCK))
    exp_trans = np.exp(transitions)
    has_prev = _reshape_to_blocks(~starts, _TRAINING_BLOCK)[:, :, None].copy()
    has_prev[0] = False

    forward = np.zeros_like(potentials)
    norms = np.empty_like(potentials[:, :, :1])
    for step in range(_TRAINING_BLOCK):
        unscaled = (
            np.where(has_prev[step], forward[step - 1] @ exp_trans, 1.0)
            * potentials[step]
        )
        norms[step] = unscaled.sum(axis=1, keepdims=True)
        forward[step] = unscaled / norms[step]

    backward = np.ones_like(potentials)
    expected = np.zeros_like(exp_trans)
    for step in range(_TRAINING_BLOCK - 1, 0, -1):
        message = potentials[step] * backward[step] / norms[step]
        backward[step - 1] = np.where(has_prev[step], message @ exp_trans.T, 1.0)
        expected += exp_trans * ((forward[step - 1] * has_prev[step]).T @ message)

    pair_ends = np.flatnonzero(has_prev.T.ravel()[:n_items])
    label_pairs = targets[pair_ends - 1] * n_labels + targets[pair_ends]
    observed = np.bincount(label_pairs, minlength=n_labels**2).reshape(
        n_labels, n_labels
    )
    score_grad = (forward * backward).swapaxes(0, 1).reshape(-1, n_labels)[:n_items]
    score_grad[np.arange(n_items), targets] -= 1
    gold_score = (
        scores[np.arange(n_items), targets].sum() + (observed * transitions).sum()
    )
    return (
        np.log(norms.T.ravel()[:n_items]).sum() - gold_score,
        score_grad,
        expected - observed,
    )


def _reshape_to_blocks(values: np.ndarray, block_size: int) -> np.ndarray:
    """Zero-pad the items and reshape them to [step, block, ...]."""
    padding = [(0, -len(values) % block_size)] + [(0, 0)] * (values.ndim - 1)
    return (
        np.pad(values, padding)
        .reshape(-1, block_size, *values.shape[1:])
        .swapaxes(0, 1)
    )


def _minimise_lbfgs(
    objective: Callable, weights: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(weights)
    history = deque(maxlen=10)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / _dot(grad_diff, grad_diff)
        else:
            direction /= math.sqrt(_dot(gradient, gradient))
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - _dot(grad_diff, direction) / curvature) * step

        while True:
            new_loss, new_gradient = objective(weights + direction)
            if new_loss <= loss + 1e-4 * _dot(gradient, direction):
                break
            direction /= 2
        grad_diff = new_gradient - gradient
        if (curvature := _dot(direction, grad_diff)) <= 0:
            # The step size has fallen below floating-point precision.
            break
        history.append((direction, grad_diff, curvature))
        weights = weights + direction
        loss = new_loss
        gradient = new_gradient
    return weights


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without `@`, whose BLAS threads would contend with Spark for cores."""
    return np.einsum("i,i", left, right)
