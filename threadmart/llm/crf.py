"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

The score of a labeling is the sum of its positive tokens' scores, plus ``coupling`` for each adjacent
positive pair; with two labels, the other transitions can be folded into the bias. Sequences are
concatenated, and a boolean mask (``SequenceFeatures.firsts``) marks the first token of each.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 40.0


class ForwardBackward:
    """Forward-backward inference, with messages stored as the odds of a positive label."""

    def __init__(
        self, scores: np.ndarray, start_mask: np.ndarray, coupling: float
    ) -> None:
        self._odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        self._ties = np.where(
            start_mask, 1.0, math.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
        )
        self._firsts = start_mask
        self._forward = _propagate_odds(self._odds, self._ties)
        self._backward = _propagate_odds(
            self._odds[::-1], np.roll(self._ties, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of a positive label for each token."""
        message_product = self._forward * self._backward
        return message_product / (message_product + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and its predecessor are both positive."""
        prev_forward = np.roll(self._forward, 1)
        joint_weight = self._ties * prev_forward * self._backward
        return np.where(
            self._firsts,
            0.0,
            joint_weight / (1 + prev_forward + self._backward + joint_weight),
        )

    def log_partitions(self) -> np.ndarray:
        """Return per-token terms that sum to each sequence's log partition function."""
        return np.log1p(self._forward)


def _propagate_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = odds[t] * (1 + transitions[t] * x[t - 1]) / (1 + x[t - 1])``."""
    return _solve_recurrence(odds * transitions, odds, np.ones(len(odds)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Prefix-scan ``x -> (a x + b) / (c x + 1)`` from 0. Adjacent steps compose, so each level halves the chain."""
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    rest = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[rest] = (a[rest] * previous + b[rest]) / (c[rest] * previous + 1)
    return values


@dataclass(frozen=True)
class SequenceFeatures:
    """Sparse features in coordinate format: token ``tokens[i]`` has the feature with index ``features[i]``."""

    firsts: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, sequences: SequenceFeatures) -> np.ndarray:
        return self.bias + np.bincount(
            sequences.tokens, self.weights[sequences.features], len(sequences.firsts)
        )

    def chains(self, sequences: SequenceFeatures) -> ForwardBackward:
        return ForwardBackward(self.scores(sequences), sequences.firsts, self.coupling)

    @classmethod
    def fit(
        cls,
        sequences: SequenceFeatures,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        features: int,
        ridge: float,
    ) -> "Crf":
        """Maximize the regularized likelihood of ``labels``. ``sample_weights`` holds each token's sequence weight."""
        pair_labels = labels & np.roll(labels, 1) & ~sequences.firsts
        penalties = np.append(np.full(features, ridge), [1e-3, 1.0])
        # Frequent features have large gradients. Diagonal preconditioning eliminates most of the iterations.
        feature_counts = np.bincount(
            sequences.features, (sample_weights * labels)[sequences.tokens], features
        )
        scales = 1 / np.sqrt(
            penalties
            + np.append(
                feature_counts, [sample_weights @ labels, sample_weights @ pair_labels]
            )
            / 10
        )

        def build_model(scaled_params: np.ndarray) -> "Crf":
            params = scaled_params * scales
            return cls(params[:-2], float(params[-2]), float(params[-1]))

        def compute_loss_and_gradient(
            scaled_params: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            crf = build_model(scaled_params)
            params = scaled_params * scales
            scores = crf.scores(sequences)
            posterior = ForwardBackward(scores, sequences.firsts, crf.coupling)
            residuals = sample_weights * (posterior.marginals() - labels)
            gradient = np.bincount(
                sequences.features, residuals[sequences.tokens], features
            )
            gradient = np.append(
                gradient,
                [
                    residuals.sum(),
                    sample_weights @ (posterior.pair_marginals() - pair_labels),
                ],
            )
            gold_scores = labels * np.minimum(scores, _MAX_SCORE) + pair_labels * min(
                crf.coupling, _MAX_SCORE
            )
            neg_log_likelihood = sample_weights @ (
                posterior.log_partitions() - gold_scores
            )
            return (
                neg_log_likelihood + penalties @ params**2 / 2,
                (gradient + penalties * params) * scales,
            )

        initial_params = np.zeros(features + 2)
        initial_params[-2] = math.log(
            (sample_weights @ labels + 0.5) / (sample_weights @ ~labels + 0.5)
        )
        return build_model(minimize(compute_loss_and_gradient, initial_params / scales))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a convex ``loss_fn``, which returns (loss, gradient), using L-BFGS with backtracking line search."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=10)
    for _ in range(max_iter):
        step = (
            -_apply_inverse_hessian(gradient, history)
            if history
            else -gradient / (1 + np.linalg.norm(gradient))
        )
        if -gradient @ step < 1e-5 * (1 + abs(loss)):
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
