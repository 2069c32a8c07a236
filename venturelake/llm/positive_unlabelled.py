"""Positive-unlabelled (PU) learning: train a linear classifier without negative labels.

The unlabelled rows are a mixture of positives and negatives, where `prior` is the fraction of positives. The loss on
negatives can therefore be estimated as the loss on the unlabelled rows minus `prior` times the loss on the positives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.1
_ERROR_PROBABILITY = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, l2_penalty: float
) -> float:
    """Estimate the fraction of positives in the unlabelled rows by best-bin estimation (Garg et al., NeurIPS 2021).

    A positive-versus-unlabelled classifier produces out-of-fold scores. Above a threshold that few negatives reach,
    the ratio of the two sets' tail fractions equals the prior. The threshold with the lowest upper confidence bound
    on that ratio is chosen. Returns 1 if either set has fewer than two rows.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    fold_models = [
        (
            _fit_logistic_regression(
                positives[1 - fold :: 2], unlabelled[1 - fold :: 2], l2_penalty
            ),
            fold,
        )
        for fold in (0, 1)
    ]
    positive_scores, unlabelled_scores = (
        np.sort(
            np.concatenate([rows[fold::2] @ weights for weights, fold in fold_models])
        )
        for rows in (positives, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, positive_scores) / len(scores)
        for scores in (positive_scores, unlabelled_scores)
    )
    error_margin = sum(
        np.sqrt(np.log(4 / _ERROR_PROBABILITY) / (2 * len(rows)))
        for rows in (positives, unlabelled)
    )
    best_index = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_index] / positive_tail[best_index]))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss (Kiryo et al., NeurIPS 2017).

    The risk is `prior * loss(P as 1) + max(0, loss(U as 0) - prior * loss(P as 0))`. A negative second term indicates
    overfitting, so the update performs gradient ascent on that term instead. Column 0 (the intercept) must be 1.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_probs = sigmoid(positives @ weights)
        unlabelled_probs = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior * (positive_probs * (1 - positive_probs)) @ positives / len(positives)
        )
        negative_risk_grad = (
            unlabelled_probs * (1 - unlabelled_probs)
        ) @ unlabelled / len(unlabelled) - positive_grad
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return -negative_risk_grad
        return negative_risk_grad - positive_grad

    return _minimise_with_adam(
        compute_gradient,
        _fit_logistic_regression(positives, unlabelled, l2_penalty),
        l2_penalty,
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = (sigmoid(positives @ weights) - 1) @ positives / len(positives)
        return positive_grad + sigmoid(unlabelled @ weights) @ unlabelled / len(
            unlabelled
        )

    return _minimise_with_adam(
        compute_gradient, np.zeros(positives.shape[1]), l2_penalty
    )


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The L2 penalty is not applied to the intercept."""
    penalties = np.append(0, np.full(len(weights) - 1, l2_penalty))
    first_moment = second_moment = 0.0
    for step in range(1, _NUM_ITERATIONS + 1):
        grad = gradient_fn(weights) + penalties * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
    return weights
