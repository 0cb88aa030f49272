"""Weak supervision: train a classifier from noisy labelers, without ground-truth labels.

Labelers vote +1 or -1, or abstain with 0. Expectation-maximisation estimates each one's accuracy
(after Dawid and Skene, 1979) and hence the probability that each candidate is positive. A logistic
classifier is then trained on those soft labels, with extra features that no labeler uses.

Votes and extra features have low cardinality, so Spark counts the candidates for each combination,
and the fit needs only those counts.
"""

from dataclasses import dataclass

import numpy as np

# Prior on each labeler's accuracy, equivalent to 17 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20

# Labeler errors are correlated, so agreement alone must not push these estimates to extremes.
_RELIABILITY_RANGE = (0.55, 0.95)
_BASE_RATE_RANGE = (0.2, 0.8)

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Classifier:
    """Labeler ``reliabilities``, and ``weights`` ordered as categories, votes, extra features."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]


def fit(
    categories: np.ndarray,
    votes: np.ndarray,
    extra_features: np.ndarray,
    counts: np.ndarray,
) -> Classifier:
    """Fit both models. Row i represents ``counts[i]`` candidates, and ``categories`` is one-hot."""
    base_rates, reliabilities = _estimate_reliabilities(categories, votes, counts)
    features = np.hstack([categories, votes, extra_features])
    prior_weights = np.hstack(
        [_logit(base_rates), _logit(reliabilities), np.zeros(extra_features.shape[1])]
    )
    soft_labels = _sigmoid(features @ prior_weights)

    # Augment the data by masking each labeler's vote in turn. The classifier then has to learn
    # from the extra features too, and still predicts well when a labeler abstains.
    n_labelers = votes.shape[1]
    masked_features = [
        np.hstack([categories, votes * mask, extra_features])
        for mask in 1 - np.eye(n_labelers)
    ]
    sample_weights = (
        np.concatenate([counts, np.tile(counts / n_labelers, n_labelers)]) / 2
    )
    targets = np.tile(soft_labels, 1 + n_labelers)
    weights = _fit_logistic_regression(
        np.vstack([features, *masked_features]), targets, sample_weights, prior_weights
    )
    return Classifier(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def _estimate_reliabilities(
    categories: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the positive rate of each category and the accuracy of each labeler with EM."""
    base_rates = np.full(categories.shape[1], 0.5)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        previous_params = np.concatenate([base_rates, reliabilities])
        posteriors = _sigmoid(
            categories @ _logit(base_rates) + votes @ _logit(reliabilities)
        )
        positives = counts * posteriors
        negatives = counts * (1 - posteriors)
        n_correct = positives @ (votes > 0) + negatives @ (votes < 0)
        n_votes = counts @ (votes != 0) + _PRIOR_VOTES
        reliabilities = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / n_votes
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        base_rates = ((positives @ categories + 1) / (counts @ categories + 2)).clip(
            *_BASE_RATE_RANGE
        )
        if (
            np.abs(np.concatenate([base_rates, reliabilities]) - previous_params).max()
            < _TOLERANCE
        ):
            return base_rates, reliabilities


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, L2-regularised toward ``prior_weights``.

    Steps use the fixed Hessian bound of Böhning and Lindsay (1988), so they never overshoot.
    """
    l2_penalty = 1 + sample_weights.sum() / 100
    inv_hessian_bound = np.linalg.inv(
        features.T * sample_weights @ features / 4
        + l2_penalty * np.eye(len(prior_weights))
    )
    weights = prior_weights
    while True:
        errors = sample_weights * (_sigmoid(features @ weights) - targets)
        update = inv_hessian_bound @ (
            features.T @ errors + l2_penalty * (weights - prior_weights)
        )
        weights = weights - update
        if np.abs(update).max() < _TOLERANCE:
            return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
