"""Fit labeler reliabilities and logistic regression weights to aggregated counts."""

import numpy as np

# Clip reliabilities so that a labeler is never treated as perfect or as worse than chance.
_LEAST_RELIABLE, _MOST_RELIABLE = 0.55, 0.995


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds; the inverse of ``logistic``."""
    return np.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray, prior_votes: float = 50.0
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    Uses the Dawid-Skene (1979) model with one parameter per labeler and a uniform class prior.
    ``votes`` has one row of 1, -1 and 0 (abstain) per vote pattern, and ``counts`` gives each
    pattern's frequency. The ``prior`` reliabilities are weighted as ``prior_votes`` observed votes.
    """
    reliability = prior
    total_votes = counts @ np.abs(votes)
    for _ in range(1000):
        posterior = logistic(votes @ log_odds(reliability))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + prior_votes * prior) / (
            total_votes + prior_votes
        )
        previous = reliability
        reliability = estimate.clip(_LEAST_RELIABLE, _MOST_RELIABLE)
        if np.abs(reliability - previous).max() < 1e-9:
            break
    return reliability


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit logistic regression weights to soft targets in [0, 1].

    ``pull`` is the strength of an L2 penalty centered on ``prior``. Updates use Böhning's fixed
    bound on the Hessian, which guarantees that the loss never increases.
    """
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + pull * np.eye(
        len(prior)
    )
    inverse = np.linalg.inv(hessian_bound)
    weights = prior.astype(float)
    for _ in range(2000):
        errors = counts * (logistic(features @ weights) - targets)
        step = inverse @ (features.T @ errors + pull * (weights - prior))
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
