"""Weak supervision: learn from labelers' votes without ground-truth labels.

Based on Ratner et al., "Data Programming" (NeurIPS 2016). Both models are fitted on the distinct
vote patterns and their counts, a table whose size does not depend on the corpus size.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.monotone_trees import sigmoid

# Prior on each labeler's accuracy, equivalent to 16 correct votes out of 20.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# Labelers are designed to be better than chance, but none is assumed to be perfect.
RELIABILITY_RANGE = (0.6, 0.99)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler: 1, -1, or 0 for an abstention.
    """
    vote_counts = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iter):
        positive_probs = posteriors(votes, reliabilities)
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            vote_counts + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each pattern's positive-class probability, assuming independent labeler errors."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets`` by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
