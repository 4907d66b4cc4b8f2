"""Linear support vector machines with one-vs-one multiclass voting."""

from __future__ import annotations

from itertools import combinations

import numpy as np

TOLERANCE = 1e-2
MAX_EPOCHS = 10_000


def fit_linear_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit weights that minimize the squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    `labels` are +1 or -1. Classes are balanced: each has a total error weight of `cost`, regardless of its row count.
    """
    diag_penalty = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()) / (
        2 * cost
    )
    hessian_diag = np.einsum("ij,ij->i", features, features) + diag_penalty
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(features))
    permute = np.random.default_rng(0).permutation
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in permute(len(features)):
            gradient = (
                labels[i] * (features[i] @ weights) - 1 + diag_penalty[i] * duals[i]
            )
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights += float(step * labels[i]) * features[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the support vector machine did not converge in {MAX_EPOCHS} epochs"
    )


def vote_one_vs_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its minimum margin over the other classes (infinite for a single class).

    `margins` has one column per class pair in lexicographic order, positive in favour of the first class. The class
    with the most votes wins; ties are broken by the largest minimum margin, then by the lowest class index.
    """
    pairwise = np.full((len(margins), n_classes, n_classes), np.inf)
    for pair_idx, (first, second) in enumerate(combinations(range(n_classes), 2)):
        pairwise[:, first, second], pairwise[:, second, first] = (
            margins[:, pair_idx],
            -margins[:, pair_idx],
        )
    votes = (pairwise > 0).sum(axis=2)
    min_margins = pairwise.min(axis=2)
    predictions = np.where(
        votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
    ).argmax(axis=1)
    return predictions, min_margins[np.arange(len(margins)), predictions]
