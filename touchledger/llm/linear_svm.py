"""A linear support vector machine for sparse feature vectors."""

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


def fit_hinge_loss(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Return the weights ``w`` that minimise ``0.5 * ||w||^2 + cost * sum(hinge losses)``.

    Each row is a pair of unique feature indices and their values. Dual coordinate descent (Hsieh et
    al., 2008) updates one row's dual variable at a time until no projected gradient exceeds
    ``tolerance``. Rows that stay at a bound are skipped until the active set converges (shrinking).
    """
    weights = np.zeros(num_features)
    signs = np.where(labels == 1, 1.0, -1.0).tolist()
    squared_norms = [float(values @ values) for _, values in rows]
    alphas = [0.0] * len(rows)
    nonzero_rows = [i for i, squared_norm in enumerate(squared_norms) if squared_norm]
    rng = np.random.default_rng(0)

    def run_epoch(row_indices: list[int]) -> list[int]:
        updated_rows, max_gradient = [], 0.0
        for i in rng.permutation(row_indices).tolist():
            (columns, values), old_alpha = rows[i], alphas[i]
            gradient = signs[i] * float(weights[columns] @ values) - 1
            new_alpha = min(max(old_alpha - gradient / squared_norms[i], 0.0), cost)
            if new_alpha != old_alpha:
                weights[columns] += (new_alpha - old_alpha) * signs[i] * values
                alphas[i], max_gradient = new_alpha, max(max_gradient, abs(gradient))
                updated_rows.append(i)
        return updated_rows if max_gradient > tolerance else []

    while active_set := run_epoch(nonzero_rows):
        while active_set:
            active_set = run_epoch(active_set)
    return weights
