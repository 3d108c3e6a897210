"""Fit a sigmoid to one group's histogram, for :mod:`stratafold.evaluation.platt`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MAX_STEPS = 200


def fit_cells(cells: pa.Table) -> pa.Table:
    """Fit the logit ``a * x + b`` and return the first row with ``a`` and ``b`` appended.

    Each cell represents ``n`` rows at ``x`` whose targets sum to ``targets``.
    """
    x, n, targets = (cells[name].to_numpy() for name in ("x", "n", "targets"))
    design = np.c_[x, np.ones_like(x)]
    coefs = np.zeros(2)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return np.sum(n * np.logaddexp(0, logits) - targets * logits)

    for _ in range(_MAX_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (n * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ (design.T @ (targets - n * probs))
        while compute_loss(coefs + step) > compute_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).sum() < 1e-9 * (1 + np.abs(coefs).sum()):
            break
    return cells[:1].append_column("a", [coefs[:1]]).append_column("b", [coefs[1:]])
