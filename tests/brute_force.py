"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd


def cumulative_counts(scores: pd.DataFrame) -> pd.DataFrame:
    """Return cumulative ``tp`` and ``fp`` at each distinct ``p``, in descending order."""
    counts = (
        scores.assign(tp=scores.y, fp=1 - scores.y).groupby("p")[["tp", "fp"]].sum()
    )
    return counts.sort_index(ascending=False).cumsum().reset_index()


def roc_auc(y: pd.Series, p: pd.Series) -> float:
    """Compute ROC AUC from the Mann-Whitney U statistic."""
    n_pos, n_neg = int(y.sum()), int((1 - y).sum())
    return (p.rank()[y == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def pr_auc(scores: pd.DataFrame) -> float:
    curve = cumulative_counts(scores)
    precision = (curve.tp / (curve.tp + curve.fp)).to_numpy()
    return np.trapezoid(
        np.r_[precision[0], precision], np.r_[0, curve.tp / curve.tp.iloc[-1]]
    )


def isotonic_blocks(scores: pd.DataFrame) -> list[tuple[float, float, int, int]]:
    """Return ``(low, high, size, positives)`` per block, using pool adjacent violators (PAVA)."""
    blocks: list[tuple[float, float, int, int]] = []
    for p, size, positives in scores.groupby("p").y.agg(["size", "sum"]).itertuples():
        low = p
        while blocks and Fraction(blocks[-1][3], blocks[-1][2]) >= Fraction(
            positives, size
        ):
            low, _, prev_size, prev_positives = blocks.pop()
            size = size + prev_size
            positives = positives + prev_positives
        blocks.append((low, p, size, positives))
    return blocks


def fit_platt(scores: pd.DataFrame) -> tuple[float, float]:
    """Fit slope and intercept by nested bisection on the two gradients, without Newton's method."""
    n_pos = scores.y.sum()
    n_neg = (1 - scores.y).sum()
    target = np.where(scores.y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    centre, span = scores.p.median(), np.ptp(scores.p)
    x = ((scores.p - centre) / (span or 1)).to_numpy()

    def residuals(a: float, b: float) -> np.ndarray:
        return (1 + np.tanh((a * x + b) / 2)) / 2 - target

    def find_root(increasing_fn, bound: float) -> float:
        low, high = -bound, bound
        for _ in range(70):
            middle = (low + high) / 2
            low, high = (middle, high) if increasing_fn(middle) < 0 else (low, middle)
        return high

    def fit_intercept(a: float) -> float:
        return find_root(lambda b: residuals(a, b).sum(), bound=2e5)

    if not span:
        return 0.0, fit_intercept(0)
    a = find_root(lambda a: residuals(a, fit_intercept(a)) @ x, bound=1e5)
    return a / span, fit_intercept(a) - a / span * centre


def kernel_density(
    values: np.ndarray, grid: np.ndarray, bandwidth: float
) -> np.ndarray:
    distances = (grid[:, None] - values[None, :]) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
