"""Platt scaling: fit a sigmoid that maps scores to calibrated probabilities.

Fitting each group's histogram gives a close initial estimate. Newton's method with step halving
(Lin, Lin and Weng, 2007) then refines it on the raw rows, for all groups at once. Each iteration is
one pass that shuffles a few sums per group, and one or two iterations are usually enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stratafold.cluster import (
    broadcast_if_small,
    checkpoint,
    temp_shared_dir,
    materialize,
)
from stratafold.evaluation import sigmoid
from stratafold.evaluation.histogram import FINE_CELLS, build_score_histogram
from stratafold.functions.syntax import names, over
from stratafold.operators.joins import null_safe_join
from stratafold.operators.layout import union_all
from stratafold.operators.summaries import aggregate

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sigmoid)

_MAX_PASSES = 100

# Newton's method converges quadratically, so a step this small leaves an error of about 10^-12.
_STEP_TOLERANCE = 1e-6

# A group's fit state is one row with these statistics, the last accepted point (a, b) and its loss,
# and the next step to try. The logit is a * x + b, where x = (p - centre) / span.
_GROUP_STAT_COLUMNS = ("n_rows", "centre", "span", "target_0", "target_1")

# Keeps the Hessian invertible when all scores are equal, and is negligible otherwise.
_RIDGE = 1e-100


def fit_sigmoids(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's logit ``slope`` and ``intercept``, with Brier scores before and after.

    The fit uses Platt's smoothed targets, so a solution exists even for separable classes.
    """
    with temp_shared_dir(scores.sparkSession, "platt") as temp_dir:
        return checkpoint(
            _rescale_coefficients(
                _fit_until_converged(scores.select(*by, "y", "p"), by, temp_dir), by
            )
        )


def _fit_until_converged(
    scores: DataFrame, by: Sequence[str], temp_dir: str
) -> DataFrame:
    active_fits = checkpoint(_fit_histograms(scores, by))
    converged_fits = []
    n_active = active_fits.count()
    for iteration in range(_MAX_PASSES):
        updated_fits = _run_newton_pass(
            scores, broadcast_if_small(active_fits, n_active), by
        )
        # A checkpoint would retain Spark's size estimate, whose digit count doubles on every pass.
        fits = materialize(updated_fits, f"{temp_dir}/pass-{iteration}")
        converged_fits.append(fits.filter("converged"))
        active_fits = fits.filter("NOT converged").select(*active_fits.columns)
        n_active = active_fits.count()
        if not n_active:
            return union_all(converged_fits)
    raise ArithmeticError(f"Platt scaling did not converge within {_MAX_PASSES} passes")


def _fit_histograms(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = over(by)
    cells = (
        build_score_histogram(scores, by, first_cells=FINE_CELLS)
        .cells.selectExpr(
            "*",
            "n_positive + n_negative AS n_rows",
            f"sum(p_sum) {group_window} / (n_positive + n_negative) AS centre",
            f"coalesce(nullif(max(high) {group_window} - min(low) {group_window}, 0), double('inf')) AS span",
            "1 / (n_negative + 2) AS target_0",
            "(n_positive + 1) / (n_positive + 2) AS target_1",
        )
        .selectExpr(
            *names(by),
            *_GROUP_STAT_COLUMNS,
            "(p_sum / (n_pos + n_neg) - centre) / span AS x",
            "n_pos + n_neg AS n",
            "n_pos * target_1 + n_neg * target_0 AS targets",
        )
    )
    schema = cells.selectExpr("*", "0D AS a", "0D AS b").schema
    return (
        cells.groupBy(*by)
        .applyInArrow(sigmoid.fit_cells, schema)
        .selectExpr(
            *names(by),
            *_GROUP_STAT_COLUMNS,
            "a",
            "b",
            "double('inf') AS loss",
            "0D AS step_a",
            "0D AS step_b",
        )
    )


def _run_newton_pass(
    scores: DataFrame, fits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Accept each group's Newton step and compute the next, or halve it if the loss increased."""
    trial_predictions = (
        null_safe_join(scores, fits, by)
        .selectExpr(
            "*", "(p - centre) / span AS x", "IF(y = 1, target_1, target_0) AS target"
        )
        .selectExpr("*", "(a + step_a) * x + (b + step_b) AS z")
        .selectExpr("*", "exp(-abs(z)) AS odds")
        .selectExpr(
            "*",
            "IF(z > 0, 1, odds) / (1 + odds) AS q",
            "odds / (1 + odds) / (1 + odds) AS w",
        )
    )
    trial_stats = aggregate(
        trial_predictions,
        by,
        "avg(log1p(odds) + IF(z > 0, 1 - target, -target) * z) AS new_loss",
        "sum((q - target) * x) AS grad_a",
        "sum(q - target) AS grad_b",
        f"sum(w * x * x) + {_RIDGE} AS hess_aa",
        "sum(w * x) AS hess_ab",
        f"sum(w) + {_RIDGE} AS hess_bb",
        "avg((p - y) * (p - y)) AS brier_before",
        "avg((q - y) * (q - y)) AS brier_after",
    ).selectExpr("*", "hess_aa * hess_bb - hess_ab * hess_ab AS det")
    return (
        null_safe_join(trial_stats, fits, by)
        .selectExpr("*", "det > 0 AND new_loss <= loss * (1 + 1E-9) AS accepted")
        .selectExpr(
            *names(by),
            *_GROUP_STAT_COLUMNS,
            "IF(accepted, a + step_a, a) AS a",
            "IF(accepted, b + step_b, b) AS b",
            "IF(accepted, new_loss, loss) AS loss",
            "IF(accepted, (hess_ab * grad_b - hess_bb * grad_a) / det, step_a / 2) AS step_a",
            "IF(accepted, (hess_ab * grad_a - hess_aa * grad_b) / det, step_b / 2) AS step_b",
            "brier_before",
            "brier_after",
        )
        .selectExpr(
            "*",
            f"abs(step_a) + abs(step_b) < {_STEP_TOLERANCE} * (1 + abs(a) + abs(b)) AS converged",
        )
    )


def _rescale_coefficients(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    return fits.selectExpr(
        *names(by),
        "n_rows",
        "(a + step_a) / span AS slope",
        "b + step_b - (a + step_a) / span * centre AS intercept",
        "brier_before",
        "brier_after",
    )
