"""Out-of-fold probability calibration and cost-sensitive decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.cluster import lookup, sized_shuffles
from stratafold.evaluation.histogram import COARSE_CELLS, build_score_histogram
from stratafold.evaluation.isotonic import fit_isotonic_blocks
from stratafold.functions.syntax import names, over
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate

# Range join grid: each isotonic block is replicated to the cells it overlaps, so a row joins few.
_GRID_CELLS = 1024


def calibrate_across_folds(
    scores: DataFrame, by: Sequence[str], cost_fp: int, cost_fn: int
) -> DataFrame:
    """Add ``q`` from an isotonic fit on the group's other folds, and the lowest-cost ``decision``.

    Groups with a single fold have no data to fit on and are dropped.
    """
    if min(cost_fp, cost_fn) < 0 or cost_fp + cost_fn == 0:
        raise ValueError("costs must not be negative, and one must be positive")
    fold_keys = [*by, "fold"]
    folds = lookup(scores.select(*fold_keys).distinct())
    out_of_fold = null_safe_join(
        scores.withColumnRenamed("fold", "own_fold"), folds, by
    )
    out_of_fold = out_of_fold.filter("fold <> own_fold")
    with sized_shuffles(scores.sparkSession, out_of_fold.count()):
        blocks = fit_isotonic_blocks(
            build_score_histogram(out_of_fold, fold_keys, first_cells=COARSE_CELLS)
        )
        ranges = blocks.selectExpr(
            *names(fold_keys),
            "IF(block = 1, 0, p_low) AS p_from",
            f"lead(p_low) {over(fold_keys, 'block')} AS p_until",
            "calibrated AS q",
            f"int(n_positive * {cost_fp + cost_fn:d}BD >= n_rows * {cost_fp:d}BD) AS decision",
        )
        overlapping_cells = f"sequence({_grid_cell_index('p_from')}, {_grid_cell_index('coalesce(p_until, 1)')})"
        ranges_by_cell = lookup(
            ranges.selectExpr("*", f"explode({overlapping_cells}) AS cell")
        )
    scores_by_cell = scores.selectExpr("*", f"{_grid_cell_index('p')} AS cell")
    candidates = null_safe_join(scores_by_cell, ranges_by_cell, [*fold_keys, "cell"])
    matched = candidates.filter("p >= p_from AND (p < p_until) IS NOT FALSE")
    return matched.select(*names(scores.columns), "q", "decision")


def evaluate_calibration_gain(
    calibrated: DataFrame, by: Sequence[str], cost_fp: int, cost_fn: int
) -> DataFrame:
    """Compute each fold's Brier score and misclassification cost before and after calibration."""

    def error_count_exprs(decision_col: str) -> tuple[str, str]:
        return f"count_if({decision_col} > y)", f"count_if({decision_col} < y)"

    def cost_expr(decision_col: str) -> str:
        fp, fn = error_count_exprs(decision_col)
        return f"{cost_fp:d} * {fp} + {cost_fn:d} * {fn}"

    return aggregate(
        calibrated,
        [*by, "fold"],
        "count(1) AS n_rows",
        "avg((p - y) * (p - y)) AS brier_before",
        "avg((q - y) * (q - y)) AS brier_after",
        *(
            f"{count} AS {name}"
            for count, name in zip(error_count_exprs("decision"), ("fp", "fn"))
        ),
        f"{cost_expr('yhat')} AS cost_before",
        f"{cost_expr('decision')} AS cost_after",
    )


def _grid_cell_index(score: str) -> str:
    return f"int({score} * {_GRID_CELLS})"
