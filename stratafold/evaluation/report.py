"""Write all evaluation chart tables in a single job that shares scans between them.

The held-out scores are scanned three times. One pass counts prediction outcomes. Two more sort each
fold into curve points, which hold the class counts for every distinct score. Downstream tables are
derived from the outcome counts and the persisted points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stratafold.cluster import checkpoint, run_concurrently
from stratafold.evaluation import (
    calibration,
    confusion,
    curves,
    generalisation,
    thresholds,
    variability,
)
from stratafold.evaluation.histogram import FINE_CELLS, build_score_histogram
from stratafold.evaluation.importances import get_top_features
from stratafold.evaluation.scores import (
    IS_VALID_SCORE,
    union_test_and_train,
    filter_valid_scores,
)
from stratafold.functions.syntax import names
from stratafold.operators.density import binned_density
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import count_rows
from stratafold.sources.job_output import JobOutput


def write_report(
    output: JobOutput,
    test_scores: DataFrame,
    train_scores: DataFrame,
    importances: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Write each run's chart tables and return the persisted baseline comparison summary."""
    fold_keys = [*by, "fold"]

    def write_roc_points() -> DataFrame:
        histogram = build_score_histogram(filter_valid_scores(test_scores), fold_keys)
        return output.write("roc_points", curves.curve_points(histogram, by))

    def compute_train_aucs() -> DataFrame:
        return checkpoint(
            curves.areas(
                build_score_histogram(filter_valid_scores(train_scores), fold_keys),
                with_pr="false",
            )
        )

    points, outcome_counts, train_aucs, _ = run_concurrently(
        output.spark,
        [
            write_roc_points,
            lambda: _write_decision_tables(output, test_scores, by),
            compute_train_aucs,
            lambda: output.write(
                "importance_stability", get_top_features(importances, by)
            ),
        ],
    )
    unpivot_expr = "stack(2, 1, n_pos, 0, n_neg) AS (y, n)"
    weighted_scores = points.selectExpr(
        *names(by), "threshold AS p", unpivot_expr
    ).filter("n > 0")
    compute_density = partial(
        binned_density, weighted_scores, [*by, "y"], "p", weight="n"
    )
    summary, *_ = run_concurrently(
        output.spark,
        [
            lambda: _write_fold_tables(output, points, outcome_counts, train_aucs, by),
            lambda: _write_pooled_curves(output, weighted_scores, by),
            lambda: output.write("score_density", compute_density()),
            lambda: output.write("pr_points", curves.pr_curve(points, fold_keys)),
            lambda: output.write("roc_band", curves.roc_band_from_steps(points, by)),
        ],
    )
    return summary


def _write_fold_tables(
    output: JobOutput,
    points: DataFrame,
    outcome_counts: DataFrame,
    train_aucs: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Write the fold comparison tables and return the summary."""
    fold_keys = [*by, "fold"]
    test_aucs, baselines = output.write_all(
        areas=curves.integrate_curves(points.filter("point > 0"), fold_keys),
        baselines=confusion.baselines(outcome_counts, by, weight="n"),
    ).values()
    confusion_counts = confusion.confusion_counts(
        filter_valid_scores(outcome_counts), fold_keys, weight="n"
    )
    aucs = union_test_and_train(test_aucs, train_aucs)
    fold_stats = null_safe_join(test_aucs, confusion_counts, fold_keys)
    metrics = output.write(
        "fold_metrics", variability.select_metrics(fold_stats, fold_keys)
    )
    metric_stats = variability.summarize_fold_metrics(metrics, by)
    return output.write_all(
        summary=variability.compare_to_baseline(metric_stats, baselines, by),
        metric_variability=metric_stats,
        metric_box_summary=variability.compute_box_plot_stats(metrics, by),
        metric_violin=variability.compute_violin_density(metrics, by),
        metric_profile=variability.build_radar_profile(metrics, by),
        metric_fold_heatmap=variability.unpivot_metrics(metrics, by),
        auc_scatter=variability.build_auc_scatter(metrics, by),
        overfit_gap=generalisation.train_test_gaps(aucs, by),
        best_fold=generalisation.best_fold(aucs, by),
    )["summary"]


def _write_pooled_curves(
    output: JobOutput, weighted_scores: DataFrame, by: Sequence[str]
) -> None:
    histogram = build_score_histogram(
        weighted_scores, by, first_cells=FINE_CELLS, weight="n"
    )
    output.write_all(
        gain_curve=curves.gain_curve(histogram),
        calibration_bins=calibration.reliability(histogram),
    )


def _write_decision_tables(
    output: JobOutput, scores: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Write the confusion and threshold tables and return the underlying outcome counts.

    The result has a count ``n`` per fold, label, prediction and threshold grid step. Each fold's
    invalid rows are counted in a single row with null ``y``, ``yhat`` and ``p``.
    """
    outcome_exprs = {"y": "y", "yhat": "yhat", "p": thresholds.SCORE_ON_GRID}
    outcomes = scores.selectExpr(
        *names(by),
        "fold",
        *(
            f"IF({IS_VALID_SCORE}, {expr}, NULL) AS {name}"
            for name, expr in outcome_exprs.items()
        ),
    )
    outcome_counts = checkpoint(count_rows(outcomes, outcomes.columns, "n"))
    confusion_counts = confusion.confusion_counts(
        filter_valid_scores(outcome_counts), by, weight="n"
    )
    threshold_metrics = output.write(
        "threshold_sweep",
        thresholds.sweep_thresholds(
            filter_valid_scores(outcome_counts), by, weight="n"
        ),
    )
    output.write_all(
        confusion_matrix=confusion.confusion_matrix(confusion_counts, by),
        per_class_metrics=confusion.per_class_metrics(confusion_counts, by),
        best_threshold=thresholds.best_f1(threshold_metrics, by),
    )
    return outcome_counts
