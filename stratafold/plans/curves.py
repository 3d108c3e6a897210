"""Ranking metrics for logged runs: ROC, precision-recall and gain curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.evaluation import curves
from stratafold.evaluation.histogram import FINE_CELLS, build_score_histogram
from stratafold.functions.syntax import over
from stratafold.plans.inputs import (
    FOLD_KEYS,
    RUN_KEYS,
    build_fold_histogram,
    load_held_out_scores,
    build_run_histogram,
)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run and fold."""
    return curves.roc_curve(
        curves.curve_points(build_fold_histogram(spark, data_dir), RUN_KEYS), FOLD_KEYS
    )


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each run and fold, with the run's prevalence."""
    return curves.pr_curve(
        curves.curve_points(build_fold_histogram(spark, data_dir), RUN_KEYS), FOLD_KEYS
    )


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift for each run, ranking rows by descending score."""
    return curves.gain_curve(build_run_histogram(spark, data_dir))


def roc_band(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute each run's mean ROC curve, with a band of one standard deviation across folds."""
    return curves.roc_band(
        build_fold_histogram(spark, data_dir, FINE_CELLS), RUN_KEYS, points
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC-ROC per fold and pooled across each run's folds."""
    # Emit each row twice so the per-fold and pooled AUCs share the same passes over the data.
    scores = load_held_out_scores(spark, data_dir).selectExpr(
        *RUN_KEYS, "y", "p", "stack(2, false, fold, true, 0) AS (pooled, fold)"
    )
    auc_metrics = curves.areas(
        build_score_histogram(scores, [*FOLD_KEYS, "pooled"]), with_pr="false"
    )
    return (
        auc_metrics.selectExpr(
            "*", f"max(IF(pooled, auc_roc, NULL)) {over(RUN_KEYS)} AS pooled_auc_roc"
        )
        .filter("NOT pooled")
        .select(*FOLD_KEYS, "n_positive", "n_negative", "auc_roc", "pooled_auc_roc")
    )


def pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trapezoidal AUC-PR and average precision for each fold."""
    auc_metrics = curves.areas(build_fold_histogram(spark, data_dir))
    return auc_metrics.selectExpr(
        *FOLD_KEYS, "n_positive + n_negative AS n_rows", "auc_pr", "average_precision"
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-fold AUC-ROC (within 0.002) and AUC-PR (within 0.01) from a histogram."""
    auc_metrics = curves.approximate_auc(
        load_held_out_scores(spark, data_dir), FOLD_KEYS
    )
    return auc_metrics.drop("average_precision")


def auc_confidence(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each fold's AUC-ROC confidence interval and flag whether it lies above chance."""
    intervals = curves.roc_auc_interval(
        build_fold_histogram(spark, data_dir), confidence
    )
    return intervals.selectExpr("*", "ci_low > 0.5D AS beats_guessing")
