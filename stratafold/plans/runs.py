"""Run-level evaluation of logged runs: fold variability, overfitting and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.evaluation import (
    audits,
    comparison,
    curves,
    generalisation,
    variability,
)
from stratafold.evaluation.histogram import ScoreHistogram, build_score_histogram
from stratafold.evaluation.importances import get_top_features
from stratafold.evaluation.report import write_report
from stratafold.evaluation.scores import union_test_and_train, filter_valid_scores
from stratafold.functions.syntax import over
from stratafold.plans.inputs import (
    FOLD_KEYS,
    RUN_KEYS,
    build_fold_histogram,
    load_held_out_scores,
)
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import read_input


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the evaluation chart tables and return a metric summary with baseline comparisons."""
    with job_output(spark, "evaluation-report", output_dir) as output:
        importances = read_input(spark, data_dir, "importances")
        summary = write_report(
            output, *_load_logged_scores(spark, data_dir), importances, RUN_KEYS
        )
    return summary.dropna(subset="mean").select(
        *RUN_KEYS, "metric", "mean", "std", "cv_pct", "vs_baseline"
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics for each run and fold."""
    return variability.compute_quality_metrics(
        load_held_out_scores(spark, data_dir), FOLD_KEYS
    )


def metric_variability(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Summarize each metric across a run's folds, with a confidence interval for its mean."""
    return variability.summarize_fold_metrics(
        fold_metrics(spark, data_dir), RUN_KEYS, confidence
    )


def metric_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each metric across a run's folds."""
    return variability.compute_box_plot_stats(fold_metrics(spark, data_dir), RUN_KEYS)


def metric_violin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each metric across a run's folds, for a violin plot."""
    return variability.compute_violin_density(fold_metrics(spark, data_dir), RUN_KEYS)


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's five mean metrics as a closed polygon, for a radar chart."""
    return variability.build_radar_profile(fold_metrics(spark, data_dir), RUN_KEYS)


def metric_fold_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per run, metric and fold, for heatmaps, bar charts and line charts."""
    return variability.unpivot_metrics(fold_metrics(spark, data_dir), RUN_KEYS)


def auc_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC-ROC and AUC-PR per fold, plus their means per run, for a scatter plot."""
    return variability.build_auc_scatter(
        curves.areas(build_fold_histogram(spark, data_dir)), RUN_KEYS
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and held-out AUC of each fold."""
    auc_df = curves.areas(_build_train_test_histogram(spark, data_dir), with_pr="false")
    return generalisation.train_test_gaps(auc_df, RUN_KEYS)


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best-generalising fold: a high AUC-PR with a small train-test gap."""
    histogram = _build_train_test_histogram(spark, data_dir).only_groups(
        f"bool_or(NOT held_out) {over(FOLD_KEYS)}"
    )
    return generalisation.best_fold(
        curves.areas(histogram, with_pr="held_out"), RUN_KEYS
    )


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    table: str = "paired_scores",
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether one run classifies or ranks better than another on the examples both scored."""
    return comparison.compare_runs(
        filter_valid_scores(read_input(spark, data_dir, table)), alpha
    )


def importance_stability(
    spark: SparkSession, data_dir: str, n_features: int = 12
) -> DataFrame:
    """Return each run's top features by importance, with the standard deviation across folds."""
    return get_top_features(
        read_input(spark, data_dir, "importances"), RUN_KEYS, n_features
    )


def fold_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's test folds are disjoint and exactly match the expected folds."""
    test_scores = read_input(spark, data_dir, "test_scores")
    return audits.check_fold_partitioning(
        test_scores, read_input(spark, data_dir, "model_runs"), RUN_KEYS
    )


def fold_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fold's training set excludes its test examples and includes all others."""
    return audits.audit_leakage(*_load_logged_scores(spark, data_dir), RUN_KEYS)


def _load_logged_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "test_scores"), read_input(
        spark, data_dir, "train_scores"
    )


def _build_train_test_histogram(spark: SparkSession, data_dir: str) -> ScoreHistogram:
    scores = filter_valid_scores(
        union_test_and_train(*_load_logged_scores(spark, data_dir))
    )
    return build_score_histogram(scores, [*FOLD_KEYS, "held_out"])
