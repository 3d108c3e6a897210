"""Classification metrics for logged runs: confusion matrices, baselines and threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafold.evaluation import confusion, thresholds
from stratafold.evaluation.confusion import confusion_counts
from stratafold.evaluation.histogram import FINE_CELLS
from stratafold.plans.inputs import (
    FOLD_KEYS,
    RUN_KEYS,
    load_held_out_scores,
    build_run_histogram,
)
from stratafold.sources.tables import read_input


def fold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and seven classification metrics for each run and fold."""
    return confusion.with_rates(
        confusion_counts(load_held_out_scores(spark, data_dir), FOLD_KEYS)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's 2x2 confusion matrix, as counts and normalized by true class."""
    return confusion.confusion_matrix(
        confusion_counts(load_held_out_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 for each run and class."""
    return confusion.per_class_metrics(
        confusion_counts(load_held_out_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dummy-classifier baselines to compare each run's model against."""
    return confusion.baselines(read_input(spark, data_dir, "test_scores"), RUN_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and MCC for each run at 37 thresholds from 0.05 to 0.95."""
    return thresholds.sweep_thresholds(load_held_out_scores(spark, data_dir), RUN_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 per run, and report F1 at the default of 0.5."""
    return thresholds.best_f1(threshold_sweep(spark, data_dir), RUN_KEYS)


def cost_optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    costs: Sequence[tuple[int, int]] = ((1, 1), (5, 1), (1, 5)),
) -> DataFrame:
    """Find each run's minimum-cost threshold per (false positive, false negative) cost pair."""
    return thresholds.find_min_cost_thresholds(
        threshold_sweep(spark, data_dir), RUN_KEYS, costs
    )


def min_recall_threshold(
    spark: SparkSession, data_dir: str, min_recall_pcts: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Find the threshold that maximizes precision per run, subject to each minimum recall."""
    return thresholds.most_precise(
        build_run_histogram(spark, data_dir, FINE_CELLS), min_recall_pcts
    )
