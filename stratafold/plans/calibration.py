"""Probability calibration diagnostics and recalibration for the scores of logged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import sized_shuffles
from stratafold.evaluation import calibration, isotonic, platt
from stratafold.evaluation.cross_calibration import (
    calibrate_across_folds,
    evaluate_calibration_gain,
)
from stratafold.evaluation.histogram import FINE_CELLS
from stratafold.operators.density import binned_density
from stratafold.plans.inputs import RUN_KEYS, load_held_out_scores, build_run_histogram
from stratafold.sources.job_output import job_output


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare each run's predicted probability with the observed rate in exact quantile bins."""
    return calibration.reliability(
        build_run_histogram(spark, data_dir, FINE_CELLS), bins
    )


def calibration_bins_approx(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute each run's reliability curve from approximate bin edges (rank error up to 0.1%)."""
    return calibration.approximate_reliability(
        load_held_out_scores(spark, data_dir), RUN_KEYS, bins
    )


def score_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Estimate the score density per run and true class to show class separation."""
    return binned_density(
        load_held_out_scores(spark, data_dir), [*RUN_KEYS, "y"], "p", points
    )


def platt_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to each run's scores and report the Brier score before and after."""
    return platt.fit_sigmoids(load_held_out_scores(spark, data_dir), RUN_KEYS)


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression that maps each run's scores to observed positive rates."""
    return isotonic.fit_isotonic_blocks(build_run_histogram(spark, data_dir))


def calibrated_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost_fp: int = 5,
    cost_fn: int = 1,
) -> DataFrame:
    """Write calibrated probabilities and cost-based decisions; return the held-out fold gain."""
    with job_output(spark, "calibrated-decisions", output_dir) as output:
        scores_df = load_held_out_scores(spark, data_dir)
        decisions_df = calibrate_across_folds(scores_df, RUN_KEYS, cost_fp, cost_fn)
        with sized_shuffles(spark, scores_df.count()):
            written_df = output.write("decisions", decisions_df)
        return evaluate_calibration_gain(written_df, RUN_KEYS, cost_fp, cost_fn)
