"""Tests for exact and approximate curves on clustered, tied and near-zero scores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from stratafold.evaluation import calibration, curves, thresholds
from stratafold.evaluation.histogram import build_score_histogram
from stratafold.operators.density import binned_density
from tests import brute_force
from tests.compare import assert_same_rows

RUN_KEYS = ["run_id"]


@pytest.fixture(scope="module")
def fine(hard_runs):
    """Build a histogram that requires several refinement passes."""
    return build_score_histogram(hard_runs[0], RUN_KEYS, max_load=50, first_cells=4)


@pytest.fixture(scope="module")
def coarse(hard_runs):
    """Build a histogram with nearly all of each run in one cell, so curves use a full sort."""
    return build_score_histogram(hard_runs[0], RUN_KEYS, first_cells=1)


def test_cells_with_multiple_scores_respect_max_load(fine):
    cells = fine.cells.toPandas().sort_values(["run_id", "cell_no"])
    assert (cells.n_pos + cells.n_neg)[cells.low < cells.high].max() <= 50
    assert not (cells.high >= cells.groupby("run_id").low.shift()).any()


@pytest.mark.parametrize("score", ["-0.5D", "double('nan')", "double(NULL)"])
def test_histogram_rejects_negative_nan_and_null_scores(spark, score):
    df = spark.range(3).selectExpr(
        "1 AS run_id", "1 AS y", f"IF(id = 0, {score}, id / 4) AS p"
    )
    with pytest.raises(ValueError, match="finite and not negative"):
        build_score_histogram(df, RUN_KEYS)


def test_points_have_cumulative_counts_for_every_score(fine, hard_runs):
    expected = pd.concat(
        brute_force.cumulative_counts(rows).assign(
            run_id=run, point=lambda curve: curve.index + 1
        )
        for run, rows in hard_runs[1].items()
    )
    points = fine.points().selectExpr("low AS p", "tp", "fp", "run_id", "point")
    assert_same_rows(points.toPandas(), expected)


def test_auc_matches_spark_ml(fine, hard_runs):
    areas = curves.areas(fine).toPandas().set_index("run_id")
    for run in (1, 2, 4, 5):
        run_df = hard_runs[0].filter(f"run_id = {run}")
        for column, metric in (("auc_roc", "areaUnderROC"), ("auc_pr", "areaUnderPR")):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="p", labelCol="y", metricName=metric, numBins=0
            )
            assert areas.loc[run, column] == pytest.approx(
                evaluator.evaluate(run_df), abs=1e-12
            )


@pytest.mark.parametrize(
    "result",
    [
        curves.areas,
        calibration.reliability,
        lambda histogram: curves.roc_band(histogram, RUN_KEYS),
        lambda histogram: thresholds.most_precise(histogram, [1, 50, 100]),
    ],
    ids=["areas", "reliability", "roc_band", "most_precise"],
)
def test_results_are_independent_of_histogram_resolution(fine, coarse, result):
    assert_same_rows(result(fine).toPandas(), result(coarse).toPandas())


def test_approximate_auc_is_within_error_bounds(hard_runs):
    estimates = (
        curves.approximate_auc(hard_runs[0], RUN_KEYS).toPandas().set_index("run_id")
    )
    for run, rows in hard_runs[1].items():
        estimate = estimates.loc[run]
        assert (estimate.n_positive, estimate.n_negative) == (
            rows.y.sum(),
            (1 - rows.y).sum(),
        )
        if rows.y.nunique() < 2:
            assert estimate[["auc_roc", "auc_pr"]].isna().all()
        else:
            assert abs(estimate.auc_roc - brute_force.roc_auc(rows.y, rows.p)) <= 0.002
            assert abs(estimate.auc_pr - brute_force.pr_auc(rows)) <= 0.01


def test_approximate_bins_have_bounded_rank_error_and_exact_counts(hard_runs):
    result = calibration.approximate_reliability(hard_runs[0], RUN_KEYS).toPandas()
    for run, rows in hard_runs[1].items():
        bins, n = result[result.run_id == run], len(rows)
        assert bins.n_rows.sum() == n
        for actual in bins.itertuples():
            bin_rows = rows[rows.p.between(actual.p_low, actual.p_high)]
            assert actual.n_rows == len(bin_rows)
            assert actual.mean_p == pytest.approx(bin_rows.p.mean())
            assert actual.positive_share == pytest.approx(bin_rows.y.mean())
        for j in range(1, 10):
            edge = bins[bins.bin >= j].p_low.min()
            assert (rows.p <= edge).sum() >= (j / 10 - 0.001) * n - 1
            assert (rows.p < edge).sum() <= (j / 10 + 0.001) * n + 1


def test_binned_density_is_within_one_percent_of_exact_kde(hard_runs):
    result = (
        binned_density(hard_runs[0], [*RUN_KEYS, "y"], "p").toPandas().sort_values("i")
    )
    for run, rows in hard_runs[1].items():
        for y in (0, 1):
            values = rows.p[rows.y == y].to_numpy()
            curve = result[(result.run_id == run) & (result.y == y)]
            if len(set(values)) < 2:
                assert curve.empty
                continue
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            grid = np.linspace(
                values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
            )
            exact = brute_force.kernel_density(values, grid, bandwidth)
            assert (curve.n_rows == len(values)).all()
            np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-5)
            np.testing.assert_allclose(curve.x, grid, rtol=0, atol=1e-9)
            np.testing.assert_allclose(
                curve.density, exact, rtol=0, atol=0.01 * exact.max()
            )
