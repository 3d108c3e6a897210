"""Check Platt scaling and isotonic regression against single-machine reference fits."""

import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from stratafold.evaluation import isotonic, platt, pooling
from stratafold.evaluation.histogram import build_score_histogram
from stratafold.plans.calibration import (
    calibrated_decisions,
    isotonic_recalibration,
    platt_recalibration,
)
from stratafold.plans.inputs import load_held_out_scores
from tests import brute_force
from tests.compare import assert_same_rows

RUN_KEYS = ["run_id"]


def _assert_platt_fits_match(fits_df, runs):
    fits = fits_df.toPandas().set_index("run_id")
    assert sorted(fits.index) == sorted(runs)
    for run, rows in runs.items():
        fit = fits.loc[run]
        slope, intercept = brute_force.fit_platt(rows)
        calibrated = (1 + np.tanh((slope * rows.p + intercept) / 2)) / 2
        assert fit.n_rows == len(rows)
        assert (fit.slope, fit.intercept) == pytest.approx(
            (slope, intercept), rel=1e-9, abs=1e-6
        )
        assert fit.brier_before == pytest.approx(((rows.p - rows.y) ** 2).mean())
        assert fit.brier_after == pytest.approx(
            ((calibrated - rows.y) ** 2).mean(), abs=1e-7
        )


def _assert_isotonic_fits_match(blocks_df, runs):
    blocks = blocks_df.toPandas().sort_values("block")
    assert sorted(blocks.run_id.unique()) == sorted(runs)
    for run, rows in runs.items():
        actual = blocks[blocks.run_id == run]
        block_stats = actual[["p_low", "p_high", "n_rows", "n_positive"]]
        assert list(block_stats.itertuples(index=False)) == brute_force.isotonic_blocks(
            rows
        )
        assert list(actual.block) == list(range(1, len(actual) + 1))
        assert (actual.calibrated == actual.n_positive / actual.n_rows).all()


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_recalibration_of_logged_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runs = dict(
        list(load_held_out_scores(spark, data_dir).toPandas().groupby("run_id"))
    )
    _assert_platt_fits_match(platt_recalibration(spark, data_dir), runs)
    _assert_isotonic_fits_match(isotonic_recalibration(spark, data_dir), runs)


def test_platt_handles_clustered_separable_and_single_class_runs(hard_runs):
    _assert_platt_fits_match(platt.fit_sigmoids(hard_runs[0], RUN_KEYS), hard_runs[1])


def test_platt_fits_sigmoid_steeper_than_histogram_resolution(spark):
    """The classes separate inside one cell, so Newton's method needs over a dozen passes."""
    p = 0.3 + np.linspace(0, 1e-5, 20_000)
    rows = pd.DataFrame({"run_id": 1, "y": (p > p[7000]).astype(int), "p": p})
    _assert_platt_fits_match(
        platt.fit_sigmoids(spark.createDataFrame(pa.table(rows)), RUN_KEYS), {1: rows}
    )


def test_isotonic_blocks_merge_across_levels_and_small_batches(hard_runs, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    histogram = build_score_histogram(hard_runs[0], RUN_KEYS, first_cells=64)
    _assert_isotonic_fits_match(
        isotonic.fit_isotonic_blocks(histogram, fan_in=8), hard_runs[1]
    )


@search_settings(deadline=None, database=None, derandomize=True)
@given(
    classes=st.lists(st.integers(0, 1), min_size=1, max_size=60),
    batch_size=st.integers(1, 20),
)
def test_batched_pooling_matches_stack_based_pava(classes, batch_size):
    rows = pd.DataFrame({"y": classes, "p": np.linspace(0, 1, len(classes))})
    blocks = pd.DataFrame(
        {"part": 0, "low": rows.p, "high": rows.p, "n_rows": 1, "n_pos": rows.y}
    )
    pooled = pa.Table.from_batches(
        pooling.pool_parts(pa.table(blocks).to_batches(batch_size))
    )
    actual = pooled.to_pandas().drop(columns="part").itertuples(index=False)
    assert list(actual) == brute_force.isotonic_blocks(rows)


def test_pooling_distinguishes_rates_beyond_double_precision():
    large_count = 10**17
    blocks = pa.record_batch(
        {
            "part": [0, 0, 0],
            "low": [0.1, 0.2, 0.3],
            "high": [0.1, 0.2, 0.3],
            "n_rows": [2 * large_count, 2 * large_count, 4 * large_count],
            "n_pos": [large_count, large_count + 1, 2 * large_count + 2],
        }
    )
    assert pooling.pool_adjacent_violators(blocks)["n_rows"].to_pylist() == [
        2 * large_count,
        6 * large_count,
    ]


def test_pooling_stays_fast_on_cascading_merges():
    n = 60_000
    p = np.arange(n + 1.0)
    n_rows = np.r_[np.full(n, n), n**3]
    n_pos = np.r_[np.arange(n) + 1, 0]
    blocks = pd.DataFrame(
        {"part": 0, "low": p, "high": p, "n_rows": n_rows, "n_pos": n_pos}
    )
    start_time = time.process_time()
    assert len(pooling.pool_adjacent_violators(pa.record_batch(blocks))) == 1
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_decisions_use_out_of_fold_calibration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = load_held_out_scores(spark, data_dir).toPandas()
    expected = []
    for (run, fold), rows in scores.groupby(["run_id", "fold"]):
        other_folds = scores[(scores.run_id == run) & (scores.fold != fold)]
        if len(other_folds):
            lower_bounds, _, sizes, positives = map(
                np.array, zip(*brute_force.isotonic_blocks(other_folds))
            )
            block = np.maximum(np.searchsorted(lower_bounds, rows.p, "right") - 1, 0)
            calibrated, decision = (
                positives[block] / sizes[block],
                4 * positives[block] >= 3 * sizes[block],
            )
            brier_scores = [
                ((prob - rows.y) ** 2).mean() for prob in (rows.p, calibrated)
            ]
            errors = [
                (sum(pred > rows.y), sum(pred < rows.y))
                for pred in (rows.yhat, decision)
            ]
            costs = [3 * fp + fn for fp, fn in errors]
            expected.append((run, fold, len(rows), *brier_scores, *errors[1], *costs))
    actual = calibrated_decisions(spark, data_dir, cost_fp=3).toPandas()
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_calibration_task_count_scales_with_row_count(
    spark, tiny_dir, monkeypatch, widest_stage
):
    expected = calibrated_decisions(spark, tiny_dir).toPandas()
    monkeypatch.setattr(
        "stratafold.cluster._MAX_TASK_ROWS", int(expected.n_rows.sum()) // 10
    )
    assert_same_rows(calibrated_decisions(spark, tiny_dir).toPandas(), expected)
    assert widest_stage() >= 30


def test_expanded_cells_are_sorted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("stratafold.cluster._MAX_TASK_ROWS", 1000)
    histogram = build_score_histogram(
        spark.range(30_000).selectExpr("id % 2 y", "id / 30000 p"), []
    )
    partition_ids = histogram.distinct_scores(histogram.cells).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = partition_ids.toPandas().task.value_counts()
    assert partition_sizes.sum() == 30_000 and partition_sizes.max() < 2500
