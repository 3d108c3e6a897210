"""Tests for job report metrics, study design tables, and approximate queries."""

import numpy as np
import pytest

from stratafold.operators.folds import FoldError
from stratafold.operators.sampling import Precision, SampleDesign
from stratafold.plans import calibration, curves
from stratafold.plans.features import feature_vectors, supervised_population
from stratafold.plans.folds import study_design_report
from stratafold.plans.inputs import load_held_out_scores
from stratafold.plans.sampling import neyman_quota_plan
from stratafold.sources.job_output import read_report
from stratafold.sources.versions import read_table
from stratafold.trips.features import with_features
from stratafold.trips.tip_model import TIP_FEATURES
from tests import brute_force


@pytest.fixture(scope="module")
def design(spark, awkward_dir, tmp_path_factory):
    """Run a small study design and return its result, its report and an output table reader."""
    output_dir = str(tmp_path_factory.mktemp("design"))
    result = study_design_report(
        spark, awkward_dir, output_dir, SampleDesign(size=400, floor=10)
    )
    strata = result.toPandas().set_index("stratum").sort_index()
    return (
        strata,
        read_report(spark, output_dir),
        lambda name: read_table(spark, f"{output_dir}/{name}"),
    )


@pytest.fixture(scope="module")
def scores(spark, tiny_dir):
    return load_held_out_scores(spark, tiny_dir).toPandas()


def test_report_metrics_match_stored_sample(design):
    strata, report, read_output = design
    counts = read_output("sample").toPandas().stratum.value_counts()
    assert strata.n_sample.to_dict() == counts.to_dict()
    share_diff = (
        strata.n_population / strata.n_population.sum() - counts / counts.sum()
    ).abs()
    assert report["largest_share_difference"] == pytest.approx(share_diff.max())
    assert report["minimum_sample_size"] == Precision().minimum_size_of(
        strata.n_population.sum()
    )
    tips = with_features(read_output("sample")).toPandas().tip_amount.dropna()
    assert report["tip_cap"] == np.quantile(tips, 0.99, method="inverted_cdf")
    assert (
        report["prevalence"]
        == read_output("modelling_table").toPandas().high_tip.mean()
    )


def test_reported_fold_counts_match_round_robin_assignment(design):
    strata, report, read_output = design
    group_sizes = (
        read_output("modelling_table")
        .toPandas()
        .groupby(["stratum", "high_tip"])
        .size()
    )
    for name, row in strata.iterrows():
        for label, fold_counts in enumerate([row.low_by_fold, row.high_by_fold]):
            row_numbers = np.arange(1, group_sizes.get((name, label), 0) + 1)
            assert list(fold_counts) == list(np.bincount(row_numbers % 5, minlength=5))
    assert list(strata.per_fold_k3) == list(strata.n_labelled // 3)
    smallest = strata.n_labelled[strata.n_labelled > 0].idxmin()
    assert list(strata.index[strata.is_smallest]) == [smallest]
    tradeoff = read_output("k_tradeoff").select("k", "rows_per_fold").collect()
    assert sorted(tradeoff) == [
        (k, strata.n_labelled[smallest] // k) for k in (3, 5, 10)
    ]

    low = np.stack(strata.low_by_fold)
    high = np.stack(strata.high_by_fold)
    class_counts = [(fold["n_low"], fold["n_high"]) for fold in report["classes"]]
    assert class_counts == list(zip(low.sum(axis=0), high.sum(axis=0)))
    stratum_counts = {
        row["stratum"]: [row[f"n_{f}"] for f in range(5)]
        for row in report["stratum_mix"]
    }
    assert stratum_counts == {
        name: list(n) for name, n in zip(strata.index, low + high) if n.any()
    }


def test_study_design_raises_on_missing_folds(spark, empty_dir):
    with pytest.raises(FoldError, match="expected folds 0 to 4"):
        study_design_report(spark, empty_dir)


def test_feature_vectors_report_feature_names_and_skipped_rows(
    spark, awkward_dir, tmp_path
):
    vectors = feature_vectors(spark, awkward_dir, str(tmp_path))
    report = read_report(spark, str(tmp_path))
    assert vectors.schema["features"].metadata == report
    assert report["slots"][:11] == [*TIP_FEATURES.numeric, "zone_class=Manhattan"]
    assert len(report["slots"]) == len(vectors.first().features)
    n_trips = supervised_population(spark, awkward_dir).count()
    assert 0 < report["n_skipped"] == n_trips - vectors.count()


def test_neyman_and_proportional_quotas_have_same_total(spark, small_dir):
    plan = neyman_quota_plan(spark, small_dir).toPandas()
    assert plan.neyman_quota.sum() == plan.proportional_quota.sum()
    assert plan.neyman_quota.between(
        plan.n_population.clip(upper=200), plan.n_population
    ).all()
    assert plan.neyman_error[0] < plan.proportional_error[0]


def test_binned_auc_approximates_exact_auc_per_fold(spark, tiny_dir, scores):
    actual = curves.binned_auc(spark, tiny_dir).toPandas().set_index(["run_id", "fold"])
    assert len(actual) == scores.groupby(["run_id", "fold"]).ngroups
    for key, rows in scores.groupby(["run_id", "fold"]):
        assert (actual.n_positive[key], actual.n_negative[key]) == (
            sum(rows.y),
            sum(1 - rows.y),
        )
        if rows.y.nunique() == 2:
            assert (
                abs(actual.auc_roc[key] - brute_force.roc_auc(rows.y, rows.p)) <= 0.002
            )
            assert abs(actual.auc_pr[key] - brute_force.pr_auc(rows)) <= 0.01


def test_approximate_calibration_bins_match_scores_per_run(spark, tiny_dir, scores):
    bins = calibration.calibration_bins_approx(spark, tiny_dir).toPandas()
    assert bins.n_rows.sum() == len(scores)
    for actual in bins.itertuples():
        rows = scores[
            (scores.run_id == actual.run_id)
            & scores.p.between(actual.p_low, actual.p_high)
        ]
        expected = (len(rows), rows.p.mean(), rows.y.mean())
        assert (actual.n_rows, actual.mean_p, actual.positive_share) == pytest.approx(
            expected
        )


def test_score_density_approximates_exact_kde_per_run_and_class(
    spark, tiny_dir, scores
):
    actual = (
        calibration.score_density(spark, tiny_dir).toPandas().groupby(["run_id", "y"])
    )
    class_scores = {
        key: p for key, p in scores.groupby(["run_id", "y"]).p if p.nunique() > 1
    }
    assert actual.groups.keys() == class_scores.keys()
    for key, curve in actual:
        bandwidth = class_scores[key].std() * len(class_scores[key]) ** -0.2
        exact = brute_force.kernel_density(
            class_scores[key].values, curve.x.values, bandwidth
        )
        assert (curve.density - exact).abs().max() <= 0.006 * exact.max()
