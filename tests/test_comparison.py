"""Check paired significance tests between runs against a brute-force all-pairs reference."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from stratafold.evaluation.scores import filter_valid_scores
from stratafold.functions.normal import two_sided_tail
from stratafold.plans.runs import run_comparison
from stratafold.sources.tables import read_input
from tests.compare import assert_same_rows


def two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def compute_expected_comparison(run_a: int, run_b: int, paired: pd.DataFrame) -> tuple:
    correct_a = paired.yhat_a == paired.y
    correct_b = paired.yhat_b == paired.y
    only_a = (correct_a & ~correct_b).sum()
    only_b = (correct_b & ~correct_a).sum()
    chi2 = (only_a - only_b) ** 2 / max(only_a + only_b, 1)
    wins_a, wins_b = (
        (
            np.sign(np.subtract.outer(p[paired.y == 1].values, p[paired.y == 0].values))
            + 1
        )
        / 2
        for p in (paired.p_a, paired.p_b)
    )
    auc_a, auc_b = (wins.mean() if wins.size else math.nan for wins in (wins_a, wins_b))
    std_error = math.nan
    if min(wins_a.shape) > 1:
        means = ((wins_a - wins_b).mean(axis) for axis in (0, 1))
        std_error = math.sqrt(sum(mean.var(ddof=1) / len(mean) for mean in means))
    p_values = (
        two_sided_p_value(math.sqrt(chi2)),
        (
            two_sided_p_value((auc_a - auc_b) / std_error)
            if std_error >= 1e-9
            else math.nan
        ),
    )
    outcomes = zip(p_values, (only_a > only_b, auc_a > auc_b))
    better_runs = (
        (run_a if a_is_better else run_b) if p < 0.05 else math.nan
        for p, a_is_better in outcomes
    )
    mcnemar = (only_a, only_b, chi2, p_values[0])
    delong = (auc_a, auc_b, std_error, p_values[1])
    return run_a, run_b, len(paired), *mcnemar, *delong, *better_runs


def test_comparison_matches_brute_force_for_all_run_pairs(spark, tiny_dir):
    scores = filter_valid_scores(
        read_input(spark, tiny_dir, "paired_scores")
    ).toPandas()
    ordered = scores.sort_values(["fold", "p", "yhat", "y"])
    deduplicated = ordered.drop_duplicates(["run_id", "example_id"])
    expected = [
        compute_expected_comparison(run_a, run_b, paired)
        for (run_a, a), (run_b, b) in itertools.combinations(
            deduplicated.groupby("run_id"), 2
        )
        if len(paired := a.merge(b, on=["example_id", "y"], suffixes=("_a", "_b")))
    ]
    actual = run_comparison(spark, tiny_dir).toPandas()
    assert actual.better_ranking.notna().any() and actual.delong_p.isna().any()
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_task_count_scales_with_pair_count(spark, tiny_dir, monkeypatch, widest_stage):
    expected = run_comparison(spark, tiny_dir).toPandas()
    original_conf = dict(spark.conf.getAll)
    monkeypatch.setattr(
        "stratafold.cluster._MAX_TASK_ROWS", int(expected.n_shared.sum()) // 15
    )
    assert_same_rows(run_comparison(spark, tiny_dir).toPandas(), expected)
    assert widest_stage() >= 30 and dict(spark.conf.getAll) == original_conf


def test_empty_scores_return_no_rows(spark, empty_dir):
    assert run_comparison(spark, empty_dir, table="test_scores").collect() == []


def test_two_sided_tail_matches_erfc(spark):
    z_scores = spark.range(-40, 160).selectExpr("id / 8 AS z")
    for z, actual in z_scores.selectExpr("z", two_sided_tail("z")).collect():
        assert actual == pytest.approx(two_sided_p_value(z), rel=1e-11, abs=0)
