"""Tests for exact and approximate quantiles."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from stratafold.operators.quantiles import (
    compute_approximate_caps,
    nearest_rank_quantile,
)
from stratafold.plans.features import tip_cap_approx
from stratafold.plans.inputs import load_trips_with_features

RNG = np.random.default_rng(3)
COLUMNS = {
    "cents": np.round(RNG.exponential(4, 3000), 2),
    "clustered": 5 + RNG.random(3000) * 1e-11,
    "signed and huge": RNG.normal(size=3000) * 1e300,
    "with non-finite values": np.r_[np.arange(100.0), np.nan, np.inf, -np.inf],
    "single": np.array([-2.5]),
}


@pytest.mark.parametrize("kind", COLUMNS)
@pytest.mark.parametrize("share", [Fraction(0), Fraction(99, 100)])
def test_nearest_rank_quantile(spark, kind, share):
    values = np.sort(COLUMNS[kind][np.isfinite(COLUMNS[kind])])
    expected = values[max(math.ceil(share * len(values)), 1) - 1]
    df = spark.createDataFrame(pa.table({"amount": COLUMNS[kind]}))
    assert nearest_rank_quantile(df, "amount", share) == expected


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approximate_tip_caps_are_within_rank_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tips = (
        load_trips_with_features(spark, data_dir)
        .select("tip_amount")
        .toPandas()
        .tip_amount.dropna()
    )
    caps = {
        row.accuracy_level: row for row in tip_cap_approx(spark, data_dir).collect()
    }
    for level, rank_error in {"coarse": 0.01, "fine": 0.001}.items():
        _, n_tips, cap, n_above = caps[level]
        assert (n_tips, n_above) == (len(tips), (tips > cap).sum())
        assert cap in set(tips)
        assert (tips <= cap).sum() >= (0.99 - rank_error) * n_tips - 1
        assert (tips < cap).sum() <= (0.99 + rank_error) * n_tips + 1


def test_fine_cap_refines_coarse_estimate(spark):
    values = np.r_[np.arange(900.0), 1000 + np.arange(60) * 1e-9, 2000 + np.arange(40)]
    df = spark.createDataFrame(pa.table({"amount": values}))
    caps = compute_approximate_caps(
        df, "amount", Fraction(93, 100), {"fine": 0.001, "coarse": 0.1}
    )
    assert caps.collect() == [
        ("coarse", 1000, values[959], 40),
        ("fine", 1000, values[929], 70),
    ]


def test_empty_input_returns_null_caps(spark, empty_dir):
    caps = sorted(tip_cap_approx(spark, empty_dir).collect())
    assert caps == [("coarse", 0, None, 0), ("fine", 0, None, 0)]
