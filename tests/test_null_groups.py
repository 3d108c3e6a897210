"""Check that the same rows produce the same results under null and non-null group keys."""

from functools import partial

import pytest

from stratafold.evaluation import curves, isotonic, platt
from stratafold.evaluation.histogram import build_score_histogram
from stratafold.operators.density import binned_density
from stratafold.operators.folds import FoldDesign, assign_folds, verify_folds
from stratafold.operators.ranking import RowOrder, index_slices, number_rows
from tests.compare import assert_same_rows

GROUP_KEYS = ["plan"]


def positions(rows, **limits):
    order = RowOrder(["p", "y"], key="bigint(p * 1000)", key_bits=10)
    return number_rows(index_slices(rows, GROUP_KEYS, order), **limits)


OPERATORS = {
    "areas": lambda rows: curves.areas(
        build_score_histogram(rows, GROUP_KEYS, max_load=100, first_cells=2)
    ),
    "density": lambda rows: binned_density(rows, GROUP_KEYS, "p"),
    "platt": lambda rows: platt.fit_sigmoids(rows, GROUP_KEYS),
    "isotonic": lambda rows: isotonic.fit_isotonic_blocks(
        build_score_histogram(rows, GROUP_KEYS)
    ),
    "narrow slices": partial(positions, slice_rows=1),
    "hot slices": partial(positions, hot_rows=100),
}


@pytest.fixture(scope="module")
def twins(spark):
    """Build identical scores, a third of them tied, under a non-null and a null group key."""
    scores = spark.range(600).selectExpr("id", "IF(id % 3 = 0, 0.5, id / 600) AS p")
    group_key_expr = "explode(array('named', NULL)) AS plan"
    return scores.selectExpr(
        group_key_expr, "int(pmod(hash(id), 100) < 100 * p) AS y", "p"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_null_group_matches_non_null_group(twins, name):
    result = OPERATORS[name](twins).toPandas()
    is_null = result.pop("plan").isna()
    assert is_null.any()
    assert_same_rows(result[is_null], result[~is_null])


def test_folds_preserve_rows_with_null_stratification_key(twins):
    folds = assign_folds(twins, FoldDesign(balance=("plan",), identity=("p",)))
    assert verify_folds(folds) == dict.fromkeys(range(5), 240)
