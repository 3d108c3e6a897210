"""Tests for SQL formulas at magnitudes that cause 64-bit overflow or loss of float precision."""

import pytest

from stratafold.functions.numeric import fraction_sort_key, rounded_ratio
from stratafold.functions.rates import RATE_EXPRS
from stratafold.functions.student import t_critical
from stratafold.functions.syntax import double, quoted, text


def _evaluate_formula(spark, formula):
    return spark.range(1).selectExpr(formula).first()[0]


@pytest.mark.parametrize(
    ("counts", "mcc"),
    [((4, 4, 0, 0), 1), ((0, 0, 3, 5), -1), ((3, 3, 1, 1), 0.5), ((7, 0, 2, 0), 0)],
)
def test_mcc_does_not_overflow_on_large_counts(spark, counts, mcc):
    count_exprs = (
        f"{n * 10**12}L AS {name}" for name, n in zip(("tp", "tn", "fp", "fn"), counts)
    )
    actual = (
        spark.range(1).selectExpr(*count_exprs).selectExpr(RATE_EXPRS["mcc"]).first()[0]
    )
    assert actual == pytest.approx(mcc) and -1 <= actual <= 1


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    n = 10**12
    assert n / (n + 1) == (n + 1) / (n + 2)
    smaller, larger = (
        _evaluate_formula(spark, fraction_sort_key(f"{k}L", f"{k + 1}L"))
        for k in (n, n + 1)
    )
    assert smaller < larger
    assert _evaluate_formula(spark, fraction_sort_key("1", "3")) == _evaluate_formula(
        spark, fraction_sort_key(f"{n}", f"{3 * n}")
    )


def test_ratios_round_half_up(spark):
    assert _evaluate_formula(spark, rounded_ratio("201", "200", digits=2)) == 1.01
    assert _evaluate_formula(spark, rounded_ratio("1", "0", digits=2)) is None


@pytest.mark.parametrize(
    ("degrees", "confidence", "quantile"),
    [
        (1, 0.95, 12.706204736),
        (4, 0.95, 2.776445105),
        (120, 0.95, 1.979930405),
        (1000, 0.95, 1.962339081),
        (10, 0.99, 3.169272673),
    ],
)
def test_t_critical_matches_reference_values(spark, degrees, confidence, quantile):
    assert _evaluate_formula(
        spark, t_critical(str(degrees), confidence)
    ) == pytest.approx(quantile, abs=1e-8)


def test_quoted_identifiers_and_literals_round_trip(spark):
    unescaped = "it's a \\ `name`"
    row = spark.range(1).selectExpr(f"{text(unescaped)} AS {quoted(unescaped)}").first()
    assert row.asDict() == {unescaped: unescaped}
    assert _evaluate_formula(spark, double(0.1 + 0.2)) == 0.1 + 0.2
