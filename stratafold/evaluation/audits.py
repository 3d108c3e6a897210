"""Audit logged cross-validation runs for overlapping folds and train/test leakage.

All rows are included, regardless of their scores. One shuffle aggregates each example's folds into
a bitmask. Map-side aggregation prevents skew from large runs or heavily duplicated examples. Only
a few distinct bitmasks occur, and all other counts are derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.evaluation.scores import union_test_and_train
from stratafold.functions.syntax import names, over
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate


def check_fold_partitioning(
    test_scores: DataFrame, runs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Report whether each run's test folds are disjoint and match the planned ``num_folds``."""
    observed = aggregate(
        _count_fold_usage(test_scores.selectExpr("*", "true AS held_out"), by),
        by,
        "sum(n_rows) AS n_rows",
        "sum(n_first_tested) AS n_examples",
        "count(1) AS n_folds_seen",
        "sum(n_tested_again) AS n_shared",
        "min(n_test) AS smallest_fold",
        "max(n_test) AS largest_fold",
        "min(fold) = 0 AND max(fold) = count(1) - 1 AS counts_from_zero",
    )
    count_cols = ["n_rows", "n_examples", "n_folds_seen", "n_shared"]
    return (
        null_safe_join(runs.select(*by, "num_folds"), observed, by, "full")
        .fillna(0, count_cols)
        .selectExpr(
            *names(by),
            "num_folds",
            *count_cols,
            "smallest_fold",
            "largest_fold",
            "n_shared = 0 AS is_disjoint",
            "(counts_from_zero AND n_folds_seen = num_folds) IS TRUE AS is_complete",
        )
    )


def audit_leakage(
    test_scores: DataFrame, train_scores: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each trained fold, count examples in both its train and test sets, and in neither."""
    folds = _count_fold_usage(
        union_test_and_train(test_scores, train_scores), by
    ).selectExpr(
        *names(by),
        "fold",
        "n_train",
        "n_test",
        "n_leaked",
        f"sum(n_first_tested) {over(by)} - n_tested_somewhere AS n_unused",
    )
    return folds.filter("n_train > 0").selectExpr(
        "*", "n_leaked = 0 AND n_unused = 0 AS is_clean"
    )


def _count_fold_usage(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct train and test examples per fold. ``n_rows`` is only valid summed per run."""
    fold_usage = (
        _count_fold_bitmasks(scores, by)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(test_bits | train_bits, bit) = 1")
        .selectExpr(
            "*",
            "word * 64 + bit AS fold",
            "getbit(test_bits, bit) AS tested",
            "getbit(train_bits, bit) AS trained",
            "tests_before + bit_count(shiftleft(test_bits, 63 - bit)) AS test_no",
            "bit_count(shiftleft(test_bits | train_bits, 63 - bit)) = 1 AS is_lowest_bit",
        )
    )
    return aggregate(
        fold_usage,
        [*by, "fold"],
        "sum(IF(is_lowest_bit, n_rows, 0)) AS n_rows",
        "sum(n_examples * trained) AS n_train",
        "sum(n_examples * tested) AS n_test",
        "sum(n_examples * tested * trained) AS n_leaked",
        "sum(n_examples * tested * int(test_no = 1)) AS n_first_tested",
        "sum(n_examples * tested * int(test_no = 2)) AS n_tested_again",
        "sum(n_examples * int(ever_tested)) AS n_tested_somewhere",
    )


def _count_fold_bitmasks(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count examples per fold membership bitmask. Each ``word`` covers 64 folds."""
    example_keys = [*by, "example_id"]
    rows = scores.selectExpr(
        "*", "shiftright(fold, 6) AS word", "shiftleft(1L, fold & 63) AS bit"
    )
    bitmasks = aggregate(
        rows,
        [*example_keys, "word"],
        "count(1) AS n_rows",
        "bit_or(IF(held_out, bit, 0)) AS test_bits",
        "bit_or(IF(held_out, 0, bit)) AS train_bits",
    )
    tests_before, ever_tested = "0", "test_bits <> 0"
    # A second shuffle is needed only if an example's bitmask can span multiple words.
    if rows.filter("fold < 0 OR fold > 63").count():
        tests_before = f"sum(bit_count(test_bits)) {over(example_keys, 'word')} - bit_count(test_bits)"
        ever_tested = f"bool_or(test_bits <> 0) {over(example_keys)}"
    return aggregate(
        bitmasks.selectExpr(
            "*", f"{tests_before} AS tests_before", f"{ever_tested} AS ever_tested"
        ),
        [*by, "word", "test_bits", "train_bits", "tests_before", "ever_tested"],
        "count(1) AS n_examples",
        "sum(n_rows) AS n_rows",
    )
