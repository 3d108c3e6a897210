"""Pairwise significance tests between runs, on the examples that both scored.

Predicted classes are compared with McNemar's test, and ROC AUCs with the paired DeLong test.
Each example is joined only across the runs that scored it, so the cost is linear in the number of
examples and quadratic in the number of runs that share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafold.cluster import checkpoint, temp_shared_dir, sized_shuffles, materialize
from stratafold.evaluation.histogram import COARSE_CELLS, build_score_histogram
from stratafold.functions.normal import two_sided_tail
from stratafold.functions.numeric import safe_divide
from stratafold.functions.syntax import double
from stratafold.operators.summaries import aggregate, top_n_per_group

_RUN_PAIR_KEYS = ("run_a", "run_b")

# A smaller standard error is rounding noise: both runs rank the examples the same way.
_MIN_ERROR = 1e-9


def compare_runs(scores: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return both test results for each pair of runs that share examples with matching labels.

    Duplicate scores for a run and example are resolved to the lowest fold. ``better_decisions``
    and ``better_ranking`` identify the better run if the p-value is below ``alpha``.
    """
    spark = scores.sparkSession
    deduplicated = top_n_per_group(scores, ["run_id", "example_id"], "fold, p, yhat, y")
    with temp_shared_dir(spark, "comparison") as temp_dir:
        with sized_shuffles(spark, 2 * scores.count()):
            paired = materialize(_join_run_pairs(deduplicated), f"{temp_dir}/paired")
        with sized_shuffles(spark, 2 * paired.count()):
            placements = materialize(
                _compute_placement_values(paired), f"{temp_dir}/standings"
            )
            return checkpoint(
                _run_significance_tests(
                    _join_placement_values(paired, placements), alpha
                )
            )


def _join_run_pairs(scores: DataFrame) -> DataFrame:
    a, b = (
        scores.selectExpr(
            "example_id",
            "y",
            f"run_id AS run_{side}",
            f"p AS p_{side}",
            f"yhat = y AS right_{side}",
        )
        for side in "ab"
    )
    return a.join(b, ["example_id", "y"]).filter("run_a < run_b").drop("example_id")


def _compute_placement_values(paired: DataFrame) -> DataFrame:
    """Compute the fraction of negatives below and positives above each score, per pair and side."""
    unpivoted = paired.selectExpr(
        *_RUN_PAIR_KEYS, "y", "stack(2, 'a', p_a, 'b', p_b) AS (side, p)"
    )
    return (
        build_score_histogram(
            unpivoted, [*_RUN_PAIR_KEYS, "side"], first_cells=COARSE_CELLS
        )
        .steps()
        .selectExpr(
            *_RUN_PAIR_KEYS,
            "side",
            "low AS p",
            "try_divide(n_negative - fp + n_neg / 2, n_negative) AS beaten",
            "try_divide(tp - n_pos / 2, n_positive) AS beaten_by",
        )
    )


def _join_placement_values(paired: DataFrame, placements: DataFrame) -> DataFrame:
    """Join both sides' placement values. A hash join buffers only those, regardless of ties."""
    for side in "ab":
        side_placements = placements.filter(f"side = '{side}'").withColumnRenamed(
            "p", f"p_{side}"
        )
        paired = paired.join(
            side_placements.hint("shuffle_hash"), [*_RUN_PAIR_KEYS, f"p_{side}"]
        ).selectExpr(*paired.columns, f"IF(y = 1, beaten, beaten_by) AS wins_{side}")
    return paired


def _run_significance_tests(paired: DataFrame, alpha: float) -> DataFrame:
    def variance_expr(label: int) -> str:
        sample_variance = f"var_samp(wins_a - wins_b) FILTER (WHERE y = {label})"
        return f"try_divide({sample_variance}, count_if(y = {label}))"

    def better_run_expr(p_value: str, difference: str) -> str:
        return (
            f"IF({p_value} < {double(alpha)}, IF({difference} > 0, run_a, run_b), NULL)"
        )

    pair_stats = aggregate(
        paired,
        _RUN_PAIR_KEYS,
        "count(1) AS n_shared",
        "count_if(right_a AND NOT right_b) AS only_a",
        "count_if(right_b AND NOT right_a) AS only_b",
        "avg(wins_a) FILTER (WHERE y = 1) AS auc_a",
        "avg(wins_b) FILTER (WHERE y = 1) AS auc_b",
        f"sqrt({variance_expr(0)} + {variance_expr(1)}) AS se_diff",
    ).selectExpr(
        "*",
        f"{safe_divide('pow(only_a - only_b, 2)', 'only_a + only_b')} AS mcnemar_chi2",
        f"IF(se_diff >= {double(_MIN_ERROR)}, (auc_a - auc_b) / se_diff, NULL) AS z",
    )
    return pair_stats.selectExpr(
        *_RUN_PAIR_KEYS,
        "n_shared",
        "only_a",
        "only_b",
        "mcnemar_chi2",
        f"{two_sided_tail('sqrt(mcnemar_chi2)')} AS mcnemar_p",
        "auc_a",
        "auc_b",
        "se_diff",
        f"{two_sided_tail('z')} AS delong_p",
    ).selectExpr(
        "*",
        f"{better_run_expr('mcnemar_p', 'only_a - only_b')} AS better_decisions",
        f"{better_run_expr('delong_p', 'auc_a - auc_b')} AS better_ranking",
    )
