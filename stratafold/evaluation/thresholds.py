"""Decision threshold selection for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.evaluation.histogram import ScoreHistogram
from stratafold.functions.numeric import fraction_sort_key, safe_divide
from stratafold.functions.rates import rate_columns
from stratafold.functions.syntax import names, over
from stratafold.operators.summaries import aggregate, top_n_per_group

# The sweep evaluates thresholds i / 40 for i from 2 to 38, i.e. 0.05 to 0.95.
GRID_STEPS = 40
FIRST_STEP, LAST_STEP = 2, 38

_IS_DEFAULT_THRESHOLD = "threshold = 0.5D"

# The highest grid step at or below a score. It is found by comparing with the nearest step, because
# floor(p * 40) puts scores just below a threshold in the wrong bucket.
_NEAREST_STEP = f"int(p * {GRID_STEPS} + 0.5D)"
_FLOOR_STEP = f"({_NEAREST_STEP} - int({_NEAREST_STEP} / {GRID_STEPS} > p))"

# The score rounded down to the grid, which preserves its prediction at every grid threshold.
SCORE_ON_GRID = f"{_FLOOR_STEP} / {GRID_STEPS}"


def sweep_thresholds(
    scores: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and MCC at every grid threshold.

    Each row is counted once, in the bucket of the highest threshold it meets. ``weight`` is a SQL
    expression for the row's frequency weight.
    """
    bucket_counts = aggregate(
        scores.selectExpr("*", f"{_FLOOR_STEP} AS reached"),
        [*by, "reached"],
        f"sum(y * {weight}) AS n_pos",
        f"sum((1 - y) * {weight}) AS n_neg",
    )
    return aggregate(
        bucket_counts.selectExpr(
            "*", f"explode(sequence({FIRST_STEP}, {LAST_STEP})) AS i"
        ),
        [*by, "i"],
        f"i / {GRID_STEPS} AS threshold",
        "sum(IF(reached >= i, n_pos, 0)) AS tp",
        "sum(IF(reached < i, n_neg, 0)) AS tn",
        "sum(IF(reached >= i, n_neg, 0)) AS fp",
        "sum(IF(reached < i, n_pos, 0)) AS fn",
    ).selectExpr("*", *rate_columns(["precision", "recall", "f1", "mcc"]))


def best_f1(threshold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the lowest threshold that maximizes F1, along with the F1 at 0.5.

    ``threshold_metrics`` is the output of :func:`sweep_thresholds`.
    """
    with_default_f1 = threshold_metrics.selectExpr(
        "*", f"max(IF({_IS_DEFAULT_THRESHOLD}, f1, NULL)) {over(by)} AS default_f1"
    )
    best = top_n_per_group(
        with_default_f1,
        by,
        f"{fraction_sort_key('2 * tp', '2 * tp + fp + fn')} DESC, threshold",
    )
    return best.selectExpr(*names(by), "threshold", "f1 AS best_f1", "default_f1")


def find_min_cost_thresholds(
    threshold_metrics: DataFrame, by: Sequence[str], costs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the lowest threshold that minimizes total cost, along with the cost at 0.5.

    ``threshold_metrics`` is the output of :func:`sweep_thresholds`. ``costs`` lists the
    (false positive cost, false negative cost) pairs to evaluate.
    """
    cost_structs = ", ".join(
        f"struct({cost_fp:d} AS cost_fp, {cost_fn:d} AS cost_fn)"
        for cost_fp, cost_fn in costs
    )
    group_keys = [*by, "cost_fp", "cost_fn"]
    threshold_costs = (
        threshold_metrics.selectExpr("*", f"inline(array({cost_structs}))")
        .selectExpr("*", "cost_fp * fp + cost_fn * fn AS total_cost")
        .selectExpr(
            "*",
            f"max(IF({_IS_DEFAULT_THRESHOLD}, total_cost, NULL)) {over(group_keys)} AS default_cost",
        )
    )
    best = top_n_per_group(threshold_costs, group_keys, "total_cost, threshold")
    return best.select(
        *group_keys, "threshold", "fp", "fn", "total_cost", "default_cost"
    )


def most_precise(
    histogram: ScoreHistogram, min_recall_pcts: Sequence[int]
) -> DataFrame:
    """Return the highest threshold that maximizes precision subject to each minimum recall.

    Every distinct score is a candidate. Cell boundaries give a lower bound on the best precision,
    so a cell is expanded only if it could match that bound with all its positives ranked first.
    """
    recall_pcts = sorted(set(min_recall_pcts))

    def is_candidate(pct: int, precision: str) -> str:
        return f"100 * tp >= {pct:d} * n_positive AND {precision} >= attained_{pct}"

    with_bounds = histogram.only_groups("n_positive > 0").annotate(
        *(
            f"max(IF(100 * tp >= {pct:d} * n_positive, tp / (tp + fp), NULL)) "
            f"{over(histogram.by)} AS attained_{pct}"
            for pct in recall_pcts
        )
    )
    should_expand = " OR ".join(
        is_candidate(pct, safe_divide("tp", "tp + fp - n_neg")) for pct in recall_pcts
    )
    recall_target_exprs = ", ".join(
        f"IF({is_candidate(pct, 'tp / (tp + fp)')}, {pct}, NULL)" for pct in recall_pcts
    )
    candidates = (
        with_bounds.steps(opened=should_expand)
        .selectExpr("*", f"explode(array({recall_target_exprs})) AS min_recall_pct")
        .filter("min_recall_pct IS NOT NULL")
    )
    group_keys = [*histogram.by, "min_recall_pct"]
    return top_n_per_group(
        candidates, group_keys, f"{fraction_sort_key('tp', 'tp + fp')} DESC, low DESC"
    ).selectExpr(
        *names(group_keys),
        "low AS threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "tp / n_positive AS recall",
    )
