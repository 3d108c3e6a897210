"""ROC, precision-recall and gain curves and their areas. Tied scores share one curve point."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.evaluation.histogram import (
    FINE_CELLS,
    ScoreHistogram,
    build_score_histogram,
)
from stratafold.functions.numeric import ceil_div, safe_divide
from stratafold.functions.syntax import double, names, over
from stratafold.operators.summaries import aggregate, top_n_per_group

HAS_BOTH_CLASSES = "n_positive > 0 AND n_negative > 0"

_PRECISION = "try_divide(tp, tp + fp)"

# The precision-recall curve starts horizontally, at the precision of its first point.
_PREVIOUS_PRECISION = (
    f"coalesce(try_divide(tp - n_pos, tp + fp - n_pos - n_neg), {_PRECISION})"
)


def curve_points(histogram: ScoreHistogram, pooled_by: Sequence[str]) -> DataFrame:
    """Return all ROC and precision-recall points for each group, with the origin as point 0.

    ``prevalence`` is the positive rate within ``pooled_by``. Points retain their step counts, so
    areas and bands can be computed from a stored copy without sorting again.
    """
    pooled_window = over(pooled_by)
    pooled = histogram.annotate(
        f"sum(n_pos) {pooled_window} / sum(n_pos + n_neg) {pooled_window} AS prevalence"
    )
    group_cols = [*names(histogram.by), "n_positive", "n_negative", "prevalence"]
    count_cols = ("point", "n_pos", "n_neg", "tp", "fp")
    origins = pooled.cells.filter("cell_no = 0").selectExpr(
        *group_cols,
        *(f"0L AS {name}" for name in count_cols),
        "double(NULL) AS threshold",
    )
    points = pooled.points().selectExpr(*group_cols, *count_cols, "low AS threshold")
    return points.union(origins).selectExpr(
        "*",
        f"{safe_divide('fp', 'n_negative')} AS fpr",
        f"{safe_divide('tp', 'n_positive')} AS tpr",
    )


def roc_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the ROC columns from :func:`curve_points`."""
    return points.select(*by, "point", "threshold", "tp", "fp", "fpr", "tpr")


def pr_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive the precision-recall curve from :func:`curve_points`, excluding the origin."""
    return points.filter("point > 0").selectExpr(
        *names(by),
        "point",
        "threshold",
        "tp",
        "fp",
        "tpr AS recall",
        f"{_PRECISION} AS precision",
        "prevalence",
    )


def gain_curve(histogram: ScoreHistogram) -> DataFrame:
    """Compute cumulative gain and lift in descending score order."""
    return (
        histogram.points()
        .selectExpr(
            *names(histogram.by),
            "point",
            "low AS threshold",
            "tp + fp AS n_contacted",
            "tp AS n_captured",
            "(tp + fp) / (n_positive + n_negative) AS fraction",
            f"{safe_divide('tp', 'n_positive')} AS gain",
        )
        .selectExpr("*", "gain / fraction AS lift")
    )


def areas(
    histogram: ScoreHistogram, keep: Sequence[str] = (), with_pr: str = "true"
) -> DataFrame:
    """Compute exact ``auc_roc``, trapezoid ``auc_pr`` and stepwise ``average_precision`` per group.

    All three are null if a class is absent. ``keep`` lists group totals to pass through. Groups
    that fail the ``with_pr`` predicate get only ROC AUC, which avoids expanding single-class cells.
    """
    steps = histogram.steps(
        opened=f"n_pos > 0 AND IF({with_pr}, n_negative, n_neg) > 0"
    )
    pr_cols = ("auc_pr", "average_precision")
    return integrate_curves(steps, [*histogram.by, *keep]).withColumns(
        {name: F.expr(f"IF({with_pr}, {name}, NULL)") for name in pr_cols}
    )


def approximate_auc(
    scores: DataFrame,
    by: Sequence[str],
    roc_error: float = 0.002,
    pr_error: float = 0.01,
) -> DataFrame:
    """Approximate :func:`areas` from a histogram alone, without shuffling individual rows.

    Each cell's curve segment lies within a bounding box, regardless of row order. Cells are
    refined until each group's total error bound is within ``roc_error`` and ``pr_error``.
    """
    roc_bound = safe_divide("double(n_pos) * n_neg", "2D * n_positive * n_negative")
    precision_span = f"{safe_divide('tp', 'tp + fp - n_neg')} - {safe_divide('tp - n_pos', 'tp + fp - n_pos')}"
    pr_bound = f"{safe_divide('n_pos', 'n_positive')} * ({precision_span})"
    error = (
        f"IF(low < high AND {HAS_BOTH_CLASSES}, "
        f"greatest({roc_bound} / {double(roc_error)}, {pr_bound} / {double(pr_error)}), 0)"
    )
    scaled_error = f"IF(sum({error}) {over(by)} > 1, {error} * count(1) {over(by)}, 0)"
    histogram = build_score_histogram(
        scores, by, scaled_error, max_load=1, first_cells=FINE_CELLS
    )
    return integrate_curves(histogram.cells, by)


def integrate_curves(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, PR AUC and average precision from ``steps``."""
    sums = aggregate(
        steps,
        by,
        "sum(n_pos) AS n_positive",
        "sum(n_neg) AS n_negative",
        "sum(n_neg * (tp - n_pos / 2)) AS pairs_won",
        f"sum(n_pos * ({_PRECISION} + {_PREVIOUS_PRECISION}) / 2) AS trapezoids",
        f"sum(n_pos * ({_PRECISION})) AS rectangles",
    )
    return sums.selectExpr(
        *names(by),
        "n_positive",
        "n_negative",
        f"IF({HAS_BOTH_CLASSES}, pairs_won / (double(n_positive) * n_negative), NULL) AS auc_roc",
        f"IF({HAS_BOTH_CLASSES}, trapezoids / n_positive, NULL) AS auc_pr",
        f"IF({HAS_BOTH_CLASSES}, rectangles / n_positive, NULL) AS average_precision",
    )


def roc_auc_interval(histogram: ScoreHistogram, confidence: float = 0.95) -> DataFrame:
    """Compute ROC AUC with its standard error and confidence interval (DeLong et al., 1988).

    The error comes from each class's variance in placement values: the fraction of the other class
    that a row is correctly ranked against. Groups with fewer than two rows of a class are dropped.
    """
    by = histogram.by
    pos_placement = "(n_negative - fp + n_neg / 2) / n_negative"
    neg_placement = "(tp - n_pos / 2) / n_positive"
    moments = aggregate(
        histogram.only_groups("n_positive > 1 AND n_negative > 1").steps(
            "n_pos > 0 AND n_neg > 0"
        ),
        [*by, "n_positive", "n_negative"],
        f"sum(n_pos * ({pos_placement})) / n_positive AS auc_roc",
        f"sum(n_pos * pow({pos_placement}, 2)) / n_positive AS square_pos",
        f"sum(n_neg * pow({neg_placement}, 2)) / n_negative AS square_neg",
    )
    z = double(NormalDist().inv_cdf((1 + confidence) / 2))
    return moments.selectExpr(
        *names(by),
        "n_positive",
        "n_negative",
        "auc_roc",
        """sqrt(greatest(square_pos - auc_roc * auc_roc, 0) / (n_positive - 1)
              + greatest(square_neg - auc_roc * auc_roc, 0) / (n_negative - 1)) AS std_error""",
    ).selectExpr(
        "*",
        f"greatest(0, auc_roc - {z} * std_error) AS ci_low",
        f"least(1, auc_roc + {z} * std_error) AS ci_high",
    )


def ks_statistic(histogram: ScoreHistogram) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between classes and the top score attaining it.

    ``tpr`` and ``fpr`` are the fractions of each class at or above that ``threshold``. A cell is
    expanded only if some order of its rows could reach the maximum distance at any cell boundary.
    """

    def distance_expr(tp: str, fp: str) -> str:
        return (
            f"abs(({tp}) / greatest(n_positive, 1) - ({fp}) / greatest(n_negative, 1))"
        )

    by = histogram.by
    with_lower_bound = histogram.only_groups(HAS_BOTH_CLASSES).annotate(
        f"max({distance_expr('tp', 'fp')}) {over(by)} AS attained"
    )
    is_candidate = f"greatest({distance_expr('tp', 'fp - n_neg')}, {distance_expr('tp - n_pos', 'fp')}) >= attained"
    distances = with_lower_bound.steps(opened=is_candidate).selectExpr(
        *names(by),
        f"{distance_expr('tp', 'fp')} AS distance",
        "low AS threshold",
        "tp / n_positive AS tpr",
        "fp / n_negative AS fpr",
    )
    return top_n_per_group(distances, by, "distance DESC, threshold DESC").drop("place")


def roc_band(
    fold_histogram: ScoreHistogram, by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Average the folds' ROC curves on a uniform grid, with a band of one standard deviation.

    Only cells that cover a grid point are expanded.
    """
    return roc_band_from_steps(
        fold_histogram.steps(opened=_covers_grid(n_points)), by, n_points
    )


def roc_band_from_steps(
    steps: DataFrame, by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute :func:`roc_band` from precomputed curve steps."""
    last_index = n_points - 1
    first_covered, last_covered = _covered_grid_range(n_points)
    step_fraction = (
        f"(i * n_negative - {last_index} * (fp - n_neg)) / ({last_index} * n_neg)"
    )
    interpolated = (
        steps.filter(_covers_grid(n_points))
        .selectExpr(
            "*", f"explode(sequence(int({first_covered}), int({last_covered}))) AS i"
        )
        .selectExpr(
            *names(by),
            "i",
            f"CASE i WHEN 0 THEN 0D WHEN {last_index} THEN 1D "
            f"ELSE (tp - n_pos + n_pos * ({step_fraction})) / n_positive END AS tpr",
        )
    )
    return aggregate(
        interpolated,
        [*by, "i"],
        f"i / {last_index} AS fpr",
        "int(count(1)) AS n_folds",
        "avg(tpr) AS mean_tpr",
        "stddev_pop(tpr) AS std_tpr",
    ).selectExpr(
        "*",
        "greatest(0D, mean_tpr - std_tpr) AS band_low",
        "least(1D, mean_tpr + std_tpr) AS band_high",
    )


def _covered_grid_range(n_points: int) -> tuple[str, str]:
    """Build SQL for the first and last grid indices in a step's right-open FPR interval.

    A vertical segment of the curve is therefore evaluated at its top, where the next step starts.
    """
    last_index = n_points - 1
    negatives = "greatest(n_negative, 1)"
    return (
        ceil_div(f"{last_index} * (fp - n_neg)", negatives),
        f"IF(fp = n_negative, {last_index}, {ceil_div(f'{last_index} * fp', negatives)} - 1)",
    )


def _covers_grid(n_points: int) -> str:
    first_covered, last_covered = _covered_grid_range(n_points)
    return f"n_neg > 0 AND n_positive > 0 AND {first_covered} <= {last_covered}"
