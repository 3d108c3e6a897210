"""Per-fold classification metrics and their variability across the folds of a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.evaluation.curves import areas
from stratafold.evaluation.histogram import build_score_histogram
from stratafold.functions.rates import rate_columns
from stratafold.functions.student import t_critical
from stratafold.functions.syntax import names, over, text
from stratafold.operators.density import compute_exact_density
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate, aggregate_to_rows

AUC_METRICS = ("auc_roc", "auc_pr")
DECISION_METRICS = ("f1", "mcc", "balanced_acc", "precision", "recall", "accuracy")
METRICS = (*AUC_METRICS, *DECISION_METRICS)

RADAR_METRICS = METRICS[:5]


def compute_quality_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all eight metrics for each group of valid scores, such as a fold, in two passes."""
    flagged_scores = scores.selectExpr(
        "*", "yhat = 1 AND y = 1 AS hit", "yhat = 1 AND y = 0 AS alarm"
    )
    histogram = build_score_histogram(flagged_scores, keys, flags=["hit", "alarm"])
    group_stats = areas(histogram, keep=["n_hit", "n_alarm"]).selectExpr(
        "*",
        "n_hit AS tp",
        "n_alarm AS fp",
        "n_positive - n_hit AS fn",
        "n_negative - n_alarm AS tn",
    )
    return select_metrics(group_stats, keys)


def select_metrics(group_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive all eight metrics from precomputed AUCs and confusion counts."""
    return group_stats.selectExpr(
        *names(keys),
        "tp + tn + fp + fn AS n_rows",
        *AUC_METRICS,
        *rate_columns(DECISION_METRICS),
    )


def unpivot_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot fold metrics to one row per fold and metric, keeping null values."""
    stack_args = ", ".join(
        f"{text(name)}, {metric_no}, {name}"
        for metric_no, name in enumerate(METRICS, start=1)
    )
    return metrics.selectExpr(
        *names(by),
        "fold",
        f"stack({len(METRICS)}, {stack_args}) AS (metric, metric_no, value)",
    ).select(*by, "metric", "fold", "metric_no", "value")


def summarize_fold_metrics(
    metrics: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute each metric's mean, standard deviation, range and t confidence interval over folds."""
    half_width = f"{t_critical('(n_folds - 1)', confidence)} * std / sqrt(n_folds)"
    return (
        aggregate(
            _unpivot_non_null_metrics(metrics, by),
            [*by, "metric"],
            "int(count(1)) AS n_folds",
            "avg(value) AS mean",
            "stddev_samp(value) AS std",
            "min(value) AS min_value",
            "max(value) AS max_value",
        )
        .selectExpr(
            "*",
            # Treat a near-zero mean as 0, since values that cancel leave floating-point noise.
            "IF(abs(mean) > 1E-14, 100 * std / mean, NULL) AS cv_pct",
            f"{half_width} AS half_width",
        )
        .selectExpr("*", "mean - half_width AS ci_low", "mean + half_width AS ci_high")
        .drop("half_width")
    )


def compare_to_baseline(
    metric_stats: DataFrame, baselines: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``n_scored``, ``prevalence`` and the AUC and accuracy gains over the no-skill baseline.

    Every run gets a row for each metric, with nulls where no fold has a value for it.
    """
    metric_literals = ", ".join(map(text, METRICS))
    metric_baselines = baselines.selectExpr(
        "*", f"explode(array({metric_literals})) AS metric"
    )
    return null_safe_join(
        metric_baselines, metric_stats, [*by, "metric"], "left"
    ).selectExpr(
        *names(metric_stats.columns),
        "n_rows AS n_scored",
        "prevalence",
        """mean - CASE metric WHEN 'auc_roc' THEN base_auc_roc
                              WHEN 'auc_pr' THEN base_auc_pr
                              WHEN 'accuracy' THEN base_accuracy END AS vs_baseline""",
    )


def compute_box_plot_stats(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each metric's quartiles, Tukey whiskers and number of outlier folds."""
    group_keys = [*by, "metric"]
    quartiles_expr = f"percentile(value, array(0.25, 0.5, 0.75)) {over(group_keys)}"
    flagged_metrics = (
        _unpivot_non_null_metrics(metrics, by)
        .selectExpr("*", f"{quartiles_expr} AS q")
        .selectExpr("*", "q[0] AS q1", "q[1] AS median", "q[2] AS q3")
        .selectExpr(
            "*", "greatest(q1 - value, value - q3) > 1.5D * (q3 - q1) + 1E-9 AS outlier"
        )
    )
    return aggregate(
        flagged_metrics,
        group_keys,
        "int(count(1)) AS n_folds",
        "max(q1) AS q1",
        "max(median) AS median",
        "max(q3) AS q3",
        "min(least(q1, IF(outlier, NULL, value))) AS whisker_low",
        "max(greatest(q3, IF(outlier, NULL, value))) AS whisker_high",
        "int(count_if(outlier)) AS n_outliers",
    )


def compute_violin_density(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the violin plot density of each metric that varies across folds."""
    return compute_exact_density(unpivot_metrics(metrics, by), [*by, "metric"], "value")


def build_radar_profile(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return five metric means as radar chart vertices, repeating the first to close the polygon."""
    n_axes = len(RADAR_METRICS)
    vertex_exprs = (
        {
            "corner": f"{index}",
            "metric": text(name),
            "angle": f"2 * pi() * {index % n_axes} / {n_axes}",
            "mean": f"avg({name})",
        }
        for index, name in enumerate([*RADAR_METRICS, RADAR_METRICS[0]])
    )
    return aggregate_to_rows(metrics, vertex_exprs, by)


def build_auc_scatter(fold_aucs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a (ROC AUC, PR AUC) ``point`` for each fold where defined, plus a ``mean`` point."""
    return aggregate(
        fold_aucs.filter("auc_roc IS NOT NULL").selectExpr(
            "*", "explode(array(string(fold), 'mean')) AS point"
        ),
        [*by, "point"],
        "int(count(1)) AS n_folds",
        "avg(auc_roc) AS auc_roc",
        "avg(auc_pr) AS auc_pr",
    )


def _unpivot_non_null_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    return unpivot_metrics(metrics, by).filter("value IS NOT NULL")
