"""Feature importances for each run and their stability across folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.functions.numeric import is_finite
from stratafold.functions.syntax import over
from stratafold.operators.summaries import aggregate, top_n_per_group


def get_top_features(
    importances: DataFrame, by: Sequence[str], n: int = 12
) -> DataFrame:
    """Return each run's top ``n`` features by mean ``importance``, with standard deviations."""
    feature_stats = aggregate(
        importances.filter(is_finite("importance")),
        [*by, "feature"],
        "count(1) AS n_values",
        "avg(importance) AS mean_importance",
        "stddev_samp(importance) AS std_importance",
    )
    # Round before ranking, since summation order can make equal means differ in their last bits.
    top_features = top_n_per_group(
        feature_stats, by, "round(mean_importance, 14) DESC, feature", n
    )
    return top_features.select(
        *by, "place", "feature", "n_values", "mean_importance", "std_importance"
    )


def with_importance_stats(importances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the mean and standard deviation of each feature's importance across folds."""
    feature_window = over([*by, "feature"])
    return importances.selectExpr(
        "*",
        f"avg(importance) {feature_window} AS mean_importance",
        f"stddev_samp(importance) {feature_window} AS std_importance",
    )
