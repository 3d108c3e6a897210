"""Feature engineering for the tip model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.functions.clock import minutes_between
from stratafold.functions.syntax import double, text
from stratafold.operators.summaries import aggregate_to_rows
from stratafold.trips.columns import DROPOFF, PICKUP

MAX_DURATION_MINUTES = 180

_DURATION_MINUTES = minutes_between(PICKUP, DROPOFF)
HAS_PLAUSIBLE_DURATION = (
    f"{_DURATION_MINUTES} > 0 AND {_DURATION_MINUTES} < {MAX_DURATION_MINUTES}"
)

# Missing values are imputed as one passenger and no surcharge.
FILL_VALUES = {"passenger_count": 1.0, "congestion_surcharge": 0.0, "airport_fee": 0.0}

CALENDAR_FEATURES = ("pickup_hour", "pickup_dow", "pickup_month")


def with_features(clean_trips: DataFrame) -> DataFrame:
    """Add duration and calendar features, impute nulls, and drop trips of implausible duration."""
    return (
        clean_trips.filter(HAS_PLAUSIBLE_DURATION)
        .selectExpr(
            "*",
            f"{_DURATION_MINUTES} AS trip_duration_min",
            f"hour({PICKUP}) AS pickup_hour",
            f"dayofweek({PICKUP}) AS pickup_dow",
            f"month({PICKUP}) AS pickup_month",
        )
        .fillna(FILL_VALUES)
    )


def compute_imputation_effect(
    clean_trips: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the null count and the mean before and after imputation, per group and column."""
    metric_exprs = (
        {
            "column_name": text(name),
            "fill_value": double(fill_value),
            "n_rows": "count(1)",
            "n_filled": f"count(1) - count({name})",
            "mean_before": f"avg({name})",
            "mean_after": f"avg(coalesce({name}, {double(fill_value)}))",
        }
        for name, fill_value in FILL_VALUES.items()
    )
    return aggregate_to_rows(clean_trips, metric_exprs, group_columns)
