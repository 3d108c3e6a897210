"""High-tip labelling, with tips capped so that outliers do not determine the label."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.functions.syntax import double
from stratafold.operators.quantiles import nearest_rank_quantile
from stratafold.operators.summaries import aggregate
from stratafold.trips.strata import PAID_BY_CARD

# Tips are capped at this quantile, and labelled high if they exceed this share of the fare.
TIP_CAP_QUANTILE = Fraction(99, 100)
HIGH_TIP_SHARE = 0.20

# Display names of the two classes in charts.
CLASS_LABELS = ("tip_baja (0)", "tip_alta (1)")


@dataclass(frozen=True)
class LabelledTrips:
    """Card trips with ``high_tip``, and the ``tip_amount`` cap (``None`` if there are no tips)."""

    rows: DataFrame
    tip_cap: float | None


def tip_cap(trips: DataFrame) -> float | None:
    """Compute the tip cap as an exact quantile across all payment types."""
    return nearest_rank_quantile(trips, "tip_amount", TIP_CAP_QUANTILE)


def label_card_trips(trips: DataFrame) -> LabelledTrips:
    """Cap tips and label the card trips, the only ones whose tips are reliably recorded."""
    cap = tip_cap(trips)
    labelled_trips = trips.filter(PAID_BY_CARD).withColumns(
        {
            "tip_amount": F.expr(_capped_tip_sql(cap)),
            "high_tip": F.expr(_high_tip_label_sql(_capped_tip_sql(cap))),
        }
    )
    return LabelledTrips(labelled_trips, cap)


def compute_capping_effect(trips: DataFrame) -> DataFrame:
    """Compare tip amounts and label counts before and after capping, per payment type."""
    cap = tip_cap(trips)
    return aggregate(
        trips,
        ["payment_type"],
        f"{double(cap)} AS cap",
        "count(1) AS n_rows",
        f"count_if(tip_amount > {double(cap)}) AS n_capped",
        "avg(tip_amount) AS mean_before",
        f"avg({_capped_tip_sql(cap)}) AS mean_after",
        f"sum({_high_tip_label_sql('tip_amount')}) AS n_high_before",
        f"sum({_high_tip_label_sql(_capped_tip_sql(cap))}) AS n_high_after",
    )


def compute_prevalence_by_stratum(labelled_trips: DataFrame) -> DataFrame:
    """Return class counts per stratum and overall (``all``). The minority class is null on a tie."""
    stratum_counts = aggregate(
        labelled_trips, ["stratum"], "count(1) AS n", "sum(high_tip) AS high"
    )
    return (
        stratum_counts.rollup("stratum")
        .agg(F.sum("n").alias("n_rows"), F.sum("high").alias("n_high"))
        .filter("n_rows > 0")
        .selectExpr(
            "coalesce(stratum, 'all') AS stratum",
            "n_rows",
            "n_high",
            "n_rows - n_high AS n_low",
            "n_high / n_rows AS prevalence",
        )
        .selectExpr(
            "*", "IF(n_high = n_low, NULL, int(n_high < n_low)) AS minority_class"
        )
    )


def _capped_tip_sql(cap: float | None) -> str:
    return f"IF(tip_amount > {double(cap)}, {double(cap)}, tip_amount)"


def _high_tip_label_sql(tip_expr: str) -> str:
    return f"IF(try_divide({tip_expr}, fare_amount) > {double(HIGH_TIP_SHARE)}, 1, 0)"
