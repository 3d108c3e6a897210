"""Data quality rules and cleaning for raw trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.functions.clock import in_year
from stratafold.functions.numeric import finite, is_finite
from stratafold.operators.layout import nullify_non_finite, conform_to_schema, union_all
from stratafold.operators.rules import QualityRule, all_rules_pass_sql
from stratafold.operators.summaries import aggregate
from stratafold.sources.tables import TRIP_SCHEMA
from stratafold.trips.columns import DROPOFF, PICKUP
from stratafold.trips.features import FILL_VALUES

STUDY_YEAR = 2024
MAX_MILES = 200
UNKNOWN_RATE_CODE = 99


def quality_rules(year: int = STUDY_YEAR) -> list[QualityRule]:
    """Return the eight quality rules that a clean trip must pass.

    The rules themselves treat NaN and infinities as missing, so they can run on the raw columns,
    which enables predicate pushdown into the Parquet scan.
    """
    return [
        QualityRule("fare_positive", f"fare_amount > 0 AND {is_finite('fare_amount')}"),
        QualityRule(
            "distance_positive", f"trip_distance > 0 AND {is_finite('trip_distance')}"
        ),
        QualityRule(
            "distance_bounded",
            f"trip_distance < {MAX_MILES} AND {is_finite('trip_distance')}",
        ),
        QualityRule("time_order", f"{PICKUP} < {DROPOFF}"),
        QualityRule("rate_code", f"coalesce(ratecodeid, 0) <> {UNKNOWN_RATE_CODE}"),
        QualityRule("pickup_zone", "pulocationid IS NOT NULL"),
        QualityRule("payment_known", "payment_type IS NOT NULL"),
        QualityRule(f"year_{year}", in_year(PICKUP, year)),
    ]


def union_trip_tables(
    tables: Mapping[str, DataFrame], source_column: str | None = None
) -> DataFrame:
    """Conform tables to the trip schema and union them, optionally adding the source table name."""
    conformed = {
        name: conform_to_schema(df, TRIP_SCHEMA) for name, df in tables.items()
    }
    if source_column is None:
        return union_all(conformed.values())
    return union_all(
        df.withColumn(source_column, F.lit(name)) for name, df in conformed.items()
    )


def clean(trips: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Keep trips that pass every quality rule and replace non-finite values with null."""
    return nullify_non_finite(trips.filter(all_rules_pass_sql(quality_rules(year))))


def summarize_monthly_quality(trips: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Report the drop rate and the counts of late and incomplete clean trips per monthly file."""
    needs_imputation = " OR ".join(f"{finite(name)} IS NULL" for name in FILL_VALUES)
    return aggregate(
        trips.selectExpr("*", f"{all_rules_pass_sql(quality_rules(year))} AS is_clean"),
        ["file_month"],
        "count(1) AS n_rows",
        "count_if(is_clean) AS n_clean",
        "100 * (1 - count_if(is_clean) / count(1)) AS pct_dropped",
        f"count_if(is_clean AND month({PICKUP}) < file_month) AS n_late",
        f"count_if(is_clean AND ({needs_imputation})) AS n_incomplete",
    )
