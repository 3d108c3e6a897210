"""Trip cleaning and data quality reporting on rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.operators.layout import nullify_non_finite
from stratafold.operators.rules import audit_rules, get_rejected_rows
from stratafold.plans.inputs import load_all_raw_trips
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import read_input
from stratafold.trips.quality import (
    STUDY_YEAR,
    clean,
    summarize_monthly_quality,
    quality_rules,
)


def silver_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write trips from all sources that pass the eight quality rules to the ``silver`` table."""
    with job_output(spark, "silver-layer", output_dir) as output:
        raw_df = load_all_raw_trips(spark, data_dir)
        silver_df = output.write("silver", clean(raw_df, year))
        n_raw, n_clean = raw_df.count(), silver_df.count()
        pct_dropped = 100 * (n_raw - n_clean) / n_raw if n_raw else None
        output.report(n_raw=n_raw, n_clean=n_clean, pct_dropped=pct_dropped)
    return silver_df


def silver_audit(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the trips that fail each quality rule, in total and as their first failed rule."""
    return audit_rules(read_input(spark, data_dir, "trips"), quality_rules(year))


def rejected_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write rejected trips and the rules they failed to the ``quarantine`` table."""
    with job_output(spark, "rejected-trips", output_dir) as output:
        rejected_df = get_rejected_rows(
            read_input(spark, data_dir, "trips"), quality_rules(year)
        )
        return output.write("quarantine", nullify_non_finite(rejected_df))


def monthly_quality_trend(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Report dropped rows, late-arriving rows and rows needing imputation per monthly file."""
    return summarize_monthly_quality(load_all_raw_trips(spark, data_dir), year)
