"""Feature engineering and high-tip labelling for the model training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import checkpoint
from stratafold.models.encoding import count_skipped_by_class
from stratafold.operators.quantiles import compute_approximate_caps
from stratafold.operators.sampling import SampleDesign
from stratafold.operators.summaries import aggregate
from stratafold.plans.inputs import load_card_population, load_trips_with_features
from stratafold.plans.steps import prepare_labelled_sample, store_modelling_table
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import read_trip_tables
from stratafold.trips import labels
from stratafold.trips.columns import PICKUP, TRIP_KEY_COLUMNS
from stratafold.trips.features import (
    CALENDAR_FEATURES,
    FILL_VALUES,
    compute_imputation_effect,
)
from stratafold.trips.quality import clean, union_trip_tables
from stratafold.trips.tip_model import TIP_FEATURES

_RANK_ERRORS = {"coarse": 0.01, "fine": 0.001}


def supervised_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: SampleDesign = SampleDesign(),
) -> DataFrame:
    """Union, clean and sample the trip tables, then write the labelled card trips."""
    with job_output(spark, "supervised-sample", output_dir) as output:
        return prepare_labelled_sample(output, data_dir, design).drop("stratum")


def supervised_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table for all card trips, without sampling."""
    with job_output(spark, "supervised-population", output_dir) as output:
        return store_modelling_table(
            output, load_card_population(spark, data_dir)
        ).drop("stratum")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration, calendar and imputed features for clean trips of all payment types."""
    return load_trips_with_features(spark, data_dir).selectExpr(
        *TRIP_KEY_COLUMNS,
        "payment_type",
        "tolls_amount",
        "trip_duration_min",
        *CALENDAR_FEATURES,
        *FILL_VALUES,
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed value counts and means before and after imputation, per trip table."""
    trips = union_trip_tables(read_trip_tables(spark, data_dir), source_column="source")
    return compute_imputation_effect(clean(trips), ["source"])


def winsorize_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how capping tips at the exact 99th percentile affects amounts and labels."""
    return labels.compute_capping_effect(load_trips_with_features(spark, data_dir))


def tip_cap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tip cap at coarse and fine rank errors, with exact counts above each cap."""
    trips = load_trips_with_features(spark, data_dir)
    caps = compute_approximate_caps(
        trips, "tip_amount", labels.TIP_CAP_QUANTILE, _RANK_ERRORS
    )
    return caps.withColumnRenamed("n_values", "n_tips")


def class_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution and minority class of card trips, per stratum and overall."""
    return labels.compute_prevalence_by_stratum(
        load_card_population(spark, data_dir).rows
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write feature vectors for card trips, skipping rows with missing features.

    The vector slot names and the skipped row count are recorded in both the job report
    and the ``features`` column metadata.
    """
    trips = load_card_population(spark, data_dir).rows
    skipped_count_expr = f"count_if(NOT ({TIP_FEATURES.is_complete})) AS n_skipped"
    counts = checkpoint(
        aggregate(
            trips, TIP_FEATURES.categorical, "count(1) AS n_rows", skipped_count_expr
        )
    )
    encoding = TIP_FEATURES.learn(counts, weight="n_rows")
    with job_output(spark, "feature-vectors", output_dir) as output:
        n_skipped = counts.selectExpr("sum(n_skipped)").first()[0] or 0
        output.report(slots=list(encoding.slots), n_skipped=n_skipped)
        vectors = encoding.apply(trips).select(PICKUP, "high_tip", "features")
        return output.write(
            "feature_vectors", vectors.withMetadata("features", output.figures)
        )


def assembly_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card trips skipped for missing features and report the effect on class balance."""
    trips = labels.label_card_trips(load_trips_with_features(spark, data_dir)).rows
    return count_skipped_by_class(trips, TIP_FEATURES, "high_tip")
