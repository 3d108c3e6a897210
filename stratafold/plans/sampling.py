"""Stratify clean trips, draw systematic samples and evaluate sample quality."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import checkpoint
from stratafold.evaluation.curves import ks_statistic
from stratafold.evaluation.histogram import build_score_histogram
from stratafold.operators import sampling
from stratafold.operators.ranking import index_slices, number_rows
from stratafold.operators.sampling import Precision, SampleDesign, draw
from stratafold.operators.summaries import compute_layer_attrition
from stratafold.plans.inputs import load_clean_trips, load_stratified_trips
from stratafold.plans.steps import store_sample
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import read_input
from stratafold.trips.columns import PICKUP, TRIP_COLUMNS
from stratafold.trips.features import HAS_PLAUSIBLE_DURATION
from stratafold.trips.strata import PAID_BY_CARD, time_order, compute_zone_traffic

WORKING_SAMPLE = SampleDesign()
MINIMUM_SAMPLE = SampleDesign(size=Precision())


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's class (airport, central or other) and traffic, even if unlisted."""
    return compute_zone_traffic(
        load_clean_trips(spark, data_dir), read_input(spark, data_dir, "zones")
    )


def strata_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean trip with its day type, origin class, payment class and stratum."""
    return load_stratified_trips(spark, data_dir)


def strata_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trip count, share and size rank for each of the twelve strata."""
    return sampling.compute_stratum_sizes(
        load_stratified_trips(spark, data_dir)
    ).selectExpr(
        "stratum",
        "n_population AS n_rows",
        "n_population / n_total AS share",
        "row_number() OVER (ORDER BY n_population DESC, stratum) AS size_rank",
    )


def cochran_sample_size(
    spark: SparkSession, data_dir: str, precision: Precision = Precision()
) -> DataFrame:
    """Compute the minimum sample size to estimate a proportion of clean trips to ``precision``."""
    trips = load_clean_trips(spark, data_dir)
    return sampling.compute_sample_size(trips, precision, WORKING_SAMPLE.nominal_size)


def quota_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stratum's quota, step and start position for the working and minimum samples."""
    stratum_sizes = sampling.compute_stratum_sizes(
        load_stratified_trips(spark, data_dir)
    )
    working_plan, minimum_plan = (
        sampling.with_quotas(stratum_sizes, d) for d in (WORKING_SAMPLE, MINIMUM_SAMPLE)
    )
    return working_plan.union(minimum_plan).selectExpr(
        "target",
        "stratum",
        "n_population AS n_rows",
        "quota",
        "step_size",
        "start_pos",
        "floor_used",
    )


def neyman_quota_plan(
    spark: SparkSession,
    data_dir: str,
    measure: str = "fare_amount",
    design: SampleDesign = MINIMUM_SAMPLE,
) -> DataFrame:
    """Compare Neyman and proportional allocation by the standard error of the ``measure`` mean."""
    return sampling.compute_neyman_quotas(
        load_stratified_trips(spark, data_dir), measure, design
    )


def stratum_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean trip a 1-based row number within its stratum, ordered by time."""
    index = index_slices(
        _load_sampling_frame(spark, data_dir), ["stratum"], time_order()
    )
    return number_rows(index).selectExpr("stratum", "pos + 1 AS rn", *TRIP_COLUMNS)


def systematic_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: SampleDesign = WORKING_SAMPLE,
) -> DataFrame:
    """Write the working sample: each stratum's quota of trips, evenly spaced in time order."""
    with job_output(spark, "systematic-sample", output_dir) as output:
        sample_df = store_sample(output, _load_sampling_frame(spark, data_dir), design)
    return sample_df.selectExpr("stratum", "pos", *TRIP_COLUMNS)


def minimum_size_sample(
    spark: SparkSession, data_dir: str, design: SampleDesign = MINIMUM_SAMPLE
) -> DataFrame:
    """Draw a sample of the minimum required size, with a sampling weight for each trip."""
    sample = draw(_load_sampling_frame(spark, data_dir), time_order(), design)
    return sample.rows.selectExpr("stratum", "pos", "weight", *TRIP_COLUMNS)


def fractional_step_sample(
    spark: SparkSession, data_dir: str, design: SampleDesign = MINIMUM_SAMPLE
) -> DataFrame:
    """Draw a sample with a fractional step, since an integer step can miss the end of the year."""
    fractional_design = replace(design, fractional_step=True)
    return minimum_size_sample(spark, data_dir, fractional_design).drop("weight")


def representativeness(
    spark: SparkSession, data_dir: str, design: SampleDesign = WORKING_SAMPLE
) -> DataFrame:
    """Draw a sample and compare its actual stratum shares with the population's."""
    trips = load_stratified_trips(spark, data_dir).select("stratum", PICKUP)
    sample = draw(trips, time_order(ties=()), design)
    return sampling.representativeness(sample.strata, sample.rows)


def sample_vs_population_long(
    spark: SparkSession, data_dir: str, design: SampleDesign = WORKING_SAMPLE
) -> DataFrame:
    """Return the population and sample stratum shares in long format, for a bar chart."""
    stratum_sizes = sampling.compute_stratum_sizes(
        load_stratified_trips(spark, data_dir)
    )
    return sampling.unpivot_stratum_shares(sampling.with_quotas(stratum_sizes, design))


def sample_month_coverage(
    spark: SparkSession, data_dir: str, design: SampleDesign = WORKING_SAMPLE
) -> DataFrame:
    """Count the sampled trips per stratum and pickup month."""
    trips = load_stratified_trips(spark, data_dir)
    trip_months = trips.selectExpr("stratum", f"month({PICKUP}) AS pickup_month")
    return sampling.compute_period_coverage(trip_months, "pickup_month", design)


def sample_estimate_error(
    spark: SparkSession, data_dir: str, design: SampleDesign = MINIMUM_SAMPLE
) -> DataFrame:
    """Compare the sample estimates of mean fare and distance with the population means."""
    sample = draw(_load_sampling_frame(spark, data_dir), time_order(), design)
    population = load_clean_trips(spark, data_dir)
    return sampling.compute_estimation_error(
        population, sample.rows, ["fare_amount", "trip_distance"]
    )


def sample_distribution_gap(
    spark: SparkSession, data_dir: str, design: SampleDesign = MINIMUM_SAMPLE
) -> DataFrame:
    """Compute the sample-vs-population Kolmogorov-Smirnov statistic for fare, distance and day.

    Distributions can differ even when stratum shares match. ``distance`` is the largest difference
    between the sample and population shares at or above any value; ``at_value`` is where it occurs.
    """
    unpivot_expr = f"""
        stack(3, 'fare_amount', fare_amount, 'trip_distance', trip_distance,
                 'day_of_year', double(dayofyear({PICKUP}))) AS (measure, p)
    """
    sample = draw(_load_sampling_frame(spark, data_dir), time_order(), design)
    sample_df = checkpoint(sample.rows.selectExpr("1 AS y", unpivot_expr))
    combined_df = sample_df.union(
        load_clean_trips(spark, data_dir).selectExpr("0 AS y", unpivot_expr)
    )
    return ks_statistic(
        build_score_histogram(combined_df, ["measure"], first_cells=4)
    ).withColumnsRenamed(
        {"threshold": "at_value", "tpr": "share_sample", "fpr": "share_population"}
    )


def layer_counts(
    spark: SparkSession, data_dir: str, design: SampleDesign = WORKING_SAMPLE
) -> DataFrame:
    """Count the rows remaining at each layer, from the raw trips to the sampled card trips."""
    sample = draw(_load_sampling_frame(spark, data_dir), time_order(), design)
    count_exprs = {
        "raw": f"{read_input(spark, data_dir, 'trips').count()}L",
        "silver": f"{sample.n_population}L",
        "sample": "count(1)",
        "timed": f"count_if({HAS_PLAUSIBLE_DURATION})",
        "card": f"count_if({HAS_PLAUSIBLE_DURATION} AND {PAID_BY_CARD})",
    }
    return compute_layer_attrition(sample.rows, count_exprs)


def _load_sampling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stratified_trips(spark, data_dir).selectExpr("stratum", *TRIP_COLUMNS)
