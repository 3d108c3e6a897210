"""Stratified fold assignment and fold balance diagnostics for labelled card trips."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import temp_shared_dir, materialize
from stratafold.operators import folds
from stratafold.operators.folds import FoldDesign, FoldAssignment
from stratafold.operators.sampling import SampleDesign
from stratafold.operators.summaries import count_rows
from stratafold.plans.inputs import load_card_population, load_trips_with_features
from stratafold.plans.steps import prepare_labelled_sample, store_fold_design
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import read_input
from stratafold.sources.versions import read_table
from stratafold.trips.columns import TRIP_KEY_COLUMNS
from stratafold.trips.labels import CLASS_LABELS
from stratafold.trips.strata import PAID_BY_CARD, with_strata
from stratafold.trips.tip_model import TIP_FEATURES, TIP_FOLDS


def study_design_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample: SampleDesign = SampleDesign(),
    design: FoldDesign = TIP_FOLDS,
    choices: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Write diagnostic tables for validating the sample and fold design before training."""
    with (
        job_output(spark, "study-design", output_dir) as output,
        temp_shared_dir(spark, "folds") as temp_dir,
    ):
        trips = prepare_labelled_sample(output, data_dir, sample)
        assignment = folds.assign_folds(trips, design, keep=["stratum", "high_tip"])
        assigned_df = materialize(assignment.rows, f"{temp_dir}/rows")
        folds.verify_folds(replace(assignment, rows=assigned_df))
        store_fold_design(output, assigned_df, "high_tip", design.k, choices)
        stratum_shares = read_table(spark, output.path("representativeness")).drop(
            "abs_err", "max_abs_err"
        )
        stratum_summary = folds.summarize_strata_by_fold(
            stratum_shares, assigned_df, "high_tip", design.k, choices
        )
        return output.write("study_design", stratum_summary)


def k_tradeoff(
    spark: SparkSession, data_dir: str, choices: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Compare candidate fold counts by training cost and rows per fold in the smallest stratum."""
    card_trips = load_trips_with_features(spark, data_dir).filter(PAID_BY_CARD)
    stratified = with_strata(card_trips, read_input(spark, data_dir, "zones"))
    return folds.compare_fold_counts(stratified, "stratum", choices)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: FoldDesign = TIP_FOLDS,
) -> DataFrame:
    """Write each labelled card trip with its fold. Fail unless the folds reconstruct the input."""
    with job_output(spark, "stratified-folds", output_dir) as output:
        assignment = _assign_card_trip_folds(
            spark, data_dir, design, keep=[*TRIP_KEY_COLUMNS, "stratum", "high_tip"]
        )
        with output.publishing(
            "folds", assignment.rows.drop("turn", "row_key")
        ) as written_df:
            output.report(
                fold_sizes=folds.verify_folds(replace(assignment, rows=written_df))
            )
    return written_df


def fold_balance(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS
) -> DataFrame:
    """Report the test size, training size and class balance of each fold."""
    assignment = _assign_card_trip_folds(spark, data_dir, design, keep=["high_tip"])
    return folds.compute_class_balance(assignment.rows, "high_tip", design.k)


def class_by_fold(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS
) -> DataFrame:
    """Return class counts per fold in long format, with display labels for a bar chart."""
    assignment = _assign_card_trip_folds(spark, data_dir, design, keep=["high_tip"])
    class_label = F.lit(list(CLASS_LABELS))[F.col("high_tip")].alias("class_label")
    counts = count_rows(assignment.rows, ["fold", "high_tip"])
    return counts.select("fold", "high_tip", class_label, "n_rows")


def fold_composition(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS
) -> DataFrame:
    """Cross-tabulate strata by fold, as row counts and as percentages of each fold."""
    assignment = _assign_card_trip_folds(spark, data_dir, design, keep=["stratum"])
    return folds.compute_fold_composition(assignment.rows, "stratum", design.k)


def fold_copy_leakage(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS
) -> DataFrame:
    """Count held-out trips that leak into the training set through duplicate source records."""
    assignment = _assign_card_trip_folds(spark, data_dir, design, keep=design.identity)
    return folds.count_cross_fold_duplicates(assignment.rows, design)


def category_index(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS
) -> DataFrame:
    """Compute the category indices for each fold's model, fitted on its training rows only."""
    # The stratum determines both categorical features, so adding them to the balance
    # columns does not change the stratification groups.
    extended_design = replace(
        design, balance=(*design.balance, *TIP_FEATURES.categorical)
    )
    fold_sizes = folds.compute_planned_fold_sizes(
        load_card_population(spark, data_dir).rows, extended_design
    )
    return folds.compute_category_codes(fold_sizes, TIP_FEATURES.categorical, design.k)


def learning_subsets(
    spark: SparkSession, data_dir: str, design: FoldDesign = TIP_FOLDS, steps: int = 5
) -> DataFrame:
    """Tag each trip outside fold 0 with the smallest nested random subset that contains it."""
    columns = [*TRIP_KEY_COLUMNS, "high_tip"]
    train_df = _assign_card_trip_folds(
        spark, data_dir, design, keep=columns
    ).rows.filter("fold <> 0")
    return train_df.selectExpr(*columns, f"{folds.subset_level_sql(steps)} AS from_pct")


def _assign_card_trip_folds(
    spark: SparkSession, data_dir: str, design: FoldDesign, keep: Sequence[str]
) -> FoldAssignment:
    return folds.assign_folds(load_card_population(spark, data_dir).rows, design, keep)
