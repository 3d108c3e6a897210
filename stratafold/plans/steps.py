"""Shared pipeline steps. Each writes its tables to a job's output and reports metrics on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.evaluation.report import write_report
from stratafold.models.validation import CrossValidation, best_generalising
from stratafold.operators import folds
from stratafold.operators.sampling import (
    Precision,
    SampleDesign,
    draw,
    representativeness,
)
from stratafold.plans.inputs import RUN_KEYS, load_all_raw_trips
from stratafold.sources.job_output import JobOutput
from stratafold.sources.tables import read_input
from stratafold.sources.versions import read_table
from stratafold.trips.features import with_features
from stratafold.trips.labels import LabelledTrips, label_card_trips
from stratafold.trips.quality import clean
from stratafold.trips.strata import time_order, with_strata
from stratafold.trips.tip_model import MODELLING_COLUMNS


def store_sample(
    output: JobOutput, stratified_df: DataFrame, design: SampleDesign
) -> DataFrame:
    """Draw a sample and write the ``sample`` and per-stratum ``representativeness`` tables."""
    sample = draw(stratified_df, time_order(), design)
    sample_df = output.write("sample", sample.rows)
    shares_df = output.write(
        "representativeness", representativeness(sample.strata, sample_df)
    )
    strata = output.report_table("strata", shares_df)
    output.report(
        n_clean=sample.n_population,
        minimum_sample_size=Precision().minimum_size_of(sample.n_population),
        n_sample=sum(stratum["n_sample"] for stratum in strata),
        largest_share_difference=max(
            (stratum["abs_err"] for stratum in strata), default=None
        ),
    )
    return sample_df


def store_modelling_table(
    output: JobOutput, labelled_trips: LabelledTrips
) -> DataFrame:
    """Write ``modelling_table`` and report the tip cap and class balance."""
    modelling_df = output.write(
        "modelling_table", labelled_trips.rows.select(*MODELLING_COLUMNS, "stratum")
    )
    n_card, n_high_tip = modelling_df.selectExpr(
        "count(1)", "count_if(high_tip = 1)"
    ).first()
    output.report(
        tip_cap=labelled_trips.tip_cap,
        n_card=n_card,
        n_high_tip=n_high_tip,
        n_low_tip=n_card - n_high_tip,
        prevalence=n_high_tip / n_card if n_card else None,
    )
    return modelling_df


def prepare_labelled_sample(
    output: JobOutput, data_dir: str, design: SampleDesign
) -> DataFrame:
    """Clean, sample and label the trips from all raw tables, then write the modelling table."""
    raw_df = load_all_raw_trips(output.spark, data_dir)
    output.report(n_raw=raw_df.count())
    stratified_df = with_strata(
        clean(raw_df), read_input(output.spark, data_dir, "zones")
    )
    features_df = with_features(
        store_sample(output, stratified_df.drop("pay_class"), design)
    )
    output.report(n_timed=features_df.count())
    return store_modelling_table(output, label_card_trips(features_df))


def store_fold_design(
    output: JobOutput,
    folds_df: DataFrame,
    label_col: str,
    k: int,
    k_candidates: Sequence[int] = (3, 5, 10),
) -> None:
    """Write and report each fold's class balance and stratum mix; also write the k trade-off."""
    tables = output.write_all(
        k_tradeoff=folds.compare_fold_counts(folds_df, "stratum", k_candidates),
        fold_balance=folds.compute_class_balance(folds_df, label_col, k),
        fold_composition=folds.compute_fold_composition(folds_df, "stratum", k),
    )
    output.report_table("classes", tables["fold_balance"])
    output.report_table("stratum_mix", tables["fold_composition"])


def store_fold_metrics(
    output: JobOutput, validation: CrossValidation
) -> tuple[DataFrame, int]:
    """Write ``fold_results`` and return it with the index of the best-generalising fold."""
    metrics_df = output.write("fold_results", validation.metrics())
    selection_scores = dict(sorted(metrics_df.select("fold", "score").collect()))
    best_fold = best_generalising(selection_scores)
    seconds_per_fold = validation.results.seconds
    output.report(
        seconds_per_fold=seconds_per_fold,
        selection_scores=selection_scores,
        best_fold=best_fold,
    )
    return metrics_df, best_fold


def log_and_evaluate(
    output: JobOutput, validation: CrossValidation, run_id: int
) -> DataFrame:
    """Log cross-validation results as a run, write its chart tables and return its summary."""
    run_id_col = F.lit(run_id).cast("long").alias("run_id")
    run_tables = output.write_all(
        test_scores=validation.predictions().select(run_id_col, "*"),
        train_scores=validation.training_scores().select(run_id_col, "*"),
        importances=validation.importances().select(run_id_col, "*"),
    )
    summary = write_report(output, **run_tables, by=RUN_KEYS)
    best_row = read_table(output.spark, output.path("best_fold")).first()
    seconds_per_fold = validation.results.seconds
    output.report(
        seconds_per_fold=seconds_per_fold, best_fold=best_row.fold if best_row else None
    )
    return summary
