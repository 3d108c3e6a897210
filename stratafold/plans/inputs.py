"""Shared input loaders for the queries, layered from raw tables to derived datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafold.evaluation.histogram import ScoreHistogram, build_score_histogram
from stratafold.evaluation.scores import filter_valid_scores
from stratafold.sources.tables import read_input, read_trip_tables
from stratafold.trips.features import with_features
from stratafold.trips.labels import LabelledTrips, label_card_trips
from stratafold.trips.quality import clean, union_trip_tables
from stratafold.trips.strata import with_strata

RUN_KEYS = ("run_id",)
FOLD_KEYS = ("run_id", "fold")


def load_all_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union all trip tables, conformed to the trip schema."""
    return union_trip_tables(read_trip_tables(spark, data_dir))


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of the main ``trips`` table that pass the quality rules."""
    return clean(read_input(spark, data_dir, "trips"))


def load_stratified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean trips and add the stratum columns."""
    return with_strata(
        load_clean_trips(spark, data_dir), read_input(spark, data_dir, "zones")
    )


def load_trips_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean trips with feature columns, excluding implausible durations."""
    return with_features(load_clean_trips(spark, data_dir))


def load_card_population(spark: SparkSession, data_dir: str) -> LabelledTrips:
    """Load all card trips eligible for training, with features, strata and labels."""
    labelled = label_card_trips(load_trips_with_features(spark, data_dir))
    zones = read_input(spark, data_dir, "zones")
    return LabelledTrips(with_strata(labelled.rows, zones), labelled.tip_cap)


def load_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid held-out predictions for all logged runs."""
    return filter_valid_scores(read_input(spark, data_dir, "test_scores"))


def build_fold_histogram(
    spark: SparkSession, data_dir: str, initial_bins: int | None = None
) -> ScoreHistogram:
    """Build a histogram of held-out scores for each run and fold."""
    return build_score_histogram(
        load_held_out_scores(spark, data_dir), FOLD_KEYS, first_cells=initial_bins
    )


def build_run_histogram(
    spark: SparkSession, data_dir: str, initial_bins: int | None = None
) -> ScoreHistogram:
    """Build a histogram of held-out scores for each run, pooled across folds."""
    return build_score_histogram(
        load_held_out_scores(spark, data_dir), RUN_KEYS, first_cells=initial_bins
    )
