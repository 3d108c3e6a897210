"""Tests for fold assignment and audits of logged folds."""

import math
from dataclasses import replace

import pytest

from stratafold.operators.folds import (
    FoldDesign,
    FoldError,
    assign_folds,
    inner_fold_sql,
    verify_folds,
)
from stratafold.plans import runs, runs_sql
from stratafold.plans.folds import fold_copy_leakage, learning_subsets, stratified_folds
from stratafold.plans.inputs import load_card_population
from stratafold.sources import versions
from stratafold.trips.columns import PICKUP, TRIP_KEY_COLUMNS
from stratafold.trips.tip_model import TIP_FOLDS
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

COLUMNS = [*TRIP_KEY_COLUMNS, "stratum", "high_tip"]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_folds_match_hash_ordered_window(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    window_spec = f"PARTITION BY stratum, high_tip ORDER BY xxhash64({', '.join(TRIP_KEY_COLUMNS)}, 42)"
    expected = load_card_population(spark, data_dir).rows.selectExpr(
        *COLUMNS, f"row_number() OVER ({window_spec}) % 5 AS fold"
    )
    assert_same_rows(stratified_folds(spark, data_dir).toPandas(), expected.toPandas())


def test_folds_depend_on_seed_but_not_input_order(spark, awkward_dir):
    trips = load_card_population(spark, awkward_dir).rows

    def collect_folds(df, design):
        return assign_folds(df, design).rows.toPandas()

    baseline = collect_folds(trips, TIP_FOLDS)
    assert_same_rows(
        collect_folds(trips.repartition(7).sortWithinPartitions("extra"), TIP_FOLDS),
        baseline,
    )
    unique_trips = baseline.drop_duplicates(list(TRIP_KEY_COLUMNS), keep=False)
    joined = unique_trips.merge(
        collect_folds(trips, replace(TIP_FOLDS, seed=43)), on=list(TRIP_KEY_COLUMNS)
    )
    assert 0.1 < (joined.fold_x == joined.fold_y).mean() < 0.3


def test_too_few_rows_fail_and_publish_nothing(spark, tmp_path):
    tables = made_up.make_edge_case_tables() | {
        "trips": made_up.table("trips", [made_up.make_trip()] * 3)
    }
    with pytest.raises(FoldError, match="expected folds 0 to 4"):
        stratified_folds(
            spark, made_up.write_tables(tmp_path, tables), f"{tmp_path}/out"
        )
    assert versions.current_version(spark, f"{tmp_path}/out/folds") is None


def test_missing_row_fails_verification(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS y")
    folds = assign_folds(df, FoldDesign(balance=("y",), identity=("id",)))
    assert verify_folds(folds) == dict.fromkeys(range(5), 8)
    with pytest.raises(FoldError, match="39 of 40"):
        verify_folds(replace(folds, rows=folds.rows.filter("id <> 7")))


@pytest.mark.parametrize("outer", range(5))
def test_inner_folds_assign_training_rows_round_robin(spark, outer):
    train_df = (
        spark.range(1, 50).toDF("turn").filter(f"turn % 5 <> {outer}").orderBy("turn")
    )
    inner_folds = [
        row[0]
        for row in train_df.selectExpr(inner_fold_sql(outer, k=5, inner_k=3)).collect()
    ]
    assert inner_folds == [
        row_number % 3 for row_number in range(1, len(inner_folds) + 1)
    ]


def test_learning_subsets_are_random_samples_of_training_folds(spark, small_dir):
    subsets = learning_subsets(spark, small_dir).toPandas()
    train_df = (
        stratified_folds(spark, small_dir).filter("fold <> 0").drop("stratum", "fold")
    )
    assert_same_rows(subsets.drop(columns="from_pct"), train_df.toPandas())
    assert_same_rows(subsets, learning_subsets(spark, small_dir).toPandas())
    for group_key in (
        subsets.high_tip,
        subsets.fare_amount > 15,
        subsets[PICKUP].dt.quarter,
    ):
        for _, rows in subsets.groupby(group_key):
            for fraction in (0.2, 0.4, 0.6, 0.8, 1.0):
                deviation = (rows.from_pct <= 100 * fraction).sum() - len(
                    rows
                ) * fraction
                assert abs(deviation) <= 5 * math.sqrt(
                    len(rows) * fraction * (1 - fraction)
                )


def test_counts_duplicates_across_folds(spark, awkward_dir):
    rows = stratified_folds(spark, awkward_dir).toPandas()
    is_leaked = (
        rows.groupby(list(TRIP_KEY_COLUMNS), dropna=False).fold.transform("nunique") > 1
    )
    expected = is_leaked.groupby(rows.fold).agg(
        n_rows="size", n_with_twin="sum", pct_with_twin="mean"
    )
    expected.pct_with_twin *= 100
    assert_same_rows(
        fold_copy_leakage(spark, awkward_dir).toPandas(), expected.reset_index()
    )


def test_audits_handle_arbitrary_fold_ids(spark, tmp_path):
    fold_ids = [-(2**31), -1, 0, 1, 63, 64, 500, 2**31 - 1]

    def make_scores(divisor):
        rows = [
            {
                "run_id": n % 2,
                "fold": fold_ids[n * n // divisor % 8],
                "example_id": n % 23,
            }
            for n in range(60)
        ]
        return made_up.table("test_scores", rows)

    tables = made_up.make_edge_case_tables() | {
        "test_scores": make_scores(7),
        "train_scores": make_scores(3),
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    check = runs.fold_partition_check(spark, data_dir)
    audit = runs.fold_leak_audit(spark, data_dir)
    assert_matches_sql(check, data_dir, runs_sql.FOLD_PARTITION_CHECK)
    assert_matches_sql(audit, data_dir, runs_sql.FOLD_LEAK_AUDIT)
