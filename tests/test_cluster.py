"""Tests for cluster performance and safety: pushdown, broadcast limits and shared directories."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stratafold import cluster
from stratafold.plans import curves, curves_sql, sampling, sampling_sql
from stratafold.plans.ingest import month_subset_scan
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_pushes_down_quality_filters_and_prunes_unused_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(sampling.strata_sizes(spark, tiny_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(fare_amount,0.0)" in pushed_filters
    assert "LessThan(tpep_pickup_datetime,2025-01-01T00:00)" in pushed_filters
    assert "tip_amount" not in read_schema and "store_and_fwd_flag" not in read_schema


def test_pushes_down_month_filter_for_every_schema_variant(spark, tiny_dir, plan_of):
    assert (
        plan_of(month_subset_scan(spark, tiny_dir)).count("In(file_month, [1,2,3])")
        == 3
    )


@pytest.mark.parametrize("prepare", [cluster.dimension, cluster.lookup])
def test_broadcasts_only_tables_within_row_limit(
    spark, settings, monkeypatch, plan_of, prepare
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(cluster, "MAX_DIMENSION_ROWS", 10)
    assert "Broadcast" in plan_of(spark.range(100).join(prepare(spark.range(10)), "id"))
    assert "Broadcast" not in plan_of(
        spark.range(100).join(prepare(spark.range(11)), "id")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (sampling.minimum_size_sample, sampling_sql.MINIMUM_SIZE_SAMPLE),
        (curves.roc_points, curves_sql.ROC_POINTS),
    ],
    ids=["sample", "curve"],
)
def test_results_match_sql_without_broadcast_joins(
    spark, awkward_dir, settings, monkeypatch, plan_of, query, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(cluster, "MAX_DIMENSION_ROWS", 1)
    result = query(spark, awkward_dir)
    assert "Broadcast" not in plan_of(result)
    assert_matches_sql(result, awkward_dir, statement)


def test_temp_dir_is_under_shared_dir_and_removed_on_error(spark):
    with pytest.raises(ConnectionError), cluster.temp_shared_dir(
        spark, "test"
    ) as temp_dir:
        cluster.materialize(spark.range(3), f"{temp_dir}/rows")
        raise ConnectionError
    assert temp_dir.startswith(cluster.get_shared_dir(spark))
    assert not Path(urlparse(temp_dir).path).exists()


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert cluster.run_concurrently(
        spark, [spark.range(n).count for n in (5, 1, 3)]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        cluster.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
