"""Check per-group row numbering and systematic sampling against a pandas sort."""

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratafold.operators.ranking import RowOrder, index_slices, number_rows
from stratafold.operators.sampling import Precision, SampleDesign, draw
from tests.compare import assert_same_rows

ORDER = RowOrder(["moment", "detail"], key="moment", key_bits=20)


@pytest.fixture(scope="module")
def rows():
    """Build skewed data: a third of the rows are identical, and many more share their sort key."""
    rng = np.random.default_rng(1)
    sort_keys = np.r_[rng.integers(-20_000, 20_000, 3000), np.full(3000, 777)].astype(
        object
    )
    sort_keys[:20] = None
    return pd.DataFrame(
        {
            "stratum": np.r_[
                rng.choice(["a", "b", "c"], 3000, p=[0.7, 0.29, 0.01]), ["a"] * 3000
            ],
            "moment": pd.array(sort_keys, "Int64"),
            "detail": np.r_[rng.random(4000), np.full(2000, 0.5)],
        }
    )


def _create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows)).repartition(16)


def _rank_with_pandas(rows):
    ordered = rows.sort_values(["moment", "detail"], na_position="first")
    return ordered.assign(pos=ordered.groupby("stratum").cumcount()).astype(
        {"moment": float}
    )


@pytest.mark.parametrize(
    "limits", [{}, {"slice_rows": 5}, {"hot_rows": 200}, {"hot_rows": 40}]
)
def test_row_numbers_match_pandas_sort(spark, rows, limits):
    numbered_df = number_rows(
        index_slices(_create_df(spark, rows), ["stratum"], ORDER), **limits
    )
    assert_same_rows(
        numbered_df.select(*rows.columns, "pos").toPandas(), _rank_with_pandas(rows)
    )


def test_skewed_duplicates_are_spread_across_partitions(spark, rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    single_partition_df = _create_df(spark, rows).coalesce(1)
    numbered_df = number_rows(
        index_slices(single_partition_df, ["stratum"], ORDER), hot_rows=200
    )
    result = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result[result.detail == 0.5].task.value_counts().max() < 300


@pytest.mark.parametrize("size", [40, 2500, 10_000])
@pytest.mark.parametrize("fractional_step", [False, True])
def test_sample_selects_expected_positions(spark, rows, size, fractional_step):
    design = SampleDesign(size, floor=5, seed=9, fractional_step=fractional_step)
    expected = []
    for stratum, stratum_rows in _rank_with_pandas(rows).groupby("stratum"):
        n = len(stratum_rows)
        quota = min(n, max(5, math.ceil(size * n / len(rows))))
        start = int(hashlib.md5(f"{stratum}|9".encode()).hexdigest()[:8], 16) % (
            n // quota
        )
        j = np.arange(quota)
        positions = (
            (2 * j + 1) * n // (2 * quota)
            if fractional_step
            else start + j * (n // quota)
        )
        expected.append(stratum_rows.iloc[positions].assign(weight=n / quota))
    sample = draw(_create_df(spark, rows), ORDER, design).rows.toPandas()
    assert_same_rows(sample.astype({"moment": float}), pd.concat(expected))


@pytest.mark.parametrize(
    ("population", "size"),
    [(0, 0), (1, 1), (1000, 906), (39_263_800, 9602), (10**15, 9604)],
)
def test_minimum_sample_size(spark, population, size):
    assert Precision().minimum_size_of(population) == size
    assert (
        spark.sql(f"SELECT {Precision().minimum_size(f'{population}L')}").first()[0]
        == size
    )


def test_sample_requires_positive_size():
    with pytest.raises(ValueError, match="positive size"):
        SampleDesign(size=0)
