"""Tests for the random forest jobs, using held-out accuracy and recomputed metrics."""

import math
from dataclasses import replace
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from stratafold.cluster import get_shared_dir
from stratafold.models.encoding import FeatureSpec
from stratafold.plans import inputs
from stratafold.plans.features import supervised_population
from stratafold.plans.folds import fold_balance
from stratafold.sources.versions import read_table
from stratafold.trips.tip_model import TIP_FEATURES, TIP_FOREST
from tests.compare import assert_same_rows

# For tests that check job logic rather than model quality.
SMALL_FOREST = replace(TIP_FOREST, trees=5, depth=3)


@pytest.fixture(scope="module")
def awkward_trips(spark, awkward_dir):
    return supervised_population(spark, awkward_dir).toPandas()


@pytest.fixture(scope="module")
def awkward_fold_sizes(spark, awkward_dir):
    return dict(fold_balance(spark, awkward_dir).select("fold", "n_test").collect())


def test_encoding_matches_spark_ml(spark, awkward_dir):
    trips = supervised_population(spark, awkward_dir)
    categorical_cols = TIP_FEATURES.categorical
    index_cols = ["code_1", "code_2"]
    one_hot_cols = ["slots_1", "slots_2"]
    feature_cols = [*TIP_FEATURES.numeric, *one_hot_cols]
    stages = [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=feature_cols, outputCol="vector", handleInvalid="skip"
        ),
    ]
    assembled = Pipeline(stages=stages).fit(trips).transform(trips)
    expected = assembled.select(vector_to_array("vector").alias("features"))
    encoded = TIP_FEATURES.learn(trips).apply(trips).select("features")
    assert_same_rows(encoded.toArrow().to_pandas(), expected.toArrow().to_pandas())


def test_rejects_column_exceeding_max_labels(spark):
    with pytest.raises(ValueError, match="more than 1000 labels"):
        FeatureSpec((), ("name",)).learn(spark.range(1001).toDF("name"))
    higher_limit_spec = FeatureSpec((), ("name",), max_labels=1001)
    assert len(higher_limit_spec.learn(spark.range(1001).toDF("name")).slots) == 1001
