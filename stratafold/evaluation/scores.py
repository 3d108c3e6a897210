"""Which logged predictions can be evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NaN sorts above 1, so the range test drops it too.
IS_VALID_SCORE = "y IN (0, 1) AND yhat IN (0, 1) AND p >= 0 AND p <= 1"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """The rows whose classes are 0 or 1 and whose score is a probability."""
    return scores.filter(IS_VALID_SCORE)


def union_test_and_train(test_scores: DataFrame, train_scores: DataFrame) -> DataFrame:
    """Held-out and training scores in one table, told apart by ``held_out``."""
    return test_scores.withColumn("held_out", F.lit(True)).unionByName(
        train_scores.withColumn("held_out", F.lit(False)), allowMissingColumns=True
    )
