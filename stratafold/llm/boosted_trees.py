"""Gradient-boosted trees trained with Spark ML and compiled to SQL for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import checkpoint, temp_shared_dir
from stratafold.functions.syntax import double, names


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree classifier."""

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 5
    seed: int = 42

    def fit(self, train_df: DataFrame, features: Sequence[str], label: str) -> str:
        """Train on ``features`` and return SQL for the probability that the binary ``label`` is 1.

        For single-class input the expression is that class, and for empty input it is 0.
        ``train_df`` should be a bounded sample. Each level of each tree takes a pass dominated by
        scheduling overhead, so the rows are sorted into a single partition. This also makes the
        model independent of the cluster configuration.
        """
        columns = names([*features, label])
        df = checkpoint(
            train_df.select(*columns).repartition(1).sortWithinPartitions(*columns)
        )
        classes = [row[0] for row in df.select(columns[-1]).distinct().collect()]
        if len(classes) < 2:
            return double(max(classes, default=0))
        model = GBTClassifier(
            labelCol=label,
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                df
            )
        )
        margin = _build_margin_sql(train_df.sparkSession, model, columns)
        return f"1 / (1 + exp(-2 * ({margin})))"


def _build_margin_sql(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> str:
    """Build the weighted sum of the trees as nested SQL ``IF``s, from the saved model's nodes."""
    with temp_shared_dir(spark, "trees") as temp_dir:
        model.save(f"{temp_dir}/model")
        node_rows = spark.read.parquet(f"{temp_dir}/model/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    weights = model.treeWeights

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return double(weights[tree_id] * node.prediction)
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left = node_to_sql(tree_id, node.leftChild)
        right = node_to_sql(tree_id, node.rightChild)
        return f"IF({features[feature]} <= {double(threshold)}, {left}, {right})"

    return " + ".join(node_to_sql(tree_id, 0) for tree_id in range(len(weights)))
