"""Connected components for distributed edge DataFrames and small in-memory graphs."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import materialize
from stratafold.llm.frames import prepare_for_skew_join


def connected_components(edges_df: DataFrame, temp_dir: str) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges with ``root < node``.

    Alternates the large-star and small-star operations of Kiveris et al. (2014) until every
    component is a star, which takes a logarithmic number of iterations. Both use a partially
    aggregated minimum and a join, so no task has to hold all neighbours of a high-degree node.
    Each iteration is materialized under ``temp_dir``.
    """
    for step in itertools.count():
        edges_df = materialize(
            _small_star(_large_star(edges_df)).distinct(), f"{temp_dir}/stars-{step}"
        )
        if _is_star_forest(edges_df):
            return edges_df


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a small graph with nodes 0, 1, ..."""
    roots = np.arange(n_nodes)
    while not np.array_equal(a := roots[left], b := roots[right]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_roots_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = edges_df.join(prepare_for_skew_join(min_roots_df), "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    return edges_df.join(prepare_for_skew_join(min_roots_df), "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        F.count("*").alias("n"), F.max("is_leaf").alias("leaf")
    )
    return degrees_df.filter("leaf AND n > 1").count() == 0
