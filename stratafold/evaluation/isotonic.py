"""Isotonic regression: fit a non-decreasing step function from scores to observed positive rates.

Adjacent violators can be pooled in any order. Each histogram cell is pooled independently, which
leaves few blocks, and these are merged over successively larger cell ranges up to the whole group.
Spark ML's ``IsotonicRegression`` fits one group at a time and finishes on a single machine.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stratafold.cluster import broadcast_if_small
from stratafold.evaluation import pooling
from stratafold.evaluation.histogram import ScoreHistogram
from stratafold.functions.syntax import names, over

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pooling)


def fit_isotonic_blocks(histogram: ScoreHistogram, fan_in: int = 16_384) -> DataFrame:
    """Fit each group's blocks of constant ``calibrated`` probability.

    Blocks are numbered from 1 by ascending score. Each merge combines the blocks of at most
    ``fan_in`` cell ranges from the previous level.
    """
    cells, by = histogram.cells, histogram.by
    count_exprs = ("n_pos + n_neg AS n_rows", "n_pos")
    scores = histogram.distinct_scores(cells.filter("low < high"))
    multi_score_blocks = _pool_partitions(
        scores.selectExpr("cell AS part", "p AS low", "p AS high", *count_exprs)
    )
    single_score_blocks = cells.filter("low = high").selectExpr(
        "cell", "low", "high", *count_exprs
    )
    blocks = multi_score_blocks.unionByName(single_score_blocks)

    # Each range is identified by its minimum cell ID, which is the join key for the next level.
    range_size = 1
    while range_size < histogram.n_cells:
        range_size *= fan_in
        cell_ranges = cells.selectExpr(
            "*", f"cell_no DIV {range_size} AS stretch"
        ).selectExpr("cell", f"min(cell) {over([*by, 'stretch'])} AS part")
        assigned_blocks = blocks.join(
            broadcast_if_small(cell_ranges, histogram.n_cells), "cell"
        )
        blocks = _pool_partitions(assigned_blocks.repartition("part"))

    cell_groups = broadcast_if_small(cells.select("cell", *by), histogram.n_cells)
    return blocks.join(cell_groups, "cell").selectExpr(
        *names(by),
        f"row_number() {over(by, 'low')} AS block",
        "low AS p_low",
        "high AS p_high",
        "n_rows",
        "n_pos AS n_positive",
        "n_pos / n_rows AS calibrated",
    )


def _pool_partitions(blocks: DataFrame) -> DataFrame:
    """Pool adjacent violators per ``part``. The input must already be partitioned by ``part``."""
    return (
        blocks.select("part", "low", "high", "n_rows", "n_pos")
        .sortWithinPartitions("part", "low")
        .mapInArrow(pooling.pool_parts, pooling.BLOCK_SCHEMA)
        .withColumnRenamed("part", "cell")
    )
