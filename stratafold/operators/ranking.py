"""Exact row numbering within groups that are too large for a single task.

A window partitioned by stratum sorts each stratum in one task. This module instead splits each
group into slices: contiguous ranges of the sort order. A counting pass computes each slice's start
offset, and the slices are then sorted independently. When only a few positions are requested, as
in sampling, slices that contain none of them are pruned before the shuffle.

The input is read more than once, so it must come from a deterministic plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import (
    broadcast_if_small,
    get_skew_threshold,
    get_parallelism,
    checkpoint,
    checkpoint_with_row_ids,
)
from stratafold.functions.syntax import names, over
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate, count_rows

# The initial split targets more than this many slices per group, even on a small cluster.
_MIN_SLICES = 128

# Approximate ratio of largest to mean slice size, due to skew from rush hours and large groups.
_PEAK_TO_MEAN_RATIO = 16

# Maps SQL start and end positions to a SQL condition that [start, end) has a requested position.
PositionPredicate = Callable[[str, str], str]


def every_position(_start: str, _end: str) -> str:
    """Match every row. This is the default :data:`PositionPredicate`."""
    return "true"


@dataclass(frozen=True)
class RowOrder:
    """A sort order (ascending, nulls first) and the key used to split it into slices.

    ``key`` is an integer SQL expression that is non-decreasing when sorted by ``columns``.
    ``key_bits`` is the expected width of its range in bits, and only guides the initial split.
    """

    columns: Sequence[str]
    key: str
    key_bits: int

    def first_cut(self, spark: SparkSession) -> int:
        """Return the initial slice width in key bits, targeting 2-4 slices per group and task."""
        return max(
            self.key_bits - max(2 * get_parallelism(spark), _MIN_SLICES).bit_length(), 0
        )

    def slice_of(self, shift_bits: int) -> Column:
        """Return a row's slice by dropping the key's low ``shift_bits``. Null keys sort first."""
        return F.expr(f"coalesce(shiftright({self.key}, {shift_bits}), {-(2**63)}L)")


@dataclass(frozen=True)
class SliceIndex:
    """Input rows and a checkpointed table with the size and start offset of each slice.

    ``slices`` also has ``group_size``. Columns added to it are propagated to the numbered rows.
    """

    rows: DataFrame
    order: RowOrder
    keys: tuple[str, ...]
    slices: DataFrame
    n_slices: int
    n_rows: int
    largest: int


def index_slices(df: DataFrame, by: Sequence[str], order: RowOrder) -> SliceIndex:
    """Build an index of row counts per group and slice, in one pass that shuffles only counts."""
    sliced_df = df.withColumn(
        "_slice", order.slice_of(order.first_cut(df.sparkSession))
    )
    slice_stats_df = _count_slices(sliced_df, by, "_slice", "count(1)").selectExpr(
        "*", f"sum(_size) {over(by)} AS group_size"
    )
    return _materialize_index(sliced_df, order, ("_slice", *by), slice_stats_df)


def number_rows(
    index: SliceIndex,
    wanted: PositionPredicate = every_position,
    slice_rows: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Return the rows selected by ``wanted``, with their 0-based position in the group as ``pos``.

    Duplicate rows get consecutive positions. Slices are first subdivided to about ``slice_rows``
    rows if they are larger on average. Skewed slices that still exceed ``hot_rows``, such as those
    with many duplicates or a shared timestamp, are range-partitioned by the full sort order.
    """
    hot_rows = hot_rows or get_skew_threshold(index.rows.sparkSession, index.n_rows)
    index = _narrowed(
        index, slice_rows or math.ceil(hot_rows / _PEAK_TO_MEAN_RATIO), wanted
    )
    if index.largest <= hot_rows:
        return _number_slice_rows(index, wanted)

    is_skewed = F.col("_size") > hot_rows
    max_skewed = index.n_rows // hot_rows
    skewed_keys_df = broadcast_if_small(
        index.slices.filter(is_skewed).select(*index.keys), max_skewed
    )
    regular_index = replace(
        index,
        rows=null_safe_join(index.rows, skewed_keys_df, index.keys, "left_anti"),
        slices=index.slices.filter(~is_skewed),
    )
    skewed_index = replace(
        index, rows=null_safe_join(index.rows, skewed_keys_df, index.keys, "left_semi")
    )
    return _number_slice_rows(regular_index, wanted).unionByName(
        _number_skewed_rows(skewed_index, n_tasks=2 * max_skewed, wanted=wanted)
    )


def _count_slices(
    df: DataFrame, parent_keys: Sequence[str], slice_col: str, size: str
) -> DataFrame:
    return aggregate(df, [slice_col, *parent_keys], f"{size} AS _size").selectExpr(
        "*", f"sum(_size) {over(parent_keys, slice_col)} - _size AS _first"
    )


def _materialize_index(
    df: DataFrame, order: RowOrder, keys: tuple[str, ...], slice_stats_df: DataFrame
) -> SliceIndex:
    checkpointed_df = checkpoint_with_row_ids(slice_stats_df, "_slice_id")
    n_slices, n_rows, max_size = checkpointed_df.selectExpr(
        "count(1)", "sum(_size)", "max(_size)"
    ).first()
    return SliceIndex(
        df, order, keys, checkpointed_df, n_slices, n_rows or 0, max_size or 0
    )


def _subdivide_index(
    index: SliceIndex,
    df: DataFrame,
    slice_col: str,
    wanted: PositionPredicate,
    size: str = "count(1)",
) -> SliceIndex:
    """Subdivide the index by ``slice_col``, which must follow the sort order within each slice."""
    parents_df = index.slices.drop("_size", "_slice_id").withColumnRenamed(
        "_first", "_parent_first"
    )
    counts_df = _count_slices(df, index.keys, slice_col, size)
    slice_stats_df = (
        null_safe_join(
            counts_df, broadcast_if_small(parents_df, index.n_slices), index.keys
        )
        .withColumn("_first", F.expr("_parent_first + _first"))
        .drop("_parent_first")
        .filter(wanted("_first", "_first + _size"))
    )
    return _materialize_index(df, index.order, (slice_col, *index.keys), slice_stats_df)


def _narrowed(
    index: SliceIndex, slice_rows: int, wanted: PositionPredicate
) -> SliceIndex:
    """Rebuild the index with narrower slices if the mean slice size exceeds ``slice_rows``."""
    shift_bits = index.order.first_cut(index.rows.sparkSession)
    if shift_bits == 0 or index.n_rows <= index.n_slices * slice_rows:
        return index
    extra_bits = math.ceil(math.log2(index.n_rows / (index.n_slices * slice_rows)))
    df = index.rows.withColumn(
        "_narrow", index.order.slice_of(max(shift_bits - extra_bits, 0))
    )
    return _subdivide_index(index, df, "_narrow", wanted)


def _number_slice_rows(index: SliceIndex, wanted: PositionPredicate) -> DataFrame:
    return _assign_positions(index, wanted, "row_number() {} - 1").filter(
        wanted("pos", "pos + 1")
    )


def _number_skewed_rows(
    index: SliceIndex, n_tasks: int, wanted: PositionPredicate
) -> DataFrame:
    """Number skewed rows by collapsing duplicates into counts and range-partitioning the result.

    The partitions are checkpointed because their boundaries are sampled, and resampling after a
    failure would move them.
    """
    sort_cols = dict.fromkeys([*index.keys, *index.order.columns, *index.rows.columns])
    partitioned_df = (
        count_rows(index.rows, index.rows.columns, "_copies")
        .repartitionByRange(n_tasks, *sort_cols)
        .withColumn("_piece", F.spark_partition_id())
    )
    index = _subdivide_index(
        index, checkpoint(partitioned_df), "_piece", wanted, size="sum(_copies)"
    )
    numbered_df = _assign_positions(index, wanted, "sum(_copies) {} - _copies")

    # Restore duplicates with two explodes, repartitioning in between to spread them across tasks.
    chunks_df = (
        numbered_df.selectExpr(
            "*", "pos + _copies AS _end", "ceil(sqrt(_copies)) AS _run"
        )
        .withColumn("pos", F.expr("explode(sequence(pos, _end - 1, _run))"))
        .withColumn("_end", F.expr("least(pos + _run, _end)"))
        .filter(wanted("pos", "_end"))
    )
    return (
        chunks_df.repartition(n_tasks, "pos")
        .withColumn("pos", F.expr("explode(sequence(pos, _end - 1))"))
        .filter(wanted("pos", "pos + 1"))
        .drop("_copies", "_end", "_run")
    )


def _assign_positions(
    index: SliceIndex, wanted: PositionPredicate, offset_template: str
) -> DataFrame:
    """Return the rows of the slices selected by ``wanted``, with ``pos`` added.

    ``offset_template`` is SQL for a row's offset in its slice, with ``{}`` for the window clause.
    """
    slice_stats_df = index.slices.filter(wanted("_first", "_first + _size")).drop(
        "_size"
    )
    order_and_frame_sql = (
        f"{', '.join(names(index.order.columns))} ROWS UNBOUNDED PRECEDING"
    )
    window = over(["_slice_id"], order_and_frame_sql)
    return (
        null_safe_join(
            index.rows, broadcast_if_small(slice_stats_df, index.n_slices), index.keys
        )
        .selectExpr("*", f"_first + {offset_template.format(window)} AS pos")
        .drop("_slice", "_narrow", "_piece", "_slice_id", "_first")
    )
