"""Gaussian kernel density estimation (KDE) on a uniform grid, with Scott's bandwidth rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.cluster import lookup
from stratafold.functions.numeric import is_finite
from stratafold.functions.syntax import double, names, over, quoted
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate

# Values are averaged in bins 1/40 of a bandwidth wide, and kernels are truncated at 10 bandwidths.
# For up to 10^13 rows, the combined error is under 0.6% of the peak density.
_CELLS_PER_BANDWIDTH = 40
_KERNEL_CUTOFF = 10


def binned_density(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    points: int = 200,
    margin: int = 3,
    weight: str = "1",
) -> DataFrame:
    """Estimate each group's density over its range, padded by ``margin`` bandwidths on each side.

    Kernels are summed over a histogram, so this scales to groups of any size. Groups with a single
    distinct value have no density and are excluded. ``weight`` is a SQL expression for each row's
    frequency weight.
    """
    values_df = _select_finite_values(rows, by, column, weight)
    grid_params_df = lookup(
        _compute_group_stats(values_df, by)
        .filter("low < high AND bandwidth > 0")
        .selectExpr(
            *names(by),
            "n_rows",
            "bandwidth",
            f"low - {margin} * bandwidth AS origin",
            f"(high - low + {2 * margin} * bandwidth) / {points - 1} AS pitch",
        )
    )
    # Positions below are measured in bandwidths from the grid origin. The minimum is centered in
    # its bin, because on a bin edge floating-point error would decide which bin it falls into.
    histogram_df = aggregate(
        null_safe_join(values_df, grid_params_df, by)
        .selectExpr(
            "*", "pitch / bandwidth AS step", "(value - origin) / bandwidth AS z"
        )
        .selectExpr("*", f"floor(z * {_CELLS_PER_BANDWIDTH} + 0.5D) AS cell"),
        [*by, "step", "cell"],
        "sum(_weight) AS n",
        "sum(_weight * z) / sum(_weight) AS z",
    )
    points_within_cutoff_sql = (
        f"sequence(int(greatest(floor((z - {_KERNEL_CUTOFF}) / step), 0)), "
        f"int(least(ceil((z + {_KERNEL_CUTOFF}) / step), {points - 1})))"
    )
    kernel_sums_df = aggregate(
        histogram_df.selectExpr("*", f"explode({points_within_cutoff_sql}) AS i"),
        [*by, "i"],
        f"sum(n * {_gaussian_kernel_sql('i * step - z')}) AS mass",
    )
    grid_df = grid_params_df.selectExpr("*", f"explode(sequence(0, {points - 1})) AS i")
    return null_safe_join(grid_df, kernel_sums_df, [*by, "i"], "left").selectExpr(
        *names(by),
        "i",
        "n_rows",
        "bandwidth",
        "origin + i * pitch AS x",
        "coalesce(mass, 0) / (n_rows * bandwidth) AS density",
    )


def compute_exact_density(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    points: int = 100,
    min_span: float = 1e-9,
) -> DataFrame:
    """Compute an unbinned KDE between each group's minimum and maximum.

    Intended for small groups, such as one value per fold. Groups whose range is at most
    ``min_span`` are excluded.
    """
    window = over(by)
    kernels_df = (
        _select_finite_values(rows, by, column)
        .selectExpr(
            "*",
            f"min(value) {window} AS low",
            f"max(value) {window} AS high",
            _bandwidth_sql(f"stddev_samp(value) {window}", f"count(1) {window}"),
        )
        .filter(f"high - low > {double(min_span)}")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS i")
        .selectExpr("*", f"low + (high - low) * i / {points - 1} AS x")
    )
    kernel_sql = f"{_gaussian_kernel_sql('(x - value) / bandwidth')} / bandwidth"
    return aggregate(kernels_df, [*by, "i", "x"], f"avg({kernel_sql}) AS density")


def _select_finite_values(
    rows: DataFrame, by: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    value_sql = f"double({quoted(column)}) AS value"
    return rows.selectExpr(*names(by), value_sql, f"{weight} AS _weight").filter(
        is_finite("value")
    )


def _compute_group_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's weighted row count, bandwidth and range.

    Spark's variance is numerically stable for tightly clustered values but does not support
    weights, so it is computed per distinct weight and the partial results are merged.
    """
    partial_stats_df = aggregate(
        values_df,
        [*by, "_weight"],
        "sum(_weight) AS n",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
        "min(value) AS low",
        "max(value) AS high",
    ).selectExpr("*", f"mean - sum(n * mean) {over(by)} / sum(n) {over(by)} AS shift")
    stddev_sql = "sqrt(try_divide(sum(n * (variance + shift * shift)), sum(n) - 1))"
    agg_exprs = ("sum(n) AS n_rows", "min(low) AS low", "max(high) AS high")
    return aggregate(
        partial_stats_df, by, *agg_exprs, _bandwidth_sql(stddev_sql, "sum(n)")
    )


def _bandwidth_sql(stddev: str, n_rows: str) -> str:
    return f"{stddev} * pow({n_rows}, -0.2D) AS bandwidth"


def _gaussian_kernel_sql(distance: str) -> str:
    return f"exp(-({distance}) * ({distance}) / 2) / sqrt(2 * pi())"
