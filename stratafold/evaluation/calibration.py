"""Reliability curves: predicted probability versus observed positive rate, in quantile bins.

With a group's ``n`` scores sorted in ascending order, edge ``j`` lies at the zero-based rank
``(n - 1) * j / bins``. A score belongs to the bin of the last edge at or below it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.evaluation.histogram import ScoreHistogram, build_score_histogram
from stratafold.functions.syntax import names, over
from stratafold.operators.summaries import aggregate

# Peak score density of a typical model, relative to a uniform distribution.
_PEAK_DENSITY = 12

# Ranks of a step's lowest and highest rows, and the maximum rank in the group.
_FIRST_RANK = "(n_positive + n_negative - tp - fp)"
_LAST_RANK = f"({_FIRST_RANK} + n_pos + n_neg - 1)"
_MAX_RANK = "(n_positive + n_negative - 1)"


def reliability(histogram: ScoreHistogram, bins: int = 10) -> DataFrame:
    """Return non-empty bins with exact interpolated edges, expanding only cells with an edge."""
    by = histogram.by
    bin_window = over(by, "bin")
    bin_stats = _aggregate_bins(
        histogram.steps(opened=_spans_bin_edge(bins)), by, bins
    ).selectExpr(
        "*",
        f"sum(n_rows) {bin_window} - n_rows AS first_place",
        f"sum(n_rows) {over(by)} - 1 AS top_place",
        f"lag(p_high) {bin_window} AS p_below",
        f"lead(p_low) {bin_window} AS p_above",
    )

    def interpolate_edge(
        edge_index: str, start_rank: str, lower: str, upper: str
    ) -> str:
        """Build SQL for the edge of the bin at ``start_rank``, lying above the previous rank."""
        scaled_rank = f"top_place * ({edge_index})"
        interpolated = (
            f"{lower} + ({upper} - {lower}) * ({scaled_rank} % {bins} / {bins})"
        )
        return f"IF({scaled_rank} >= {bins} * ({start_rank}), {upper}, {interpolated})"

    next_edge = interpolate_edge("bin + 1", "first_place + n_rows", "p_high", "p_above")
    return bin_stats.selectExpr(
        *names(by),
        "bin",
        f"{interpolate_edge('bin', 'first_place', 'p_below', 'p_low')} AS edge_low",
        f"coalesce({next_edge}, p_high) AS edge_high",
        "n_rows",
        "mean_p",
        "positive_share",
    )


def approximate_reliability(
    scores: DataFrame, by: Sequence[str], bins: int = 10, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the bins from whole histogram cells, without shuffling individual rows.

    Each bin starts within ``rank_error * n + 1`` rows of its exact edge, and its statistics are
    exact. This takes a single pass unless scores are tightly clustered.
    """
    last_edge_rank = f"{_bin_at_rank(_LAST_RANK, bins)} * {_MAX_RANK} / {bins}"
    cell_error = f"({last_edge_rank} - {_FIRST_RANK} - 1) / (n_positive + n_negative)"
    initial_cells = math.ceil(_PEAK_DENSITY / rank_error)
    histogram = build_score_histogram(
        scores, by, cell_error, max_load=rank_error, first_cells=initial_cells
    )
    return _aggregate_bins(histogram.cells, by, bins)


def _bin_at_rank(rank: str, bins: int) -> str:
    """Build SQL for the bin at ``rank``. One-row groups get the last bin: ``least`` skips nulls."""
    return f"int(least({bins} * {rank} DIV nullif({_MAX_RANK}, 0), {bins - 1}))"


def _spans_bin_edge(bins: int) -> str:
    return f"{_bin_at_rank(_FIRST_RANK, bins)} < {_bin_at_rank(_LAST_RANK, bins)}"


def _aggregate_bins(steps: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    return aggregate(
        steps.selectExpr("*", f"{_bin_at_rank(_LAST_RANK, bins)} AS bin"),
        [*by, "bin"],
        "min(low) AS p_low",
        "max(high) AS p_high",
        "sum(n_pos + n_neg) AS n_rows",
        "sum(p_sum) / sum(n_pos + n_neg) AS mean_p",
        "sum(n_pos) / sum(n_pos + n_neg) AS positive_share",
    )
