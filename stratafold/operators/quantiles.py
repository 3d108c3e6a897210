"""Quantiles that scale to high-cardinality columns.

Spark's exact ``percentile`` collects every distinct value in one task, and ``percentile_approx``
merges all sketches in one task. This module shuffles only a histogram and iteratively refines the
bucket that contains the target rank. Monetary amounts take a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from stratafold.functions.numeric import ceil_div, is_finite
from stratafold.functions.syntax import double, quoted
from stratafold.operators.summaries import aggregate, create_small_dataframe

# Histogram buckets per pass. The first pass uses a log scale on which this many buckets span a
# factor of e, so each cent gets its own bucket for amounts up to 80.
_NUM_BUCKETS = 8192


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``n`` values from ``low`` to ``high`` that contains the target rank."""

    low: float | None = None
    high: float | None = None
    n: int = 0
    n_above: int = 0
    n_total: int = 0

    def is_within(self, rank_error: float) -> bool:
        """Return whether ``high`` is within the given relative rank error of the target rank."""
        return self.low == self.high or self.n <= rank_error * self.n_total


def nearest_rank_quantile(df: DataFrame, column: str, q: Fraction) -> float | None:
    """Return the smallest value with at least a fraction ``q`` of finite values at or below it."""
    return next(
        bucket.high
        for bucket in _narrow_quantile_range(df, column, q)
        if bucket.is_within(0)
    )


def compute_approximate_caps(
    df: DataFrame, column: str, q: Fraction, rank_errors: Mapping[str, float]
) -> DataFrame:
    """Estimate quantile ``q`` at each accuracy level, with the exact count of values above it."""
    buckets = _narrow_quantile_range(df, column, q)
    bucket, records = next(buckets), []
    for level in sorted(rank_errors, key=rank_errors.get, reverse=True):
        while not bucket.is_within(rank_errors[level]):
            bucket = next(buckets)
        records.append((level, bucket.n_total, bucket.high, bucket.n_above))
    schema = "accuracy_level string, n_values long, cap double, n_above long"
    return create_small_dataframe(df.sparkSession, records, schema)


def _narrow_quantile_range(
    df: DataFrame, column: str, q: Fraction
) -> Iterator[_Bucket]:
    """Yield successively narrower buckets containing quantile ``q``, at one pass per bucket."""
    values_df = df.selectExpr(f"double({quoted(column)}) AS value").filter(
        is_finite("value")
    )
    bucket_id_sql = f"signum(value) * floor(log1p(abs(value)) * {_NUM_BUCKETS})"
    rank_sql = f"greatest({ceil_div(f'{q.numerator} * total', str(q.denominator))}, 1)"
    bucket = _Bucket()
    while True:
        histogram_df = aggregate(
            values_df.selectExpr("value", f"{bucket_id_sql} AS cell"),
            ["cell"],
            "count(1) AS n",
            "min(value) AS low",
            "max(value) AS high",
        )
        row = (
            histogram_df.selectExpr(
                "*",
                "sum(n) OVER (ORDER BY cell) - n AS below",
                "sum(n) OVER () AS total",
            )
            .selectExpr(
                "*", f"{rank_sql} - below AS rank_in_cell", "total - below - n AS above"
            )
            .filter("rank_in_cell BETWEEN 1 AND n")
            .first()
        )
        if row:
            n_total = bucket.n_total or row.total
            bucket = _Bucket(
                row.low, row.high, row.n, bucket.n_above + row.above, n_total
            )
        yield bucket
        low = double(bucket.low)
        high = double(bucket.high)
        values_df = values_df.filter(f"value BETWEEN {low} AND {high}")
        bucket_id_sql = f"floor((value - {low}) / ({high} - {low}) * {_NUM_BUCKETS})"
        rank_sql = f"{row.rank_in_cell}L"
