"""Stratified systematic sampling: sample size, quota allocation, selection and diagnostics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import checkpoint
from stratafold.functions.numeric import ceil_div
from stratafold.functions.syntax import double, names, quoted
from stratafold.operators.joins import null_safe_join
from stratafold.operators.ranking import RowOrder, index_slices, number_rows
from stratafold.operators.summaries import aggregate, count_rows

# At or above this population-to-sample ratio, a second counting pass is cheaper than a full sort.
_SPARSE_SAMPLE_THRESHOLD = 64


@dataclass(frozen=True)
class Precision:
    """Required precision for a proportion: by default a 1% margin of error at 95% confidence."""

    z: Fraction = Fraction("1.96")
    proportion: Fraction = Fraction("0.5")
    margin: Fraction = Fraction("0.01")

    @property
    def n0(self) -> Fraction:
        """Cochran's sample size for an infinite population."""
        return self.z**2 * self.proportion * (1 - self.proportion) / self.margin**2

    def minimum_size_of(self, population: int) -> int:
        """Return Cochran's sample size with the finite population correction applied."""
        return (
            math.ceil(self.n0 * population / (population + self.n0 - 1))
            if population
            else 0
        )

    def minimum_size(self, population: str) -> str:
        """Return the SQL equivalent of :meth:`minimum_size_of`, also using exact arithmetic."""
        size_sql = f"CAST({population} AS DECIMAL(20, 0))"
        numer = self.n0.numerator
        denom = self.n0.denominator
        corrected_sql = ceil_div(
            f"{numer} * {size_sql}", f"{denom} * {size_sql} + {numer - denom}"
        )
        return f"IF({population} = 0, 0L, {corrected_sql})"


@dataclass(frozen=True)
class SampleDesign:
    """Configuration for a stratified systematic sample.

    ``size`` is a row count, or a :class:`Precision` to derive it from the population size.
    Allocation is proportional, with a minimum of ``floor`` rows per stratum. An integer sampling
    interval from a seeded start can leave the end of a stratum unsampled; ``fractional_step``
    spreads the sample over the whole stratum.
    """

    size: int | Precision = 80_000
    floor: int = 200
    seed: int = 42
    fractional_step: bool = False

    def __post_init__(self) -> None:
        if self.nominal_size < 1 or self.floor < 0:
            raise ValueError("a sample needs a positive size and a floor of at least 0")

    @property
    def nominal_size(self) -> int:
        """The sample size for a very large population, before per-stratum minimums."""
        return (
            math.ceil(self.size.n0) if isinstance(self.size, Precision) else self.size
        )

    def target(self, population: str) -> str:
        """Return SQL for the total sample size to allocate across strata."""
        if isinstance(self.size, Precision):
            return self.size.minimum_size(population)
        return f"{self.size}L"

    def drawn_before(self, position: str) -> str:
        """Return SQL for the number of sampled rows before a 0-based position in a stratum."""
        if self.fractional_step:
            return ceil_div(
                f"2 * quota * ({position}) - n_population", "2 * n_population"
            )
        return f"least(quota, {ceil_div(f'{position} - start_pos', 'step_size')})"

    def draws_between(self, start: str, end: str) -> str:
        """Return a SQL predicate that is true when ``[start, end)`` contains a sampled row."""
        return f"{self.drawn_before(end)} > {self.drawn_before(start)}"


@dataclass(frozen=True)
class Sample:
    """The sampled ``rows``, with ``pos`` and ``weight``, and each stratum's population size."""

    rows: DataFrame
    strata: DataFrame
    n_population: int


def compute_stratum_sizes(df: DataFrame) -> DataFrame:
    """Count rows per ``stratum`` as ``n_population``, and across all strata as ``n_total``."""
    return count_rows(df, ["stratum"], "n_population").selectExpr(
        "*", "sum(n_population) OVER () AS n_total"
    )


def compute_sample_size(
    population_df: DataFrame, precision: Precision, n_working: int
) -> DataFrame:
    """Return one row comparing the minimum required sample size with the size actually used."""
    return population_df.selectExpr("count(1) AS n_population").selectExpr(
        "n_population",
        f"{double(float(precision.n0))} AS n0",
        f"{precision.minimum_size('n_population')} AS n_min",
        f"{n_working}L AS n_working",
        f"try_divide(least({n_working}L, n_population), n_population) AS sampling_rate",
    )


def with_quotas(sizes_df: DataFrame, design: SampleDesign) -> DataFrame:
    """Add ``target``, ``quota``, ``floor_used``, ``step_size`` and ``start_pos`` to stratum sizes.

    The start position is a hash of the stratum name and the seed, so strata are independent.
    """
    allocation_sql = ceil_div(
        "CAST(target AS DECIMAL(18, 0)) * n_population", "n_total"
    )
    digest_sql = f"md5(concat_ws('|', stratum, '{design.seed}'))"
    return (
        sizes_df.selectExpr("*", f"{design.target('n_total')} AS target")
        .selectExpr(
            "*",
            f"least(n_population, greatest({design.floor}, {allocation_sql})) AS quota",
            f"{allocation_sql} < {design.floor} AS floor_used",
        )
        .selectExpr("*", "n_population DIV quota AS step_size")
        .selectExpr(
            "*",
            f"CAST(conv(left({digest_sql}, 8), 16, 10) AS BIGINT) % step_size AS start_pos",
        )
    )


def compute_neyman_quotas(
    df: DataFrame, measure: str, design: SampleDesign
) -> DataFrame:
    """Compare proportional and Neyman allocation, which favours strata where ``measure`` varies.

    Both use the same total sample size. Neyman allocation starts each stratum at the floor and
    greedily assigns each remaining row where it reduces the variance most, which gives the exact
    integer optimum (Wright, 2017). Every output row also includes the standard error of the
    overall mean under each allocation.
    """
    strata_df = aggregate(
        df,
        ["stratum"],
        "count(1) AS n_population",
        f"coalesce(stddev_samp({quoted(measure)}), 0) AS std",
    ).selectExpr(
        "*",
        "sum(n_population) OVER () AS n_total",
        f"least(n_population, {max(design.floor, 1)}) AS n_least",
    )
    quotas_df = checkpoint(with_quotas(strata_df, design))
    n_remaining = quotas_df.selectExpr("sum(quota - n_least)").first()[0] or 0
    sizes_sql = f"sequence(n_least, least(n_population, n_least + {n_remaining}))"
    candidates_df = quotas_df.selectExpr("*", f"explode({sizes_sql}) AS size").filter(
        "size > n_least"
    )
    priority = F.expr("n_population * std / sqrt(size * (size - 1))")
    selected_df = candidates_df.orderBy(
        priority.desc(), F.expr("size / n_population"), "stratum"
    ).limit(n_remaining)

    def standard_error_sql(quota: str) -> str:
        variance_sql = (
            f"pow(n_population / n_total * std, 2) * (1 / {quota} - 1 / n_population)"
        )
        return f"sqrt(sum({variance_sql}) OVER ())"

    return (
        null_safe_join(
            quotas_df,
            count_rows(selected_df, ["stratum"], "n_more"),
            ["stratum"],
            "left",
        )
        .selectExpr("*", "n_least + coalesce(n_more, 0) AS neyman")
        .selectExpr(
            "stratum",
            "n_population",
            "std",
            "quota AS proportional_quota",
            "neyman AS neyman_quota",
            f"{standard_error_sql('quota')} AS proportional_error",
            f"{standard_error_sql('neyman')} AS neyman_error",
        )
    )


def draw(
    df: DataFrame, order: RowOrder, design: SampleDesign = SampleDesign()
) -> Sample:
    """Draw a systematic sample, filling each ``stratum``'s quota at even intervals of ``order``.

    Only slices that contain a sampled position are shuffled. For a sparse sample, slices are
    subdivided to a size that balances the cost of counting slices against that of sorting rows.
    """
    index = index_slices(df, ["stratum"], order)
    sizes_df = index.slices.withColumnRenamed("group_size", "n_population").selectExpr(
        "*", f"{index.n_rows}L AS n_total"
    )
    quotas_df = with_quotas(sizes_df, design).drop("n_total", "target", "floor_used")
    interval = index.n_rows // design.nominal_size
    sample_df = number_rows(
        replace(index, slices=quotas_df),
        wanted=design.draws_between,
        slice_rows=(
            math.isqrt(interval) if interval >= _SPARSE_SAMPLE_THRESHOLD else None
        ),
    )
    return Sample(
        rows=sample_df.selectExpr(
            *names(df.columns), "pos", "n_population / quota AS weight"
        ),
        strata=sizes_df.select("stratum", "n_population").distinct(),
        n_population=index.n_rows,
    )


def representativeness(strata_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Compare each stratum's population and sample shares, and report the largest difference."""
    return (
        null_safe_join(
            strata_df,
            count_rows(sample_df, ["stratum"], "n_sample"),
            ["stratum"],
            "left",
        )
        .selectExpr("stratum", "n_population", "coalesce(n_sample, 0) AS n_sample")
        .selectExpr(
            "*",
            "n_population / sum(n_population) OVER () AS share_population",
            "try_divide(n_sample, sum(n_sample) OVER ()) AS share_sample",
        )
        .selectExpr("*", "abs(share_population - share_sample) AS abs_err")
        .selectExpr("*", "max(abs_err) OVER () AS max_abs_err")
    )


def unpivot_stratum_shares(quotas_df: DataFrame) -> DataFrame:
    """Unpivot stratum sizes and quotas to long format, with population and sample shares."""
    return (
        quotas_df.selectExpr("stratum", "n_population AS population", "quota AS sample")
        .unpivot("stratum", ["population", "sample"], "origin", "n_rows")
        .selectExpr("*", "n_rows / sum(n_rows) OVER (PARTITION BY origin) AS share")
    )


def compute_period_coverage(
    df: DataFrame, period_col: str, design: SampleDesign = SampleDesign()
) -> DataFrame:
    """Compute how many rows the design samples from each period of each stratum.

    ``period_col`` must be non-decreasing in the sampling order. Each period's position range can
    then be derived from counts, without sorting the input rows.
    """
    periods_df = count_rows(df, ["stratum", period_col], "n_period").selectExpr(
        "*",
        f"sum(n_period) OVER (PARTITION BY stratum ORDER BY {quoted(period_col)}) AS period_end",
        "sum(n_period) OVER (PARTITION BY stratum) AS n_population",
        "sum(n_period) OVER () AS n_total",
    )
    n_sample_sql = f"{design.drawn_before('period_end')} - {design.drawn_before('period_end - n_period')}"
    return (
        with_quotas(periods_df, design)
        .selectExpr(
            "stratum",
            quoted(period_col),
            "n_period AS n_population",
            f"{n_sample_sql} AS n_sample",
        )
        .selectExpr("*", "n_sample / n_population AS sampling_rate")
    )


def compute_estimation_error(
    population_df: DataFrame, sample_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare each measure's population mean with its unweighted and weighted sample means.

    ``rel_error`` is the relative error of the weighted mean.
    """
    wide_means_df = population_df.agg(*(F.avg(name).alias(name) for name in measures))
    population_means_df = wide_means_df.unpivot(
        [], list(measures), "measure", "population_mean"
    )
    estimates_df = aggregate(
        sample_df.unpivot("weight", list(measures), "measure", "value").filter(
            "value IS NOT NULL"
        ),
        ["measure"],
        "avg(value) AS sample_mean",
        "sum(weight * value) / sum(weight) AS weighted_mean",
    )
    return population_means_df.join(estimates_df, "measure").selectExpr(
        "*", "try_divide(weighted_mean, population_mean) - 1 AS rel_error"
    )
