"""Deterministic stratified k-fold assignment and fold diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.functions.numeric import rounded_ratio
from stratafold.functions.syntax import names, quoted
from stratafold.operators.joins import null_safe_join
from stratafold.operators.ranking import RowOrder, index_slices, number_rows
from stratafold.operators.summaries import aggregate, count_rows, aggregate_to_rows


class FoldError(ValueError):
    """Raised when an assignment does not partition the population into the expected folds."""


@dataclass(frozen=True)
class FoldDesign:
    """Configuration for ``k`` folds stratified by the ``balance`` columns.

    Each combination of ``balance`` values is a cell. Rows within a cell are ordered
    pseudo-randomly by a hash of their ``identity`` columns and the seed.
    """

    balance: tuple[str, ...]
    identity: tuple[str, ...]
    k: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError("cross-validation needs at least two folds")

    def hash_of(self, columns: Sequence[str]) -> str:
        """Return SQL for a seeded 64-bit hash of ``columns``."""
        return f"xxhash64({', '.join(names(columns))}, {self.seed})"


@dataclass(frozen=True)
class FoldAssignment:
    """The ``rows`` with their assigned ``fold``, and the input row count.

    ``turn`` is a row's 1-based position in the hash order of its cell. ``row_key`` is a seeded
    pseudo-random number that differs even between duplicate rows.
    """

    rows: DataFrame
    design: FoldDesign
    n_population: int


def assign_folds(
    df: DataFrame, design: FoldDesign, keep: Sequence[str] | None = None
) -> FoldAssignment:
    """Assign each cell's rows to folds round-robin, so fold sizes differ by at most 1 per cell.

    Only the ``keep`` columns (default: all) are shuffled and returned. They also break ties
    between rows with the same hash, so the result is independent of input order.
    """
    output_cols = df.columns if keep is None else list(keep)
    tiebreak_cols = [name for name in output_cols if name not in design.balance]
    hashed_df = df.selectExpr(
        *names([*design.balance, *tiebreak_cols]),
        f"{design.hash_of(design.identity)} AS _hash",
    )
    order = RowOrder(["_hash", *tiebreak_cols], key="_hash", key_bits=64)
    index = index_slices(hashed_df, design.balance, order)
    assigned_df = number_rows(index).selectExpr(
        *names(output_cols),
        f"CAST((pos + 1) % {design.k} AS INT) AS fold",
        "pos + 1 AS turn",
        f"{design.hash_of([*design.balance, 'pos'])} AS row_key",
    )
    return FoldAssignment(assigned_df, design, index.n_rows)


def verify_folds(folds: FoldAssignment) -> dict[int, int]:
    """Return fold sizes; raise unless the folds are 0 to k-1 and sum to the population size."""
    sizes = dict(sorted(count_rows(folds.rows, ["fold"]).collect()))
    if list(sizes) != list(range(folds.design.k)):
        raise FoldError(
            f"expected folds 0 to {folds.design.k - 1}, found {list(sizes)}"
        )
    if sum(sizes.values()) != folds.n_population:
        raise FoldError(
            f"the folds hold {sum(sizes.values())} of {folds.n_population} rows"
        )
    return sizes


def inner_fold_sql(outer_fold: int, k: int, inner_k: int) -> str:
    """Return SQL that assigns the rows outside ``outer_fold`` to inner folds round-robin.

    The new positions are derived from ``turn``, so nested cross-validation needs no extra sort.
    """
    running_held_out_sql = f"(turn + {(k - outer_fold) % k}) DIV {k}"
    return f"(turn - {running_held_out_sql}) % {inner_k}"


def subset_level_sql(n_subsets: int) -> str:
    """Return SQL for the size, in percent, of the smallest nested random subset a row is in."""
    if n_subsets < 1 or 100 % n_subsets:
        raise ValueError("the number of subsets must divide 100")
    return f"CAST((pmod(row_key, {n_subsets}) + 1) * {100 // n_subsets} AS INT)"


def compute_planned_fold_sizes(df: DataFrame, design: FoldDesign) -> DataFrame:
    """Compute the row count per cell and fold from the cell sizes alone."""
    k = design.k
    return (
        count_rows(df, design.balance, "n_cell")
        .selectExpr("*", f"explode(sequence(0, {k - 1})) AS fold")
        .selectExpr(
            *names(design.balance),
            "fold",
            f"(n_cell + ({k} - fold) % {k}) DIV {k} AS n_rows",
        )
    )


def compute_category_codes(
    fold_sizes_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Compute each fold's category indices per feature, using only its training folds.

    Indices start at 0 and are ordered by descending frequency, with ties broken alphabetically.
    """
    train_df = (
        fold_sizes_df.withColumnRenamed("fold", "from_fold")
        .unpivot(["from_fold", "n_rows"], list(features), "feature", "label")
        .selectExpr("*", f"explode(sequence(0, {k - 1})) AS fold")
        .filter("fold <> from_fold AND n_rows > 0")
    )
    return aggregate(
        train_df, ["fold", "feature", "label"], "sum(n_rows) AS n_rows"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY fold, feature ORDER BY n_rows DESC, label) - 1 AS idx",
    )


def compute_class_balance(folds_df: DataFrame, label_col: str, k: int) -> DataFrame:
    """Compute test and train sizes, class counts and prevalence per fold, including empty folds."""
    row_specs = (
        {
            "fold": f"{fold}",
            "n_test": f"count_if(fold = {fold})",
            "n_train": f"count_if(fold <> {fold})",
            "n_high": f"count_if(fold = {fold} AND {quoted(label_col)} = 1)",
            "n_low": f"count_if(fold = {fold} AND {quoted(label_col)} = 0)",
        }
        for fold in range(k)
    )
    prevalence_sql = rounded_ratio("n_high", "n_test", digits=4)
    return aggregate_to_rows(folds_df, row_specs).selectExpr(
        "*", f"{prevalence_sql} AS prevalence"
    )


def compute_fold_composition(
    folds_df: DataFrame, stratum_col: str, k: int
) -> DataFrame:
    """Cross-tabulate strata by fold, as counts ``n_<fold>`` and percent of fold ``pct_<fold>``."""
    counts_df = aggregate(
        folds_df,
        [stratum_col],
        *(f"count_if(fold = {fold}) AS n_{fold}" for fold in range(k)),
    )
    totals_df = counts_df.selectExpr(
        "*", *(f"sum(n_{f}) OVER () AS total_{f}" for f in range(k))
    )
    return totals_df.selectExpr(
        *names(counts_df.columns),
        *(
            f"{rounded_ratio(f'100 * n_{f}', f'total_{f}', digits=2)} AS pct_{f}"
            for f in range(k)
        ),
    )


def count_cross_fold_duplicates(folds_df: DataFrame, design: FoldDesign) -> DataFrame:
    """Count the rows in each fold whose ``identity`` values also occur in its training set."""
    fold_count_exprs = (
        f"count_if(fold = {fold}) AS n_{fold}" for fold in range(design.k)
    )
    return aggregate_to_rows(
        aggregate(folds_df, design.identity, "count(1) AS n_copies", *fold_count_exprs),
        (
            {
                "fold": f"{fold}",
                "n_rows": f"coalesce(sum(n_{fold}), 0)",
                "n_with_twin": f"coalesce(sum(n_{fold}) FILTER (WHERE n_{fold} < n_copies), 0)",
            }
            for fold in range(design.k)
        ),
    ).selectExpr("*", "try_divide(100 * n_with_twin, n_rows) AS pct_with_twin")


def compare_fold_counts(
    df: DataFrame, stratum_col: str, k_values: Sequence[int]
) -> DataFrame:
    """Report the training cost and the smallest stratum's rows per fold for each candidate k."""
    smallest_stratum_df = (
        count_rows(df, [stratum_col]).orderBy("n_rows", stratum_col).limit(1)
    )
    return smallest_stratum_df.withColumn(
        "k", F.explode(F.lit(list(k_values)))
    ).selectExpr(
        "k",
        "k AS n_fits",
        f"{rounded_ratio('100 * (k - 1)', 'k', digits=1)} AS train_pct",
        f"{quoted(stratum_col)} AS smallest_stratum",
        "n_rows AS n_smallest",
        "n_rows DIV k AS rows_per_fold",
    )


def summarize_strata_by_fold(
    strata_df: DataFrame,
    folds_df: DataFrame,
    label_col: str,
    k: int,
    k_values: Sequence[int],
) -> DataFrame:
    """Add per-fold class counts to each ``stratum``, and its rows per fold for each candidate k."""

    def class_counts_sql(label: int) -> str:
        exprs = (
            f"count_if(fold = {fold} AND {quoted(label_col)} = {label})"
            for fold in range(k)
        )
        return f"array({', '.join(exprs)})"

    counts_df = aggregate(
        folds_df,
        ["stratum"],
        "count(1) AS n",
        f"{class_counts_sql(0)} AS low",
        f"{class_counts_sql(1)} AS high",
    ).selectExpr("*", "row_number() OVER (ORDER BY n, stratum) AS place")
    return null_safe_join(strata_df, counts_df, ["stratum"], "left").selectExpr(
        *names(strata_df.columns),
        "coalesce(n, 0) AS n_labelled",
        *(
            f"coalesce({name}, array_repeat(0L, {k})) AS {name}_by_fold"
            for name in ("low", "high")
        ),
        *(
            f"coalesce(n, 0) DIV {n_folds:d} AS per_fold_k{n_folds}"
            for n_folds in k_values
        ),
        "place <=> 1 AS is_smallest",
    )
