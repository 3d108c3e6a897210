"""Cumulative class counts by descending score, without sorting a whole group in one task.

Every curve needs the number of positives and negatives at or above each score. A histogram gives
these cumulative counts at the boundaries of its cells (bins), in a pass that shuffles only counts.
Overloaded cells are split and re-aggregated, which handles arbitrarily skewed score distributions.

Callers then expand the cells where they need per-score resolution. Only the rows of those cells
are shuffled, and each cell is sorted independently. A cell with one distinct score is never
expanded, so large numbers of tied scores are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from stratafold.cluster import (
    broadcast_if_small,
    get_skew_threshold,
    get_parallelism,
    checkpoint_with_row_ids,
    repartition_by_key,
)
from stratafold.functions.syntax import double, names, over
from stratafold.operators.joins import null_safe_join
from stratafold.operators.summaries import aggregate

# A coarse initial grid keeps the cell table small. A fine one pays off when few cells are expanded.
COARSE_CELLS, FINE_CELLS = 256, 4096

# An overloaded cell is split into 8 * load / max_load subcells. When few cells are overloaded,
# they share a budget of extra subcells, which helps isolate heavily tied scores from nearby ones.
_HEADROOM = 8
_SPARE_SUBCELLS = 65_536
_MAX_SUBCELLS = 4096

# Combine linear and logarithmic binning, since scores can be concentrated near 0.
_SUBCELL_INDEX = """
    floor(parts * ((p - low) / (high - low)))
    + IF(high > 4 * low, floor(parts * ln(p + 1E-323) / (ln(high + 1E-323) - ln(low + 1E-323))), 0)
"""

_N_INVALID = "count_if((low >= 0 AND high < double('inf')) IS NOT TRUE)"

_STEP_COLUMNS = ("low", "high", "n_pos", "n_neg", "p_sum", "tp", "fp")


@dataclass(frozen=True)
class ScoreHistogram:
    """Score rows and a checkpointed table of the ``cells`` that bin each group's score range.

    A cell covers the scores from ``low`` to ``high`` and has ``n_pos`` positives and ``n_neg``
    negatives, whose scores sum to ``p_sum``. ``tp`` and ``fp`` count the group's positives and
    negatives at or above ``low``; ``n_positive`` and ``n_negative`` are the group totals. ``cell``
    is a unique ID, and ``cell_no`` is the 0-based index within the group by descending score.
    ``keys`` are the join keys between ``rows`` and ``cells``, ``weight`` is the optional row
    weight column, and ``n_rows`` is the total weighted row count.
    """

    by: tuple[str, ...]
    cells: DataFrame
    n_cells: int
    rows: DataFrame
    keys: tuple[str, ...]
    weight: str | None
    n_rows: int

    def annotate(self, *columns: str) -> ScoreHistogram:
        """Add columns to the cells. Steps inherit them from their cell."""
        return replace(self, cells=self.cells.selectExpr("*", *columns))

    def only_groups(self, condition: str) -> ScoreHistogram:
        """Keep the groups whose cells satisfy ``condition``, which may use window functions."""
        filtered_cells = (
            self.cells.selectExpr("*", f"{condition} AS _keep")
            .filter("_keep")
            .drop("_keep")
        )
        return replace(self, cells=filtered_cells)

    def distinct_scores(self, cells: DataFrame) -> DataFrame:
        """Count ``n_pos`` and ``n_neg`` per score ``p`` in ``cells``, partitioned by ``cell``."""
        cell_ids = broadcast_if_small(cells.select(*self.keys, "cell"), self.n_cells)
        rows = null_safe_join(self.rows, cell_ids, self.keys).select(
            "cell", *_value_columns(self.weight)
        )
        partitioned_rows = repartition_by_key(rows, self.n_rows, "cell")
        return aggregate(
            partitioned_rows, ["cell", "p"], *_class_count_exprs(self.weight)
        )

    def steps(self, opened: str = "true") -> DataFrame:
        """Return the cells, expanding those that satisfy ``opened`` to one row per distinct score.

        ``step_no`` is the 1-based row number within a cell, by descending score.
        """
        cells = self.cells.selectExpr("*", f"low < high AND ({opened}) AS _open")
        inherited_columns = names(
            name for name in self.cells.columns if name not in _STEP_COLUMNS
        )
        cell_offsets = cells.filter("_open").selectExpr(
            *inherited_columns, "tp - n_pos AS tp_above", "fp - n_neg AS fp_above"
        )
        cumulative_window = (
            "OVER (PARTITION BY cell ORDER BY p DESC ROWS UNBOUNDED PRECEDING)"
        )
        expanded_steps = (
            self.distinct_scores(cells.filter("_open"))
            .selectExpr(
                "*",
                f"sum(n_pos) {cumulative_window} AS tp_inside",
                f"sum(n_neg) {cumulative_window} AS fp_inside",
                f"row_number() {cumulative_window} AS step_no",
            )
            .join(broadcast_if_small(cell_offsets, self.n_cells), "cell")
            .selectExpr(
                *inherited_columns,
                "p AS low",
                "p AS high",
                "n_pos",
                "n_neg",
                "p * (n_pos + n_neg) AS p_sum",
                "tp_above + tp_inside AS tp",
                "fp_above + fp_inside AS fp",
                "step_no",
            )
        )
        unexpanded_steps = cells.filter("NOT _open").selectExpr(
            *inherited_columns, *_STEP_COLUMNS, "1 AS step_no"
        )
        return expanded_steps.unionByName(unexpanded_steps)

    def points(self) -> DataFrame:
        """Return one step per distinct score, with ``point`` as its 1-based descending rank."""
        score_counts = self.distinct_scores(self.cells.filter("low < high"))
        # Using the class counts keeps ``y`` in the shuffle, so Spark reuses it for the steps.
        cell_sizes = aggregate(
            score_counts, ["cell"], "count_if(n_pos + n_neg > 0) AS n_scores"
        )
        offset_expr = f"sum(coalesce(n_scores, 1)) {over(self.by, 'cell_no')} - coalesce(n_scores, 1)"
        offsets = self.cells.join(cell_sizes, "cell", "left").selectExpr(
            "cell", f"{offset_expr} AS earlier"
        )
        return (
            self.steps()
            .join(broadcast_if_small(offsets, self.n_cells), "cell")
            .selectExpr("*", "earlier + step_no AS point")
        )


def build_score_histogram(
    scores: DataFrame,
    by: Sequence[str],
    load_expr: str = "n_pos + n_neg",
    max_load: float | None = None,
    first_cells: int | None = None,
    flags: Sequence[str] = (),
    weight: str | None = None,
) -> ScoreHistogram:
    """Bin valid scores into cells, splitting any cell whose load exceeds ``max_load``.

    ``load_expr`` is a SQL expression over a cell's columns. By default the load is the row count,
    limited to what one task can sort. ``first_cells`` is the initial number of cells between 0
    and 1. Scores may exceed 1 but must not be negative.

    For each boolean column in ``flags``, cells also get ``n_<flag>``, the group's count of true
    values. ``weight`` names a column of frequency weights.
    """
    spark = scores.sparkSession
    first_cells = first_cells or min(
        max(2 * get_parallelism(spark), COARSE_CELLS), FINE_CELLS
    )
    initial_cell_expr = f"floor(p * {first_cells}) AS _part_0"
    rows = scores.selectExpr(
        *names(by), *flags, *_value_columns(weight), initial_cell_expr
    )
    keys = (*by, "_part_0")
    while True:
        cell_counts = _aggregate_cells(rows, by, keys, flags, weight)
        cells = checkpoint_with_row_ids(
            cell_counts.selectExpr("*", f"IF(low < high, {load_expr}, 0) AS load"),
            "cell",
        )
        totals = cells.selectExpr(
            "count(1)", "sum(n_pos + n_neg)", "max(load)", _N_INVALID
        )
        n_cells, n_rows, peak_load, n_invalid = totals.fillna(0).first()
        if n_invalid:
            raise ValueError(
                "scores must be finite and not negative; filter them with usable()"
            )
        load_limit = max_load or get_skew_threshold(spark, n_rows)
        if peak_load <= load_limit:
            cells = cells.drop("load")
            return ScoreHistogram(tuple(by), cells, n_cells, rows, keys, weight, n_rows)
        subcell_column = f"_part_{len(keys) - len(by)}"
        rows = _split_overloaded_cells(rows, keys, cells, load_limit, subcell_column)
        keys = (*keys, subcell_column)


def _value_columns(weight: str | None) -> list[str]:
    return ["y", "p", weight] if weight else ["y", "p"]


def _class_count_exprs(weight: str | None) -> list[str]:
    return [
        f"sum(y * {weight or 1}) AS n_pos",
        f"sum((1 - y) * {weight or 1}) AS n_neg",
    ]


def _aggregate_cells(
    rows: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    flags: Sequence[str],
    weight: str | None,
) -> DataFrame:
    group_window = over(by)
    cumulative_window = over(by, "high DESC ROWS UNBOUNDED PRECEDING")
    return aggregate(
        rows,
        keys,
        "min(p) AS low",
        "max(p) AS high",
        *_class_count_exprs(weight),
        f"sum(p * {weight or 1}) AS p_sum",
        *(f"sum(IF({flag}, {weight or 1}, 0)) AS {flag}" for flag in flags),
    ).selectExpr(
        "*",
        f"row_number() {cumulative_window} - 1 AS cell_no",
        f"sum(n_pos) {cumulative_window} AS tp",
        f"sum(n_neg) {cumulative_window} AS fp",
        f"sum(n_pos) {group_window} AS n_positive",
        f"sum(n_neg) {group_window} AS n_negative",
        *(f"sum({flag}) {group_window} AS n_{flag}" for flag in flags),
    )


def _split_overloaded_cells(
    rows: DataFrame,
    keys: Sequence[str],
    cells: DataFrame,
    max_load: float,
    subcell_column: str,
) -> DataFrame:
    """Add ``subcell_column``: the subcell index for rows in overloaded cells, and 0 otherwise."""
    overloaded_cells = cells.filter(f"load > {double(max_load)}")
    n_overloaded = overloaded_cells.count()
    min_subcells_expr = f"ceil({_HEADROOM} * load / {double(max_load)})"
    n_subcells_expr = f"least(greatest({min_subcells_expr}, {_SPARE_SUBCELLS // n_overloaded}), {_MAX_SUBCELLS})"
    splits = overloaded_cells.selectExpr(
        *names(keys), "low", "high", f"{n_subcells_expr} AS parts"
    )
    return null_safe_join(
        rows, broadcast_if_small(splits, n_overloaded), keys, "left"
    ).selectExpr(
        *names(rows.columns), f"coalesce({_SUBCELL_INDEX}, 0) AS {subcell_column}"
    )
