"""Aggregation helpers for building summary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratafold.functions.syntax import names, over, quoted, text


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(by).agg(...)`` with the aggregates given as SQL expressions."""
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def count_rows(
    df: DataFrame, by: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows in each group."""
    return aggregate(df, by, f"count(1) AS {count_col}")


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several summary rows in one pass. Each row spec maps column names to SQL aggregates.

    Without ``by``, the rows are returned even if the input is empty.
    """
    structs = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in spec.items())
        for spec in row_specs
    )
    elements_sql = ", ".join(f"struct({fields})" for fields in structs)
    summary_df = aggregate(df, by, f"array({elements_sql}) AS _entries")
    return summary_df.selectExpr(*names(by), "inline(_entries)")


def create_small_dataframe(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid Python workers on executors."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*records)), struct_type.names), struct_type
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    ranked_df = df.selectExpr("*", f"row_number() {over(by, order_by)} AS place")
    return ranked_df.filter(f"place <= {n}")


def compute_layer_attrition(df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
    """Compute each layer's row count and the percentage dropped since the previous layer.

    ``count_exprs`` maps layer names to SQL expressions for their row counts.
    """
    previous_counts = ["bigint(NULL)", *count_exprs.values()]
    return aggregate_to_rows(
        df,
        (
            {
                "layer": text(layer),
                "n_rows": count,
                "pct_dropped": f"try_divide(100 * ({previous} - {count}), {previous})",
            }
            for (layer, count), previous in zip(count_exprs.items(), previous_counts)
        ),
    )
