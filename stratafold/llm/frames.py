"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import broadcast_if_small, get_parallelism
from stratafold.functions.syntax import quoted


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. It passes through a generator, so Catalyst cannot inline
    the expression into each downstream filter or field access.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(c) for c in df.columns if c.lower() not in field_names), fields
    )


class PassthroughColumns:
    """Temporarily renames every column except ``input_col`` to a positional alias.

    This prevents name collisions between an operator's own columns and those of its input.
    """

    def __init__(self, docs: DataFrame, input_col: str = "text") -> None:
        self._names = {
            input_col if name.lower() == input_col else f"_{index}": name
            for index, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names)

    def restored(self, df: DataFrame) -> DataFrame:
        """Select only the original columns and restore their names."""
        return df.select(*self._names).toDF(*self._names.values())

    def extended(self, df: DataFrame) -> DataFrame:
        """Restore the remaining original columns and append new ones, overwriting by name."""
        added = [name for name in df.columns if name not in self._names]
        original = [
            c
            for c in df.columns
            if c in self._names and self._names[c].lower() not in added
        ]
        return df.select(*original, *added).toDF(
            *map(self._names.get, original), *added
        )


def count_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized numeric DataFrame and mark it for broadcast if it is small."""
    return broadcast_if_small(df, df.count())


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys when the other side may be skewed.

    Spark would reuse the aggregate's partitioning, but AQE splits skewed partitions only if both
    sides come directly from a shuffle. A no-op ``coalesce`` hides the existing partitioning.
    """
    return aggregated.coalesce(max(get_parallelism(aggregated.sparkSession), 2))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of their values, independent of row order."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    row_hash = F.xxhash64(*map(quoted, df.columns))
    # Prefiltering keeps the final sort small regardless of the number of input tasks.
    prefiltered = df.filter(row_hash / 2.0**64 + 0.5 < (1.1 * max_rows + 50) / n_rows)
    return prefiltered.orderBy(row_hash).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents labelled 0 or 1."""
    valid_labels = labels.select(
        "doc_id", F.col(quoted(label_col)).cast("int").alias("label")
    ).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = F.broadcast(bounded_sample(valid_labels, max_rows))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )
