"""Null-safe joins on grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.functions.syntax import names, quoted


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but match null keys, as ``groupBy`` does."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        ["true", *(f"{quoted(key)} <=> {aliases[key]}" for key in keys)]
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    coalesced_keys = (
        f"coalesce({quoted(key)}, {aliases[key]}) AS {quoted(key)}" for key in keys
    )
    non_key_cols = (
        name for name in joined_df.columns if name not in (*aliases, *aliases.values())
    )
    return joined_df.selectExpr(
        *(coalesced_keys if how == "full" else names(keys)), *names(non_key_cols)
    )
