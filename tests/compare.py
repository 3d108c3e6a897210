"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal columns, types and rows, ignoring row order, with 1e-9 tolerance for doubles."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pandas(), expected.to_pandas())


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    pd.testing.assert_frame_equal(
        _sort_rows(actual),
        _sort_rows(expected),
        check_dtype=False,
        rtol=1e-9,
        atol=1e-9,
    )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    df = df.reset_index(drop=True)
    for name in df.select_dtypes(object):
        df[name] = [tuple(v) if isinstance(v, np.ndarray) else v for v in df[name]]
    float_columns = list(df.select_dtypes("float"))
    sort_columns = [name for name in df if name not in float_columns] + float_columns
    return df.sort_values(sort_columns).reset_index(drop=True)
