"""Conform tables to a fixed target schema and report schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from stratafold.functions.numeric import finite
from stratafold.functions.syntax import quoted, text
from stratafold.operators.summaries import aggregate_to_rows


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Columns are matched by case-insensitive name, not position. Missing columns and values that
    cannot be cast become null; extra columns are dropped.
    """
    source_fields = _fields_by_name(df.schema)

    def conform_column_sql(target: StructField) -> str:
        source = source_fields.get(target.name.lower())
        value_sql = quoted(source.name) if source else "NULL"
        if source is None or source.dataType != target.dataType:
            value_sql = f"try_cast({value_sql} AS {target.dataType.simpleString()})"
        return f"{value_sql} AS {quoted(target.name)}"

    return df.selectExpr(*map(conform_column_sql, schema))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *(f"{_field_value_sql(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def build_drift_report(
    tables: Mapping[str, DataFrame], schema: StructType
) -> DataFrame:
    """Report schema drift and missing value counts for each table and column.

    ``status`` shows how :func:`conform_to_schema` handles the column: ``kept``, ``cast``,
    ``filled`` (missing from the source table) or ``dropped``.
    """
    return union_all(
        _compute_table_drift(name, df, schema) for name, df in tables.items()
    )


def _compute_table_drift(
    table_name: str, df: DataFrame, schema: StructType
) -> DataFrame:
    source_fields = _fields_by_name(df.schema)
    target_fields = _fields_by_name(schema)

    def build_row_spec(name: str) -> dict[str, str]:
        source = source_fields.get(name)
        target = target_fields.get(name)
        return {
            "source": text(table_name),
            "column_name": text(name),
            "status": text(_get_drift_status(source, target)),
            "source_type": _type_name_sql(source),
            "target_type": _type_name_sql(target),
            "n_rows": "count(1)",
            "n_missing": (
                f"count(1) - count({_field_value_sql(source)})"
                if source
                else "count(1)"
            ),
        }

    return aggregate_to_rows(df, map(build_row_spec, target_fields | source_fields))


def _get_drift_status(source: StructField | None, target: StructField | None) -> str:
    if source is None:
        return "filled"
    if target is None:
        return "dropped"
    return "kept" if source.dataType == target.dataType else "cast"


def _type_name_sql(field: StructField | None) -> str:
    return text(field.dataType.simpleString()) if field else "CAST(NULL AS STRING)"


def _field_value_sql(field: StructField) -> str:
    name = quoted(field.name)
    return finite(name) if isinstance(field.dataType, (DoubleType, FloatType)) else name


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}
