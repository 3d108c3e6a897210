"""Schemas and readers for the input tables in a data directory.

A table is a Parquet file or directory named ``<table>.parquet``, or the versioned ``<table>``
output of an upstream job, so one job's output directory can be the next job's data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stratafold.sources import filesystem, versions


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_SCHEMA = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=DoubleType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    file_month=IntegerType(),
)

SCORE_SCHEMA = _build_schema(
    run_id=LongType(),
    fold=IntegerType(),
    example_id=LongType(),
    y=IntegerType(),
    p=DoubleType(),
    yhat=DoubleType(),
)

SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "zones": _build_schema(
        locationid=LongType(),
        zone_name=StringType(),
        borough=StringType(),
        is_airport=BooleanType(),
    ),
    "model_runs": _build_schema(
        run_id=LongType(), model_kind=StringType(), num_folds=IntegerType()
    ),
    "test_scores": SCORE_SCHEMA,
    "train_scores": SCORE_SCHEMA,
    "paired_scores": SCORE_SCHEMA,
    "importances": _build_schema(
        run_id=LongType(),
        fold=IntegerType(),
        feature=StringType(),
        importance=DoubleType(),
    ),
}

# Additional trip tables whose schemas differ from the main table's.
SCHEMA_DRIFT_TRIP_TABLES = ("trips_int", "trips_legacy")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = _find_table_path(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"{data_dir} has no table {table!r}")
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(path)


def read_trip_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the main trip table and any existing schema-drift tables, each with its own schema."""
    drift_tables = (
        table
        for table in SCHEMA_DRIFT_TRIP_TABLES
        if _find_table_path(spark, data_dir, table)
    )
    return {
        table: read_input(spark, data_dir, table) for table in ("trips", *drift_tables)
    }


def _find_table_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    unversioned_path = f"{data_dir}/{table}.parquet"
    if filesystem.exists(spark, unversioned_path):
        return unversioned_path
    return versions.current_version(spark, f"{data_dir}/{table}")
