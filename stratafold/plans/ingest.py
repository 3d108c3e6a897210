"""Ingestion of raw trip files into a canonical schema, handling schema drift."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafold.operators.layout import nullify_non_finite, build_drift_report
from stratafold.plans.inputs import load_all_raw_trips
from stratafold.sources.deliveries import find_monthly_files, read_monthly_files
from stratafold.sources.job_output import job_output
from stratafold.sources.tables import TRIP_SCHEMA, read_input, read_trip_tables
from stratafold.sources.zone_lookup import read_zones
from stratafold.trips.columns import PICKUP
from stratafold.trips.quality import STUDY_YEAR

_PREVIEW_COLUMNS = (
    PICKUP,
    "trip_distance",
    "pulocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def ingest_monthly_files(
    spark: SparkSession,
    folders: Sequence[str],
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
    months: Collection[int] | None = None,
) -> DataFrame:
    """Ingest monthly files into the ``trips`` table from the first folder that contains any."""
    with job_output(spark, "monthly-files", output_dir) as output:
        monthly_files = find_monthly_files(spark, folders, year, months)
        written_df = output.write(
            "trips", nullify_non_finite(read_monthly_files(spark, monthly_files))
        )
        output.report(
            files=[file.path for file in monthly_files], n_rows=written_df.count()
        )
    return written_df


def import_zones(
    spark: SparkSession,
    csv_path: str,
    airport_ids: Collection[int],
    output_dir: str | None = None,
) -> DataFrame:
    """Load a zone lookup CSV into the ``zones`` table, flagging the given airport zones."""
    with job_output(spark, "zone-import", output_dir) as output:
        return output.write("zones", read_zones(spark, csv_path, airport_ids))


def canonical_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all trip tables in the canonical schema, replacing non-finite values with null."""
    return nullify_non_finite(load_all_raw_trips(spark, data_dir))


def month_subset_scan(
    spark: SparkSession, data_dir: str, months: Collection[int] = (1, 2, 3)
) -> DataFrame:
    """Return canonical trips from the source files for ``months``, regardless of pickup time."""
    return canonical_trips(spark, data_dir).filter(
        F.col("file_month").isin(list(months))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip table's kept, cast, filled and dropped columns, with missing counts."""
    return build_drift_report(read_trip_tables(spark, data_dir), TRIP_SCHEMA)


def trip_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` raw trips, sorted so the preview is deterministic."""
    sort_columns = [F.asc_nulls_last(name) for name in _PREVIEW_COLUMNS]
    trips = nullify_non_finite(
        read_input(spark, data_dir, "trips").select(*_PREVIEW_COLUMNS)
    )
    row_no = F.row_number().over(Window.orderBy(*sort_columns))
    return (
        trips.orderBy(*sort_columns).limit(n_rows).select(row_no.alias("row_no"), "*")
    )
