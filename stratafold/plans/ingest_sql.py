"""DuckDB reference SQL for the queries in :mod:`stratafold.plans.ingest`."""

from stratafold.plans.inputs_sql import ALL_TRIPS, MAIN_TRIPS, TRIP_COLUMNS

CANONICAL_TRIPS = f"WITH {ALL_TRIPS} SELECT {TRIP_COLUMNS} FROM raw"

MONTH_SUBSET_SCAN = f"{CANONICAL_TRIPS} WHERE file_month IN (1, 2, 3)"


def _describe_columns_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, lower(column_name) AS column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                            ELSE lower(column_type) END AS kind,
           count(*) FILTER (content IS NOT NULL AND (
               column_type <> 'DOUBLE' OR isfinite(try_cast(content AS DOUBLE)))) AS n_present
    FROM (DESCRIBE {table})
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
               ON COLUMNS(*) INTO NAME column_name VALUE content) USING (column_name)
    GROUP BY ALL"""


SCHEMA_DRIFT_REPORT = f"""
WITH found AS (
    {_describe_columns_sql("trips")} UNION ALL {_describe_columns_sql("trips_int")}
    UNION ALL {_describe_columns_sql("trips_legacy")}),
wanted AS (
    SELECT unnest(['trips', 'trips_int', 'trips_legacy']) AS source, column_name, kind
    FROM found WHERE found.source = 'trips'),
sizes AS (
    SELECT 'trips' AS source, count(*) AS n_rows FROM trips
    UNION ALL SELECT 'trips_int', count(*) FROM trips_int
    UNION ALL SELECT 'trips_legacy', count(*) FROM trips_legacy)
SELECT source, column_name,
       CASE WHEN found.kind IS NULL THEN 'filled' WHEN wanted.kind IS NULL THEN 'dropped'
            WHEN found.kind <> wanted.kind THEN 'cast' ELSE 'kept' END AS status,
       found.kind AS source_type, wanted.kind AS target_type,
       n_rows, n_rows - coalesce(n_present, 0) AS n_missing
FROM found FULL JOIN wanted USING (source, column_name) JOIN sizes USING (source)
"""

_PREVIEW_COLUMNS = """tpep_pickup_datetime, trip_distance, pulocationid, payment_type, fare_amount,
    tip_amount, total_amount"""

TRIP_PREVIEW = f"""
WITH {MAIN_TRIPS}
SELECT (row_number() OVER (ORDER BY {_PREVIEW_COLUMNS}))::INT AS row_no, {_PREVIEW_COLUMNS} FROM raw QUALIFY row_no <= 5
"""
