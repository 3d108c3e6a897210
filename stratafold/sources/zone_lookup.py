"""Build the zone table from a lookup CSV with columns ``LocationID``, ``Borough`` and ``Zone``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.operators.summaries import aggregate

_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}


def read_zones(
    spark: SparkSession, csv_path: str, airport_ids: Collection[int]
) -> DataFrame:
    """Return one row per zone ID in the CSV or in ``airport_ids``. Empty names become null.

    Headers are matched case-insensitively in any order, and other columns are dropped. Raises
    ``ValueError`` if an ID is missing, not an integer or duplicated.
    """
    zones = spark.read.csv(csv_path, **_CSV_OPTIONS).selectExpr(
        "locationid AS written",
        "try_cast(locationid AS BIGINT) AS locationid",
        "nullif(zone, '') AS zone_name",
        "nullif(borough, '') AS borough",
    )
    id_counts = aggregate(
        zones, ["locationid"], "count(1) AS n_rows", "min(written) AS written"
    )
    if invalid_row := id_counts.filter("locationid IS NULL OR n_rows > 1").first():
        reason = (
            "missing or not a whole number"
            if invalid_row.locationid is None
            else "repeated"
        )
        raise ValueError(
            f"a zone id in {csv_path} is {reason}: {invalid_row.written!r}"
        )

    id_array = F.lit(sorted(set(airport_ids))).cast("array<long>")
    airports = spark.range(1).select(
        F.explode(id_array).alias("locationid"), F.lit(1).alias("listed")
    )
    return zones.join(airports, "locationid", "full").selectExpr(
        "locationid", "zone_name", "borough", "listed IS NOT NULL AS is_airport"
    )
