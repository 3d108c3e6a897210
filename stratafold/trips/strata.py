"""The twelve strata (day type, origin class, payment class) and time ordering within each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafold.cluster import dimension
from stratafold.functions.clock import is_weekend, wall_clock_seconds
from stratafold.operators.ranking import RowOrder
from stratafold.operators.summaries import count_rows
from stratafold.trips.columns import PICKUP, TRIP_COLUMNS

# The labels that make up a stratum's name, as they appear in stored tables.
WEEKEND, WEEKDAY = "Finde", "Laborable"
AIRPORT = "Aeropuerto"
CENTRAL = "Manhattan"
ELSEWHERE = "Otros"
CARD, NOT_CARD = "Tarjeta", "NoTarjeta"

CENTRAL_BOROUGH = "Manhattan"
PAID_BY_CARD = "payment_type = 1"

_ZONE_CLASS = (
    f"CASE WHEN is_airport THEN '{AIRPORT}' WHEN borough = '{CENTRAL_BOROUGH}' THEN '{CENTRAL}' "
    f"ELSE '{ELSEWHERE}' END"
)

_SECONDS_PER_YEAR = 366 * 24 * 3600


def with_strata(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``day_type``, ``zone_class``, ``pay_class`` and their concatenation, ``stratum``."""
    pickup_zones = dimension(zones.selectExpr("locationid", "borough", "is_airport"))
    return (
        trips.join(
            pickup_zones, trips["pulocationid"] == pickup_zones["locationid"], "left"
        )
        .selectExpr(
            *trips.columns,
            f"IF({is_weekend(PICKUP)}, '{WEEKEND}', '{WEEKDAY}') AS day_type",
            f"{_ZONE_CLASS} AS zone_class",
            f"IF({PAID_BY_CARD}, '{CARD}', '{NOT_CARD}') AS pay_class",
        )
        .selectExpr("*", "concat_ws('|', day_type, zone_class, pay_class) AS stratum")
    )


def time_order(ties: Sequence[str] = TRIP_COLUMNS) -> RowOrder:
    """Order by pickup time, using ``ties`` as tie-breaker columns.

    With all columns as tie-breakers only exact duplicates tie, so row positions are deterministic.
    """
    columns = list(dict.fromkeys([PICKUP, *ties]))
    return RowOrder(
        columns, key=wall_clock_seconds(PICKUP), key_bits=_SECONDS_PER_YEAR.bit_length()
    )


def compute_zone_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each observed pickup zone's class and trip share, even if it is not in ``zones``."""
    zone_counts = count_rows(trips, ["pulocationid"])
    total = zone_counts.selectExpr("sum(n_rows)").scalar()
    return (
        zone_counts.withColumn("share", zone_counts["n_rows"] / total)
        .join(zones, zone_counts["pulocationid"] == zones["locationid"], "left")
        .selectExpr(
            "pulocationid",
            "locationid IS NOT NULL AS listed",
            "zone_name",
            f"{_ZONE_CLASS} AS zone_class",
            "n_rows",
            "share",
        )
    )
