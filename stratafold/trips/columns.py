"""Trip column names shared across transformations."""

from stratafold.sources.tables import TRIP_SCHEMA

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trips have no primary key. These columns identify a trip in fold assignments and predictions.
TRIP_KEY_COLUMNS = (
    PICKUP,
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "trip_distance",
)
