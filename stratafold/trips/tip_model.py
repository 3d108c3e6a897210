"""High-tip model definitions: features, random forest, challenger models and fold design."""

from dataclasses import replace

from stratafold.models.encoding import FeatureSpec
from stratafold.models.forest import Forest
from stratafold.models.rivals import Boosted, Linear
from stratafold.operators.folds import FoldDesign
from stratafold.trips.columns import TRIP_KEY_COLUMNS
from stratafold.trips.features import CALENDAR_FEATURES, FILL_VALUES

# Tip, total and payment type are deliberately excluded to prevent label leakage.
TIP_FEATURES = FeatureSpec(
    numeric=(
        "trip_distance",
        "trip_duration_min",
        "fare_amount",
        "tolls_amount",
        "congestion_surcharge",
        "airport_fee",
        "passenger_count",
        *CALENDAR_FEATURES,
    ),
    categorical=("zone_class", "day_type"),
)

TIP_FOREST = Forest(TIP_FEATURES, label="high_tip")
TIP_BOOSTED = Boosted(TIP_FEATURES, label="high_tip")
TIP_LINEAR = Linear(replace(TIP_FEATURES, log_scale=True), label="high_tip")

TIP_FOLDS = FoldDesign(balance=("stratum", "high_tip"), identity=TRIP_KEY_COLUMNS)

# The columns of a stored modelling table.
MODELLING_COLUMNS = (
    *TRIP_KEY_COLUMNS,
    "tolls_amount",
    "tip_amount",
    "trip_duration_min",
    *FILL_VALUES,
    *CALENDAR_FEATURES,
    "day_type",
    "zone_class",
    "high_tip",
)
