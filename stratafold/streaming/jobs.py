"""Streaming jobs that apply the batch transformations to incoming files.

No job sets a watermark, so late rows are never dropped. State is still bounded: by the days of
one year times twelve strata, and by the folds of the logged runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratafold.evaluation.confusion import confusion_counts, with_rates
from stratafold.evaluation.scores import filter_valid_scores
from stratafold.models.learner import FittedModel
from stratafold.operators.summaries import count_rows
from stratafold.sources.tables import SCORE_SCHEMA, TRIP_SCHEMA
from stratafold.streaming.feed import Feed, create_aggregation_session
from stratafold.trips.columns import PICKUP, TRIP_KEY_COLUMNS
from stratafold.trips.features import with_features
from stratafold.trips.quality import STUDY_YEAR, clean
from stratafold.trips.strata import PAID_BY_CARD, with_strata


def start_silver_ingest(
    spark: SparkSession, feed: Feed, table: str, year: int = STUDY_YEAR
) -> StreamingQuery:
    """Append incoming trips that pass the quality rules to the silver layer."""
    return feed.append(clean(feed.read(spark, TRIP_SCHEMA), year), table)


def start_daily_strata(
    spark: SparkSession,
    feed: Feed,
    table: str,
    zones: DataFrame,
    year: int = STUDY_YEAR,
) -> StreamingQuery:
    """Upsert running counts of clean trips per pickup day and stratum."""
    trips = with_strata(
        clean(feed.read(create_aggregation_session(spark), TRIP_SCHEMA), year), zones
    )
    keys_df = trips.selectExpr(f"date({PICKUP}) AS pickup_day", "stratum")
    return feed.keep_current(
        count_rows(keys_df, keys_df.columns), keys_df.columns, table
    )


def start_fold_confusion(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Upsert confusion counts and rates per run and fold as scores are logged."""
    keys = ["run_id", "fold"]
    counts = confusion_counts(
        filter_valid_scores(feed.read(create_aggregation_session(spark), SCORE_SCHEMA)),
        keys,
    )
    return feed.keep_current(with_rates(counts), keys, table)


def start_trip_scoring(
    spark: SparkSession,
    feed: Feed,
    table: str,
    zones: DataFrame,
    model: FittedModel,
    year: int = STUDY_YEAR,
) -> StreamingQuery:
    """Score incoming card trips with a fitted model, without reading the tip or total columns."""
    scoring_schema = StructType(
        [
            field
            for field in TRIP_SCHEMA
            if field.name not in ("tip_amount", "total_amount")
        ]
    )
    trips = with_features(clean(feed.read(spark, scoring_schema), year)).filter(
        PAID_BY_CARD
    )
    scored_df = model.predict(with_strata(trips, zones))
    return feed.append(scored_df.select(*TRIP_KEY_COLUMNS, "p", "yhat"), table)
