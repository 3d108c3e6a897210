"""DuckDB reference SQL for the queries in :mod:`stratafold.plans.features`."""

from stratafold.plans.inputs_sql import (
    ALL_TRIPS,
    CARD_TRIPS,
    CLEAN,
    SAMPLES,
    STRATIFIED,
    labelled_trips_sql,
)

_MODELLING_TABLE = """
SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, trip_distance, tolls_amount,
       capped_tip AS tip_amount, trip_duration_min, passenger_count, congestion_surcharge,
       airport_fee, pickup_hour, pickup_dow, pickup_month, day_type, zone_class, high_tip
FROM card"""

SUPERVISED_SAMPLE = f"""
WITH {ALL_TRIPS}, {CLEAN}, {STRATIFIED}, {SAMPLES}, {labelled_trips_sql("working_sample")} {_MODELLING_TABLE}
"""

SUPERVISED_POPULATION = f"WITH {CARD_TRIPS} {_MODELLING_TABLE}"

TRIP_FEATURES = f"""
WITH {CARD_TRIPS}
SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, trip_distance, payment_type,
       tolls_amount, trip_duration_min, pickup_hour, pickup_dow, pickup_month, passenger_count,
       congestion_surcharge, airport_fee
FROM timed
"""

IMPUTATION_REPORT = f"""
WITH {ALL_TRIPS}, {CLEAN},
amounts AS (
    SELECT source, column_name, amount, (column_name = 'passenger_count')::DOUBLE AS fill_value
    FROM clean UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (passenger_count, congestion_surcharge, airport_fee)))
SELECT source, column_name, fill_value, count(*) AS n_rows, count(*) - count(amount) AS n_filled,
       avg(amount) AS mean_before, avg(coalesce(amount, fill_value)) AS mean_after
FROM amounts GROUP BY ALL
"""

WINSORIZE_TIPS = f"""
WITH {CARD_TRIPS}
SELECT payment_type, tip_cap AS cap, count(*) AS n_rows,
       count(*) FILTER (tip_amount > tip_cap) AS n_capped,
       avg(tip_amount) AS mean_before, avg(capped_tip) AS mean_after,
       count(*) FILTER (tip_amount / fare_amount > 0.2::DOUBLE) AS n_high_before,
       count(*) FILTER (capped_tip / fare_amount > 0.2::DOUBLE) AS n_high_after
FROM capped GROUP BY ALL
"""

CLASS_PREVALENCE = f"""
WITH {CARD_TRIPS}
SELECT coalesce(stratum, 'all') AS stratum, count(*) AS n_rows,
       count(*) FILTER (high_tip = 1) AS n_high, count(*) FILTER (high_tip = 0) AS n_low,
       avg(high_tip) AS prevalence,
       CASE WHEN n_high < n_low THEN 1 WHEN n_low < n_high THEN 0 END AS minority_class
FROM card GROUP BY ROLLUP (card.stratum) HAVING count(*) > 0
"""

FEATURE_VECTORS = f"""
WITH {CARD_TRIPS},
zone_slots AS (
    SELECT list(zone_class ORDER BY n DESC, zone_class)
    FROM (SELECT zone_class, count(*) AS n FROM card GROUP BY ALL)),
day_slots AS (
    SELECT list(day_type ORDER BY n DESC, day_type)
    FROM (SELECT day_type, count(*) AS n FROM card GROUP BY ALL))
SELECT tpep_pickup_datetime, high_tip,
       [trip_distance, trip_duration_min, fare_amount, tolls_amount, congestion_surcharge,
        airport_fee, passenger_count, pickup_hour, pickup_dow, pickup_month]
       || list_transform((FROM zone_slots), lambda slot: (slot = zone_class)::DOUBLE)
       || list_transform((FROM day_slots), lambda slot: (slot = day_type)::DOUBLE) AS features
FROM card WHERE tolls_amount IS NOT NULL
"""

ASSEMBLY_SKIPS = f"""
WITH {CARD_TRIPS},
classes AS (
    SELECT high_tip, count(stratum) AS n_rows, count(stratum) - count(tolls_amount) AS n_skipped,
           count(tolls_amount) AS n_kept
    FROM (VALUES (0), (1)) AS known (high_tip) LEFT JOIN card USING (high_tip) GROUP BY ALL)
SELECT *, n_rows / nullif(sum(n_rows) OVER (), 0) AS share_before,
       n_kept / nullif(sum(n_kept) OVER (), 0) AS share_after
FROM classes
"""
