"""DuckDB SQL equivalents of the queries in :mod:`stratafold.plans.quality`."""

from stratafold.plans.inputs_sql import (
    ALL_TRIPS,
    CLEAN,
    IS_CLEAN,
    MAIN_TRIPS,
    TRIP_COLUMNS,
)

_RULE_NAMES = """['fare_positive', 'distance_positive', 'distance_bounded', 'time_order',
    'rate_code', 'pickup_zone', 'payment_known', 'year_2024']"""

_CHECKED = f"""{MAIN_TRIPS}, checked AS (
    SELECT *, list_where({_RULE_NAMES}, list_transform(
        [fare_amount > 0, trip_distance > 0, trip_distance < 200,
         tpep_pickup_datetime < tpep_dropoff_datetime, ratecodeid IS NULL OR ratecodeid <> 99,
         pulocationid IS NOT NULL, payment_type IS NOT NULL, year(tpep_pickup_datetime) = 2024],
        lambda passed: passed IS NOT TRUE)) AS failed
    FROM raw)"""

SILVER_LAYER = f"WITH {ALL_TRIPS}, {CLEAN} SELECT {TRIP_COLUMNS} FROM clean"

SILVER_AUDIT = f"""
WITH {_CHECKED},
rules AS (SELECT unnest(range(1, 9))::INT AS rule_no, unnest({_RULE_NAMES}) AS rule_name),
failures AS (SELECT unnest(failed) AS broken, failed[1] AS first_rule FROM checked)
SELECT rule_no, rule_name, count(broken) AS n_failing,
       count(*) FILTER (broken = first_rule) AS n_first,
       100 * n_first / (SELECT nullif(count(*), 0) FROM trips) AS pct_first
FROM rules LEFT JOIN failures ON broken = rule_name GROUP BY rule_no, rule_name
"""

REJECTED_TRIPS = f"""
WITH {_CHECKED}
SELECT {TRIP_COLUMNS}, failed[1] AS first_rule, array_to_string(failed, ',') AS failed_rules
FROM checked WHERE len(failed) > 0
"""

MONTHLY_QUALITY_TREND = f"""
WITH {ALL_TRIPS}
SELECT file_month, count(*) AS n_rows, count(*) FILTER (ok) AS n_clean,
       100 * (1 - n_clean / n_rows) AS pct_dropped,
       count(*) FILTER (ok AND month(tpep_pickup_datetime) < file_month) AS n_late,
       count(*) FILTER (ok AND passenger_count + congestion_surcharge + airport_fee IS NULL)
           AS n_incomplete
FROM (SELECT *, {IS_CLEAN} AS ok FROM raw) GROUP BY file_month
"""
