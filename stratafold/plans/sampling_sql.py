"""DuckDB SQL equivalents of the queries in :mod:`stratafold.plans.sampling`."""

from stratafold.plans.inputs_sql import (
    CLEAN_TRIPS,
    SAMPLES,
    STRATIFIED_TRIPS,
    TRIP_COLUMNS,
    labelled_trips_sql,
)

_WITH_SAMPLES = f"WITH {STRATIFIED_TRIPS}, {SAMPLES}"

ZONE_LOOKUP = f"""
WITH {STRATIFIED_TRIPS}
SELECT pulocationid, locationid IS NOT NULL AS listed, zone_name, zone_class, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM clean) AS share
FROM stratified LEFT JOIN zones ON pulocationid = locationid GROUP BY 1, 2, 3, 4
"""

STRATA_ASSIGN = f"WITH {STRATIFIED_TRIPS} SELECT * FROM stratified"

STRATA_SIZES = f"""
{_WITH_SAMPLES}
SELECT stratum, n AS n_rows, n / total AS share,
       (row_number() OVER (ORDER BY n DESC, stratum))::INT AS size_rank
FROM sizes
"""

COCHRAN_SAMPLE_SIZE = f"""
WITH {CLEAN_TRIPS}
SELECT n AS n_population, 9604::DOUBLE AS n0, (9604 * n + n + 9602) // (n + 9603) AS n_min,
       80000::BIGINT AS n_working, least(80000, n) / nullif(n, 0) AS sampling_rate
FROM (SELECT count(*) AS n FROM clean)
"""

QUOTA_PLAN = f"""
{_WITH_SAMPLES}
SELECT target::BIGINT AS target, stratum, n AS n_rows, quota, step_size, start_pos,
       part < 200 AS floor_used
FROM plans
"""

STRATUM_TIME_RANK = (
    f"{_WITH_SAMPLES} SELECT stratum, pos + 1 AS rn, {TRIP_COLUMNS} FROM placed"
)

SYSTEMATIC_SAMPLE = (
    f"{_WITH_SAMPLES} SELECT stratum, pos, {TRIP_COLUMNS} FROM working_sample"
)

MINIMUM_SIZE_SAMPLE = f"""
{_WITH_SAMPLES} SELECT stratum, pos, weight, {TRIP_COLUMNS} FROM minimum_sample
"""

FRACTIONAL_STEP_SAMPLE = f"""
{_WITH_SAMPLES},
wanted AS (
    SELECT stratum, (2 * unnest(range(quota)) + 1) * n // (2 * quota) AS pos
    FROM plans WHERE kind = 'minimum')
SELECT stratum, pos, {TRIP_COLUMNS} FROM placed JOIN wanted USING (stratum, pos)
"""

REPRESENTATIVENESS = f"""
{_WITH_SAMPLES},
shares AS (
    SELECT stratum, n AS n_population, count(*) AS n_sample, n / total AS share_population,
           count(*) / sum(count(*)) OVER () AS share_sample
    FROM working_sample GROUP BY stratum, n, total)
SELECT *, abs(share_population - share_sample) AS abs_err, max(abs_err) OVER () AS max_abs_err
FROM shares
"""

SAMPLE_VS_POPULATION_LONG = f"""
{_WITH_SAMPLES}
SELECT stratum, origin, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM (SELECT stratum, 'population' AS origin FROM stratified
      UNION ALL SELECT stratum, 'sample' FROM working_sample)
GROUP BY stratum, origin
"""

SAMPLE_MONTH_COVERAGE = f"""
{_WITH_SAMPLES}
SELECT stratum, month(placed.tpep_pickup_datetime)::INT AS pickup_month, count(*) AS n_population,
       count(weight) AS n_sample, count(weight) / count(*) AS sampling_rate
FROM placed LEFT JOIN working_sample USING (stratum, pos) GROUP BY ALL
"""

SAMPLE_ESTIMATE_ERROR = f"""
{_WITH_SAMPLES},
truth AS (
    SELECT measure, avg(amount) AS population_mean
    FROM clean UNPIVOT (amount FOR measure IN (fare_amount, trip_distance)) GROUP BY ALL),
estimates AS (
    SELECT measure, avg(amount) AS sample_mean, sum(amount * weight) / sum(weight) AS weighted_mean
    FROM minimum_sample UNPIVOT (amount FOR measure IN (fare_amount, trip_distance)) GROUP BY ALL)
SELECT *, weighted_mean / population_mean - 1 AS rel_error FROM truth JOIN estimates USING (measure)
"""

LAYER_COUNTS = f"""
{_WITH_SAMPLES}, {labelled_trips_sql("working_sample")},
layers AS (
    SELECT 1 AS place, 'raw' AS layer, count(*) AS n_rows FROM raw
    UNION ALL SELECT 2, 'silver', count(*) FROM clean
    UNION ALL SELECT 3, 'sample', count(*) FROM working_sample
    UNION ALL SELECT 4, 'timed', count(*) FROM timed
    UNION ALL SELECT 5, 'card', count(*) FROM card)
SELECT layer, n_rows,
       100 * (1 - n_rows / nullif(lag(n_rows) OVER (ORDER BY place), 0)) AS pct_dropped
FROM layers
"""

NEYMAN_QUOTA_PLAN = f"""
{_WITH_SAMPLES},
spreads AS (
    SELECT stratum, coalesce(stddev_samp(fare_amount), 0) AS std FROM stratified GROUP BY ALL),
floored AS (
    SELECT *, least(n, 200) AS n_least, sum(quota - least(n, 200)) OVER () AS n_spare
    FROM plans JOIN spreads USING (stratum) WHERE kind = 'minimum'),
taken AS (
    SELECT stratum FROM (SELECT *, unnest(range(n_least + 1, n + 1)) AS size FROM floored)
    QUALIFY row_number() OVER (ORDER BY n * std / sqrt(size * (size - 1)) DESC, size / n, stratum)
        <= n_spare),
quotas AS (
    SELECT *, n_least + (SELECT count(*) FROM taken WHERE stratum = floored.stratum) AS best
    FROM floored)
SELECT stratum, n AS n_population, std, quota AS proportional_quota, best AS neyman_quota,
       sqrt(sum(n * (n - quota) * std * std / quota) OVER ()) / total AS proportional_error,
       sqrt(sum(n * (n - best) * std * std / best) OVER ()) / total AS neyman_error
FROM quotas
"""

SAMPLE_DISTRIBUTION_GAP = f"""
{_WITH_SAMPLES},
marked AS (
    SELECT placed.fare_amount, placed.trip_distance, weight,
           dayofyear(placed.tpep_pickup_datetime)::DOUBLE AS day_of_year
    FROM placed LEFT JOIN minimum_sample USING (stratum, pos)),
shares AS (
    SELECT DISTINCT measure, at_value,
           count(weight) OVER downwards / count(weight) OVER whole AS share_sample,
           count(*) OVER downwards / count(*) OVER whole AS share_population
    FROM marked UNPIVOT (at_value FOR measure IN (fare_amount, trip_distance, day_of_year))
    WINDOW whole AS (PARTITION BY measure), downwards AS (whole ORDER BY at_value DESC))
SELECT measure, abs(share_sample - share_population) AS distance, * EXCLUDE (measure) FROM shares
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY distance DESC, at_value DESC) = 1
"""
