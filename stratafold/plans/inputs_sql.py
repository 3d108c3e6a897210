"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Every rule is written out explicitly, independently of the Spark code under test.
"""

TRIP_COLUMNS = """
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, file_month"""


def _nullify_non_finite_sql(*columns: str) -> str:
    return ", ".join(
        f"IF(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in columns
    )


_CANONICAL_COLUMNS = f"""
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    {_nullify_non_finite_sql("passenger_count", "trip_distance", "ratecodeid")},
    store_and_fwd_flag, pulocationid, dolocationid, payment_type::BIGINT AS payment_type,
    {_nullify_non_finite_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
    {_nullify_non_finite_sql("improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")},
    file_month"""

MAIN_TRIPS = f"raw AS (SELECT {_CANONICAL_COLUMNS} FROM trips)"

ALL_TRIPS = f"""raw AS (
    SELECT {_CANONICAL_COLUMNS}, source FROM (
        SELECT *, 'trips' AS source FROM trips
        UNION ALL BY NAME SELECT *, 'trips_int' AS source FROM trips_int
        UNION ALL BY NAME SELECT *, 'trips_legacy' AS source FROM trips_legacy))"""

IS_CLEAN = """
    fare_amount > 0 AND trip_distance > 0 AND trip_distance < 200
    AND tpep_pickup_datetime < tpep_dropoff_datetime AND (ratecodeid IS NULL OR ratecodeid <> 99)
    AND pulocationid IS NOT NULL AND payment_type IS NOT NULL
    AND year(tpep_pickup_datetime) = 2024"""

CLEAN = f"clean AS (SELECT * FROM raw WHERE {IS_CLEAN})"

STRATIFIED = """stratified AS (
    SELECT clean.*,
           IF(isodow(tpep_pickup_datetime) >= 6, 'Finde', 'Laborable') AS day_type,
           CASE WHEN is_airport THEN 'Aeropuerto' WHEN borough = 'Manhattan' THEN 'Manhattan'
                ELSE 'Otros' END AS zone_class,
           IF(payment_type = 1, 'Tarjeta', 'NoTarjeta') AS pay_class,
           day_type || '|' || zone_class || '|' || pay_class AS stratum
    FROM clean LEFT JOIN zones ON pulocationid = locationid)"""

CLEAN_TRIPS = f"{MAIN_TRIPS}, {CLEAN}"
STRATIFIED_TRIPS = f"{CLEAN_TRIPS}, {STRATIFIED}"

QUOTA_PLANS = """sizes AS (
    SELECT stratum, count(*) AS n, sum(count(*)) OVER () AS total FROM stratified GROUP BY stratum),
plans AS (
    SELECT *, (target * n + total - 1) // total AS part,
           least(n, greatest(200, part))::BIGINT AS quota, n // quota AS step_size,
           ('0x' || left(md5(stratum || '|42'), 8))::BIGINT % step_size AS start_pos
    FROM (SELECT *, 'working' AS kind, 80000 AS target FROM sizes
          UNION ALL
          SELECT *, 'minimum', (9604 * total + total + 9602) // (total + 9603) FROM sizes))"""

_TIME_ORDER = f"tpep_pickup_datetime, {TRIP_COLUMNS}".replace(",", " NULLS FIRST,")

RANKED = f"""placed AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {_TIME_ORDER}) - 1 AS pos
    FROM stratified)"""

SAMPLES = f"""{QUOTA_PLANS}, {RANKED},
samples AS (
    SELECT *, n / quota AS weight FROM placed JOIN plans USING (stratum)
    WHERE pos % step_size = start_pos AND pos // step_size < quota),
working_sample AS (SELECT * FROM samples WHERE kind = 'working'),
minimum_sample AS (SELECT * FROM samples WHERE kind = 'minimum')"""


def labelled_trips_sql(trips_table: str) -> str:
    """Build the ``timed``, ``cap``, ``capped`` and labelled ``card`` CTEs from clean trips."""
    return f"""timed AS (
    SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count,
                      coalesce(congestion_surcharge, 0) AS congestion_surcharge,
                      coalesce(airport_fee, 0) AS airport_fee),
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60
               AS trip_duration_min,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_dow,
           month(tpep_pickup_datetime)::INT AS pickup_month
    FROM {trips_table} WHERE trip_duration_min > 0 AND trip_duration_min < 180),
cap AS (
    SELECT min(tip_amount) AS cap FROM (
        SELECT tip_amount FROM timed WHERE tip_amount IS NOT NULL
        QUALIFY 100 * count(*) OVER (ORDER BY tip_amount) >= 99 * count(*) OVER ())),
capped AS (
    SELECT *, (SELECT cap FROM cap) AS tip_cap,
           IF(tip_amount > (SELECT cap FROM cap), (SELECT cap FROM cap), tip_amount) AS capped_tip
    FROM timed),
card AS (
    SELECT *, IF(capped_tip / fare_amount > 0.2::DOUBLE, 1, 0) AS high_tip
    FROM capped WHERE payment_type = 1)"""


CARD_TRIPS = f"{STRATIFIED_TRIPS}, {labelled_trips_sql('stratified')}"

# Check isfinite explicitly: DuckDB skips range filters that Parquet's min/max statistics
# appear to satisfy, and those statistics ignore NaN.
IS_USABLE = "y IN (0, 1) AND yhat IN (0, 1) AND isfinite(p) AND p BETWEEN 0 AND 1"

USABLE_SCORES = f"used AS (SELECT * FROM test_scores WHERE {IS_USABLE})"

CONFUSION_COUNTS = """
    count(*) AS n_rows,
    count(*) FILTER (y = 1 AND yhat = 1) AS tp, count(*) FILTER (y = 0 AND yhat = 0) AS tn,
    count(*) FILTER (y = 0 AND yhat = 1) AS fp, count(*) FILTER (y = 1 AND yhat = 0) AS fn"""

RATES = """
    (tp + tn) / (tp + tn + fp + fn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (recall + specificity) / 2 AS balanced_acc,
    coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
             / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc"""


def curve(scores_table: str, keys: str) -> str:
    """Build a subquery of cumulative TP/FP counts per group and distinct score, highest first."""
    return f"""(
    SELECT *, row_number() OVER downwards AS point,
           (sum(n_pos) OVER downwards)::BIGINT AS tp, (sum(n_neg) OVER downwards)::BIGINT AS fp,
           (sum(n_pos) OVER (PARTITION BY {keys}))::BIGINT AS n_positive,
           (sum(n_neg) OVER (PARTITION BY {keys}))::BIGINT AS n_negative
    FROM (SELECT {keys}, p, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg
          FROM {scores_table} GROUP BY ALL)
    WINDOW downwards AS (PARTITION BY {keys} ORDER BY p DESC))"""


def areas(scores_table: str, keys: str) -> str:
    """Build a subquery that computes AUC-ROC, AUC-PR and average precision per group."""
    return f"""(
    SELECT {keys}, n_positive, n_negative,
           sum(n_pos * (n_negative - fp + n_neg / 2)) / nullif(n_positive::DOUBLE * n_negative, 0)
               AS auc_roc,
           sum(n_pos * (tp / (tp + fp) + earlier) / 2 / n_positive)
               FILTER (n_positive > 0 AND n_negative > 0) AS auc_pr,
           sum(n_pos * (tp / (tp + fp)) / n_positive)
               FILTER (n_positive > 0 AND n_negative > 0) AS average_precision
    FROM (SELECT *, lag(tp / (tp + fp), 1, tp / (tp + fp))
                        OVER (PARTITION BY {keys} ORDER BY point) AS earlier
          FROM {curve(scores_table, keys)})
    GROUP BY {keys}, n_positive, n_negative)"""
