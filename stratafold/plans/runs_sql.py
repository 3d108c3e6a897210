"""DuckDB SQL equivalents of the queries in :mod:`stratafold.plans.runs`."""

from stratafold.plans.inputs_sql import (
    CONFUSION_COUNTS,
    IS_USABLE,
    RATES,
    USABLE_SCORES,
    areas,
)

_METRICS = "auc_roc, auc_pr, f1, mcc, balanced_acc, precision, recall, accuracy"
_METRIC_NAMES = str(_METRICS.split(", "))

# 0.975 quantiles of Student's t-distribution for 1 to 12 degrees of freedom.
_T_QUANTILES = """[12.7062047361747, 4.30265272974946, 3.18244630528371, 2.77644510519779,
    2.57058183563631, 2.44691185114497, 2.36462425159278, 2.30600413520417, 2.26215716279820,
    2.22813885198627, 2.20098516009164, 2.17881282966723]"""

_WITH_METRICS = f"""WITH {USABLE_SCORES},
rates AS (SELECT *, {RATES} FROM (SELECT run_id, fold, {CONFUSION_COUNTS} FROM used GROUP BY ALL)),
metrics AS (
    SELECT run_id, fold, n_rows, {_METRICS}
    FROM rates JOIN {areas("used", "run_id, fold")} USING (run_id, fold)),
cells AS (SELECT * FROM metrics UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRICS}))),
known AS (SELECT * FROM cells WHERE value IS NOT NULL),
spreads AS (
    SELECT run_id, metric, count(*)::INT AS n_folds, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, max(value) AS max_value,
           IF(abs(mean) > 1e-14, 100 * std / mean, NULL) AS cv_pct
    FROM known GROUP BY run_id, metric)"""

EVALUATION_REPORT = f"""
{_WITH_METRICS}
SELECT run_id, metric, mean, std, cv_pct,
       mean - CASE metric WHEN 'auc_roc' THEN 0.5 WHEN 'auc_pr' THEN share
                          WHEN 'accuracy' THEN greatest(share, 1 - share) END AS vs_baseline
FROM spreads JOIN (SELECT run_id, avg(y) AS share FROM used GROUP BY ALL) USING (run_id)
"""

FOLD_METRICS = f"{_WITH_METRICS} SELECT * FROM metrics"

METRIC_VARIABILITY = f"""
{_WITH_METRICS}
SELECT * EXCLUDE (t), mean - t * std / sqrt(n_folds) AS ci_low,
       mean + t * std / sqrt(n_folds) AS ci_high
FROM (SELECT *, ({_T_QUANTILES})[n_folds - 1]::DOUBLE AS t FROM spreads)
"""

METRIC_BOX_SUMMARY = f"""
{_WITH_METRICS},
boxes AS (
    SELECT run_id, metric, count(*)::INT AS n_folds, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           1.5 * (q3 - q1) + 1e-9 AS reach
    FROM known GROUP BY run_id, metric)
SELECT run_id, metric, n_folds, q1, median, q3,
       least(q1, min(value) FILTER (value >= q1 - reach)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + reach)) AS whisker_high,
       (count(*) FILTER (value NOT BETWEEN q1 - reach AND q3 + reach))::INT AS n_outliers
FROM known JOIN boxes USING (run_id, metric) GROUP BY run_id, metric, n_folds, q1, median, q3
"""

METRIC_VIOLIN = f"""
{_WITH_METRICS},
grids AS (
    SELECT run_id, metric, i, min_value + (max_value - min_value) * i / 99 AS x,
           std * pow(n_folds, -0.2) AS h
    FROM (SELECT *, unnest(range(100))::INT AS i FROM spreads WHERE max_value - min_value > 1e-9))
SELECT run_id, metric, i, x,
       avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grids JOIN known USING (run_id, metric) GROUP BY ALL
"""

METRIC_PROFILE = f"""
{_WITH_METRICS},
corners AS (
    SELECT corner::INT AS corner, ({_METRIC_NAMES})[corner % 5 + 1] AS metric,
           2 * pi() * (corner % 5) / 5 AS angle
    FROM range(6) AS numbers (corner))
SELECT run_id, corner, metric, angle, avg(value) AS mean
FROM cells JOIN corners USING (metric) GROUP BY ALL
"""

METRIC_FOLD_HEATMAP = f"""
{_WITH_METRICS}
SELECT run_id, metric, fold, list_position({_METRIC_NAMES}, metric) AS metric_no, value FROM cells
"""

AUC_SCATTER = f"""
{_WITH_METRICS}
SELECT run_id, coalesce(fold::VARCHAR, 'mean') AS point, count(*)::INT AS n_folds,
       avg(auc_roc) AS auc_roc, avg(auc_pr) AS auc_pr
FROM metrics WHERE auc_roc IS NOT NULL GROUP BY run_id, ROLLUP (fold)
"""

_WITH_GAPS = f"""WITH {USABLE_SCORES},
trained AS (SELECT * FROM train_scores WHERE {IS_USABLE}),
gaps AS (
    SELECT run_id, fold, test.n_positive + test.n_negative AS n_test,
           coalesce(train.n_positive + train.n_negative, 0) AS n_train, test.auc_roc AS auc_test,
           train.auc_roc AS auc_train, auc_train - auc_test AS gap, test.auc_pr
    FROM {areas("used", "run_id, fold")} AS test
    LEFT JOIN {areas("trained", "run_id, fold")} AS train USING (run_id, fold))"""

OVERFIT_GAP = f"""
{_WITH_GAPS} SELECT * EXCLUDE (auc_pr), avg(gap) OVER (PARTITION BY run_id) AS mean_gap FROM gaps
"""

BEST_FOLD = f"""
{_WITH_GAPS},
leaders AS (
    SELECT run_id, fold, auc_test AS auc_roc, auc_pr, gap, auc_pr - abs(gap) AS score FROM gaps
    QUALIFY score >= max(score) OVER (PARTITION BY run_id) - 1e-12)
SELECT * FROM leaders QUALIFY fold = min(fold) OVER (PARTITION BY run_id)
"""

IMPORTANCE_STABILITY = """
WITH features AS (
    SELECT run_id, feature, count(*) AS n_values, avg(importance) AS mean_importance,
           stddev_samp(importance) AS std_importance
    FROM importances WHERE isfinite(importance) GROUP BY ALL)
SELECT run_id, (row_number() OVER leading_first)::INT AS place, * EXCLUDE (run_id)
FROM features
WINDOW leading_first AS (PARTITION BY run_id ORDER BY round(mean_importance, 14) DESC, feature)
QUALIFY place <= 12
"""

FOLD_PARTITION_CHECK = """
WITH seen AS (
    SELECT run_id, count(*) AS n_rows, count(DISTINCT example_id) AS n_examples,
           list_sort(list(DISTINCT fold::BIGINT)) AS folds
    FROM test_scores GROUP BY ALL),
shared AS (
    SELECT run_id, count(*) AS n_shared
    FROM (SELECT run_id FROM test_scores GROUP BY run_id, example_id HAVING min(fold) < max(fold))
    GROUP BY ALL),
sizes AS (
    SELECT run_id, min(n) AS smallest_fold, max(n) AS largest_fold
    FROM (SELECT run_id, fold, count(DISTINCT example_id) AS n FROM test_scores GROUP BY ALL)
    GROUP BY ALL)
SELECT run_id, num_folds, coalesce(n_rows, 0) AS n_rows, coalesce(n_examples, 0) AS n_examples,
       coalesce(len(folds), 0) AS n_folds_seen, coalesce(n_shared, 0) AS n_shared, smallest_fold,
       largest_fold, shared.n_shared IS NULL AS is_disjoint,
       coalesce(folds = range(num_folds), false) AS is_complete
FROM seen JOIN sizes USING (run_id) LEFT JOIN shared USING (run_id)
FULL JOIN model_runs USING (run_id)
"""

FOLD_LEAK_AUDIT = """
WITH trained AS (
    SELECT run_id, fold, list(DISTINCT example_id) AS train FROM train_scores GROUP BY ALL),
tested AS (SELECT run_id, fold, list(DISTINCT example_id) AS test FROM test_scores GROUP BY ALL),
known AS (SELECT run_id, list(DISTINCT example_id) AS examples FROM test_scores GROUP BY ALL)
SELECT run_id, fold, len(train) AS n_train, coalesce(len(test), 0) AS n_test,
       len(list_intersect(train, coalesce(test, []))) AS n_leaked,
       coalesce(len(examples) - len(list_intersect(examples, list_concat(train, test))), 0)
           AS n_unused,
       n_leaked = 0 AND n_unused = 0 AS is_clean
FROM trained LEFT JOIN tested USING (run_id, fold) LEFT JOIN known USING (run_id)
"""
