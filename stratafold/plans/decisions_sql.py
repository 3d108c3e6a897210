"""DuckDB reference SQL for the queries in :mod:`stratafold.plans.decisions`."""

from stratafold.plans.inputs_sql import CONFUSION_COUNTS, RATES, USABLE_SCORES, curve

FOLD_CONFUSION = f"""
WITH {USABLE_SCORES} SELECT *, {RATES} FROM (SELECT run_id, fold, {CONFUSION_COUNTS} FROM used GROUP BY ALL)
"""

CONFUSION_MATRIX = f"""
WITH {USABLE_SCORES}
SELECT run_id, actual, predicted, count(*) FILTER (y = actual AND yhat = predicted) AS n_rows,
       n_rows / nullif(count(*) FILTER (y = actual), 0) AS row_share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM used)
GROUP BY run_id, actual, predicted
"""

PER_CLASS_METRICS = f"""
WITH {USABLE_SCORES}
SELECT run_id, label, count(*) FILTER (y = label) AS n_actual,
       count(*) FILTER (yhat = label) AS n_predicted,
       count(*) FILTER (y = label AND yhat = label) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
       coalesce(n_correct / nullif(n_actual, 0), 0) AS recall,
       coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS f1
FROM (SELECT *, unnest([0, 1]) AS label FROM used) GROUP BY run_id, label
"""

BASELINE_METRICS = f"""
WITH {USABLE_SCORES}, logged AS (SELECT run_id, count(*) AS n_logged FROM test_scores GROUP BY ALL)
SELECT run_id, count(*) AS n_rows, n_logged - n_rows AS n_ignored, avg(y) AS prevalence,
       (prevalence > 0.5)::INT AS majority_class,
       greatest(prevalence, 1 - prevalence) AS base_accuracy, 0.5::DOUBLE AS base_auc_roc,
       prevalence AS base_auc_pr, 2 * prevalence / (1 + prevalence) AS base_f1,
       0::DOUBLE AS base_mcc, 0.5::DOUBLE AS base_balanced_acc,
       avg((y = yhat)::INT) AS model_accuracy,
       count(*) FILTER (y = yhat) > greatest(sum(y), sum(1 - y)) AS beats_majority
FROM used JOIN logged USING (run_id) GROUP BY run_id, n_logged
"""

_WITH_SWEEP = f"""WITH {USABLE_SCORES},
cuts AS (
    SELECT run_id, i, i / 40 AS threshold, y, (p >= threshold)::INT AS yhat
    FROM (SELECT run_id, y, p, unnest(range(2, 39))::INT AS i FROM used)),
sweep AS (SELECT *, {RATES} FROM (SELECT run_id, i, threshold, {CONFUSION_COUNTS} FROM cuts GROUP BY ALL))"""

THRESHOLD_SWEEP = f"""
{_WITH_SWEEP} SELECT run_id, i, threshold, tp, tn, fp, fn, precision, recall, f1, mcc FROM sweep
"""

BEST_THRESHOLD = f"""
{_WITH_SWEEP}
SELECT run_id, first(threshold ORDER BY f1 DESC, i) AS threshold, max(f1) AS best_f1,
       max(f1) FILTER (i = 20) AS default_f1
FROM sweep GROUP BY run_id
"""

COST_OPTIMAL_THRESHOLD = f"""
{_WITH_SWEEP}
SELECT run_id, cost_fp, cost_fn, threshold, fp, fn, cost_fp * fp + cost_fn * fn AS total_cost,
       max(total_cost) FILTER (i = 20) OVER (PARTITION BY run_id, cost_fp, cost_fn) AS default_cost
FROM (SELECT *, unnest([1, 5, 1]) AS cost_fp, unnest([1, 1, 5]) AS cost_fn FROM sweep)
QUALIFY row_number() OVER (PARTITION BY run_id, cost_fp, cost_fn ORDER BY total_cost, i) = 1
"""

MIN_RECALL_THRESHOLD = f"""
WITH {USABLE_SCORES}
SELECT run_id, min_recall_pct, p AS threshold, tp, fp, tp / (tp + fp) AS precision,
       tp / n_positive AS recall
FROM (SELECT *, unnest([50, 80, 95]) AS min_recall_pct FROM {curve("used", "run_id")})
WHERE n_positive > 0 AND 100 * tp >= min_recall_pct * n_positive
QUALIFY row_number() OVER (PARTITION BY run_id, min_recall_pct ORDER BY precision DESC, p DESC) = 1
"""
