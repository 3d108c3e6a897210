"""DuckDB reference SQL for the queries in :mod:`stratafold.plans.curves` with exact results."""

from stratafold.plans.inputs_sql import USABLE_SCORES, areas, curve

_WITH_FOLDS = f"""WITH {USABLE_SCORES},
curves AS {curve("used", "run_id, fold")}, areas AS {areas("used", "run_id, fold")}"""

ROC_POINTS = f"""
{_WITH_FOLDS}
SELECT run_id, fold, point, p AS threshold, tp, fp, fp / greatest(n_negative, 1) AS fpr,
       tp / greatest(n_positive, 1) AS tpr
FROM curves
UNION ALL SELECT DISTINCT run_id, fold, 0, NULL, 0, 0, 0, 0 FROM used
"""

PR_POINTS = f"""
{_WITH_FOLDS}
SELECT run_id, fold, point, p AS threshold, tp, fp, tp / greatest(n_positive, 1) AS recall,
       tp / (tp + fp) AS precision, prevalence
FROM curves JOIN (SELECT run_id, avg(y) AS prevalence FROM used GROUP BY ALL) USING (run_id)
"""

GAIN_CURVE = f"""
WITH {USABLE_SCORES}
SELECT run_id, point, p AS threshold, tp + fp AS n_contacted, tp AS n_captured,
       (tp + fp) / (n_positive + n_negative) AS fraction, tp / greatest(n_positive, 1) AS gain,
       gain / fraction AS lift
FROM {curve("used", "run_id")}
"""

ROC_BAND = f"""
{_WITH_FOLDS},
readings AS (
    SELECT run_id, fold, i::INT AS i,
           max(CASE WHEN i = 0 THEN 0 WHEN n_neg = 0 THEN tp
                    ELSE tp - n_pos * (199 * fp - i * n_negative) / (199 * n_neg) END / n_positive)
               AS tpr
    FROM (SELECT *, unnest(range(199 * (fp - n_neg) // n_negative, 199 * fp // n_negative + 1)) AS i
          FROM curves WHERE n_positive > 0 AND n_negative > 0)
    WHERE i * n_negative BETWEEN 199 * (fp - n_neg) AND 199 * fp GROUP BY 1, 2, 3)
SELECT run_id, i, i / 199 AS fpr, count(*)::INT AS n_folds, avg(tpr) AS mean_tpr,
       stddev_pop(tpr) AS std_tpr, greatest(0, mean_tpr - std_tpr) AS band_low,
       least(1, mean_tpr + std_tpr) AS band_high
FROM readings GROUP BY run_id, i
"""

AUC_ROC = f"""
{_WITH_FOLDS}, pooled AS (SELECT run_id, auc_roc AS pooled_auc_roc FROM {areas("used", "run_id")})
SELECT run_id, fold, n_positive, n_negative, auc_roc, pooled_auc_roc
FROM areas JOIN pooled USING (run_id)
"""

PR_AREAS = f"""
{_WITH_FOLDS}
SELECT run_id, fold, n_positive + n_negative AS n_rows, auc_pr, average_precision FROM areas
"""

AUC_CONFIDENCE = f"""
{_WITH_FOLDS},
placed AS (
    SELECT *, IF(y = 1, (n_negative - fp + n_neg / 2) / n_negative, (tp - n_pos / 2) / n_positive)
                  AS placement
    FROM used JOIN curves USING (run_id, fold, p) WHERE n_positive > 1 AND n_negative > 1)
SELECT run_id, fold, n_positive, n_negative, avg(placement) FILTER (y = 1) AS auc_roc,
       sqrt(var_samp(placement) FILTER (y = 1) / n_positive
            + var_samp(placement) FILTER (y = 0) / n_negative) AS std_error,
       greatest(0, auc_roc - 1.959963984540054 * std_error) AS ci_low,
       least(1, auc_roc + 1.959963984540054 * std_error) AS ci_high, ci_low > 0.5 AS beats_guessing
FROM placed GROUP BY run_id, fold, n_positive, n_negative
"""
