"""DuckDB reference SQL for :mod:`stratafold.plans.folds` queries independent of hash order."""

from stratafold.plans.inputs_sql import CARD_TRIPS

_WITH_FOLDS = f"""WITH {CARD_TRIPS},
dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY stratum, high_tip) % 5)::INT AS fold FROM card)"""

K_TRADEOFF = f"""
WITH {CARD_TRIPS},
smallest AS (SELECT stratum, count(*) AS n FROM card GROUP BY ALL ORDER BY n, stratum LIMIT 1)
SELECT k, k AS n_fits, round(100 * (k - 1) / k, 1) AS train_pct, stratum AS smallest_stratum,
       n AS n_smallest, n // k AS rows_per_fold
FROM (SELECT *, unnest([3, 5, 10]) AS k FROM smallest)
"""

FOLD_BALANCE = f"""
{_WITH_FOLDS}
SELECT fold, count(high_tip) AS n_test, (SELECT count(*) FROM card) - n_test AS n_train,
       count(*) FILTER (high_tip = 1) AS n_high, count(*) FILTER (high_tip = 0) AS n_low,
       floor(10000 * n_high / nullif(n_test, 0) + 0.5) / 10000 AS prevalence
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS fold) LEFT JOIN dealt USING (fold) GROUP BY fold
"""

CLASS_BY_FOLD = f"""
{_WITH_FOLDS}
SELECT fold, high_tip, IF(high_tip = 1, 'tip_alta (1)', 'tip_baja (0)') AS class_label,
       count(*) AS n_rows
FROM dealt GROUP BY ALL
"""

_FOLD_COUNTS = ", ".join(f"count(*) FILTER (fold = {f}) AS n_{f}" for f in range(5))
_FOLD_PERCENTAGES = ", ".join(
    f"floor(10000 * n_{f} / nullif(sum(n_{f}) OVER (), 0) + 0.5) / 100 AS pct_{f}"
    for f in range(5)
)

FOLD_COMPOSITION = f"""
{_WITH_FOLDS}
SELECT *, {_FOLD_PERCENTAGES} FROM (SELECT stratum, {_FOLD_COUNTS} FROM dealt GROUP BY ALL)
"""

CATEGORY_INDEX = f"""
{_WITH_FOLDS},
training AS (
    SELECT unnest(list_filter([0, 1, 2, 3, 4], lambda other: other <> dealt.fold)) AS fold,
           day_type, zone_class
    FROM dealt)
SELECT fold, feature, label, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY fold, feature ORDER BY count(*) DESC, label) - 1)::INT
           AS idx
FROM training UNPIVOT (label FOR feature IN (day_type, zone_class)) GROUP BY fold, feature, label
"""
