"""DuckDB reference SQL for the calibration bins query in :mod:`stratafold.plans.calibration`."""

from stratafold.plans.inputs_sql import USABLE_SCORES

CALIBRATION_BINS = f"""
WITH {USABLE_SCORES},
sorted AS (SELECT run_id, list(p ORDER BY p) AS v, count(*) - 1 AS last FROM used GROUP BY ALL),
edges AS (
    SELECT run_id, list(above ORDER BY j) AS first_reached,
           list(below + (above - below) * (last * j % 10 / 10) ORDER BY j) AS edge
    FROM (SELECT run_id, last, j, v[last * j // 10 + 1] AS below,
                 v[(last * j + 9) // 10 + 1] AS above
          FROM (SELECT *, unnest(range(11)) AS j FROM sorted))
    GROUP BY run_id),
binned AS (
    SELECT *, len(list_filter(first_reached[2:10], lambda score: score <= p))::INT AS bin
    FROM used JOIN edges USING (run_id))
SELECT run_id, bin, edge[bin + 1] AS edge_low, edge[bin + 2] AS edge_high, count(*) AS n_rows,
       avg(p) AS mean_p, avg(y) AS positive_share
FROM binned GROUP BY ALL
"""
