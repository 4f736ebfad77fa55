-- Per commercial lever, the lowest-risk category (of the top eight) with at least three rows.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
pm AS (SELECT avg(p) AS m FROM l),
u AS (
  SELECT 'contract_type' AS dimension, coalesce(contract_type, 'Unknown') AS category, p FROM l
  UNION ALL SELECT 'supplier_profile', coalesce(supplier_profile, 'Unknown'), p FROM l
  UNION ALL SELECT 'commodity', coalesce(commodity, 'Unknown'), p FROM l
  UNION ALL SELECT 'region', coalesce(region, 'Unknown'), p FROM l),
g AS (SELECT dimension, category, avg(p) AS mean_p, count(*) AS record_count FROM u GROUP BY dimension, category),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_p DESC, category) AS rk FROM g)
        WHERE rk <= 8),
e AS (SELECT *, max(CASE WHEN record_count >= 3 THEN 1 ELSE 0 END) OVER (PARTITION BY dimension) AS any3 FROM top),
best AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_p ASC, category ASC) AS pick FROM e
         WHERE any3 = 0 OR record_count >= 3)
SELECT dimension AS lever, category, mean_p, record_count, (m - mean_p) * 100 AS points_saved FROM best, pm WHERE pick = 1
