-- Top categories per dimension by mean score, against the portfolio mean.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
pm AS (SELECT avg(p) AS m FROM l),
u AS (
  SELECT 'contract_type' AS dimension, coalesce(contract_type, 'Unknown') AS category, p, supplier_id FROM l
  UNION ALL SELECT 'supplier_profile', coalesce(supplier_profile, 'Unknown'), p, supplier_id FROM l
  UNION ALL SELECT 'commodity', coalesce(commodity, 'Unknown'), p, supplier_id FROM l
  UNION ALL SELECT 'region', coalesce(region, 'Unknown'), p, supplier_id FROM l
  UNION ALL SELECT 'confidence_band', coalesce(confidence_band, 'Unknown'), p, supplier_id FROM l),
g AS (SELECT dimension, category, avg(p) AS mean_p, count(DISTINCT supplier_id) AS supplier_count, count(*) AS record_count
      FROM u GROUP BY dimension, category),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_p DESC, category ASC) AS rk FROM g)
SELECT dimension, category, CAST(rk AS INTEGER) AS rank, mean_p, mean_p * 100 AS risk_pct, supplier_count, record_count,
       (mean_p - m) * 100 AS points_vs_portfolio
FROM r, pm WHERE rk <= CASE WHEN dimension = 'confidence_band' THEN 10 ELSE 8 END
