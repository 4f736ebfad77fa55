-- Best and worst contract type; riskiest profile, commodity and supplier.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
u AS (
  SELECT 'contract_type' AS dimension, coalesce(contract_type, 'Unknown') AS category, p FROM l
  UNION ALL SELECT 'supplier_profile', coalesce(supplier_profile, 'Unknown'), p FROM l
  UNION ALL SELECT 'commodity', coalesce(commodity, 'Unknown'), p FROM l),
g AS (SELECT dimension, category, avg(p) AS mean_p FROM u GROUP BY dimension, category),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_p DESC, category) AS rk FROM g)
        WHERE rk <= 8),
s AS (SELECT supplier_id, avg(p) AS mean_p FROM l GROUP BY supplier_id)
SELECT * FROM (SELECT 'best_contract' AS item, category AS value, mean_p FROM top WHERE dimension = 'contract_type'
               ORDER BY mean_p ASC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst_contract', category, mean_p FROM top WHERE dimension = 'contract_type'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_profile', category, mean_p FROM top WHERE dimension = 'supplier_profile'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_commodity', category, mean_p FROM top WHERE dimension = 'commodity'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_supplier', supplier_id, mean_p FROM s
               ORDER BY mean_p DESC, supplier_id ASC NULLS LAST LIMIT 1)
