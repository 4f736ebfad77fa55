-- Top twenty groups by mean score for supplier, programme and commodity (null is a group).
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
u AS (SELECT 'supplier_id' AS group_column, supplier_id AS group_value, p FROM l
      UNION ALL SELECT 'programme_id', programme_id, p FROM l
      UNION ALL SELECT 'commodity', commodity, p FROM l),
g AS (SELECT group_column, group_value, avg(p) AS mean_p, count(*) AS rows FROM u GROUP BY group_column, group_value),
r AS (SELECT *, row_number() OVER (PARTITION BY group_column ORDER BY mean_p DESC, group_value ASC NULLS LAST) AS rk FROM g)
SELECT group_column, CAST(rk AS INTEGER) AS rank, group_value, mean_p, rows FROM r WHERE rk <= 20
