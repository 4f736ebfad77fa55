-- Five highest- and five lowest-risk suppliers. The attribute shown is the smallest non-null value.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
pm AS (SELECT avg(p) AS m FROM l),
g AS (SELECT supplier_id, avg(p) AS mean_p, count(*) AS rows, min(commodity) AS commodity, min(contract_type) AS contract_type,
             min(supplier_profile) AS supplier_profile, min(region) AS region FROM l GROUP BY supplier_id),
r AS (SELECT *, row_number() OVER (ORDER BY mean_p DESC, supplier_id ASC NULLS LAST) AS hi,
                row_number() OVER (ORDER BY mean_p ASC, supplier_id DESC NULLS FIRST) AS lo FROM g),
b AS (SELECT 'highest' AS watch_group, hi AS position, * FROM r WHERE hi <= 5
      UNION ALL SELECT 'lowest', lo, * FROM r WHERE lo <= 5)
SELECT watch_group, CAST(position AS INTEGER) AS position, supplier_id, mean_p, mean_p * 100 AS risk_pct, rows,
       (mean_p - m) * 100 AS points_vs_portfolio, commodity, contract_type, supplier_profile, region
FROM b, pm
