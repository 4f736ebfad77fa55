-- Mean score per revision number.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts)
SELECT revision_number, avg(p) AS mean_p, avg(p) * 100 AS risk_pct, count(*) AS rows
FROM v WHERE p IS NOT NULL AND revision_number IS NOT NULL GROUP BY revision_number
