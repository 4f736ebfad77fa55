-- Mean score per forecast month (periods that read as YYYY-MM).
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])')
              THEN CAST(forecast_period || '-01' AS DATE) END AS month
  FROM scored_forecasts)
SELECT month, avg(p) AS mean_p, avg(p) * 100 AS risk_pct, count(*) AS rows
FROM v WHERE p IS NOT NULL AND month IS NOT NULL GROUP BY month
