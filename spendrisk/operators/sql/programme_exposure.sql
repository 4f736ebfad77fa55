-- Programmes ranked by total forecast times mean score.
WITH v AS (
  SELECT programme_id, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS spend
  FROM scored_forecasts),
g AS (SELECT programme_id, avg(p) AS mean_p, coalesce(sum(spend), 0.0) AS forecast_total, count(*) AS rows
      FROM v WHERE p IS NOT NULL GROUP BY programme_id),
r AS (SELECT *, forecast_total * mean_p AS expected_at_risk_spend,
             row_number() OVER (ORDER BY forecast_total * mean_p DESC, programme_id ASC NULLS LAST) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, programme_id, mean_p, mean_p * 100 AS risk_pct, forecast_total, rows,
       expected_at_risk_spend
FROM r WHERE rk <= 10
