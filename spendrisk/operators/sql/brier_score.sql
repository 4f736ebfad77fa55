-- Mean squared difference between score and outcome.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts)
SELECT count(*) AS rows, avg((p - y) * (p - y)) AS brier FROM v WHERE p IS NOT NULL AND y IN (0, 1)
