-- With no scope chosen every usable row is kept and nothing falls back.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts)
SELECT programme_id, supplier_id, commodity, forecast_period, revision_number,
       CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS forecast_spend, p,
       forecast_failed_flag AS y, CAST(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_failure_flag,
       false AS fell_back
FROM v WHERE p IS NOT NULL
