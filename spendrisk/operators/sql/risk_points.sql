-- Complete (forecast spend, score) pairs with context.
SELECT forecast_spend AS x, predicted_failure_probability AS y, programme_id, supplier_id, commodity, forecast_period
FROM scored_forecasts
WHERE forecast_spend IS NOT NULL AND NOT isnan(forecast_spend)
  AND predicted_failure_probability IS NOT NULL AND NOT isnan(predicted_failure_probability)
