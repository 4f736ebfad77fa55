-- Headline portfolio figures over rows with a usable score.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts)
SELECT count(*) AS rows,
       count(DISTINCT supplier_id) AS suppliers,
       avg(CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END) AS high_risk_share,
       avg(p) AS mean_p,
       avg(forecast_failed_flag) AS mean_failed,
       avg(CASE WHEN isnan(forecast_stability_score) THEN NULL ELSE forecast_stability_score END) AS mean_stability,
       avg(CASE WHEN isnan(commitment_ratio) THEN NULL ELSE commitment_ratio END) AS mean_commitment_ratio,
       avg(CASE WHEN isnan(variance) THEN NULL ELSE variance END) AS mean_variance,
       avg(revision_number) AS mean_revision,
       avg(days_before_period) AS mean_days_before,
       sum(CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END) AS forecast_total,
       sum(CASE WHEN isnan(actual_spend) THEN NULL ELSE actual_spend END) AS actual_total,
       sum(CASE WHEN isnan(committed_spend) THEN NULL ELSE committed_spend END) AS committed_total
FROM v WHERE p IS NOT NULL
