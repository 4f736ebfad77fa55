-- Latest readable period: total forecast, mean score and band.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS spend,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])') THEN forecast_period END AS period
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL AND period IS NOT NULL),
latest AS (SELECT max(period) AS period FROM l),
agg AS (SELECT latest.period AS latest_period, coalesce(sum(spend), 0.0) AS forecast_total, avg(p) AS mean_p
        FROM latest LEFT JOIN l ON l.period = latest.period GROUP BY latest.period)
SELECT latest_period, CASE WHEN latest_period IS NULL THEN NULL ELSE forecast_total END AS forecast_total, mean_p,
       CASE WHEN mean_p IS NULL THEN 'Unknown' WHEN mean_p <= 0.25 THEN 'Green' WHEN mean_p <= 0.5 THEN 'Amber' ELSE 'Red' END AS band
FROM agg
