-- Risk-weighted spend, its share of all forecast spend, and the top three programmes.
WITH v AS (
  SELECT programme_id, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS spend
  FROM scored_forecasts),
per AS (SELECT programme_id, sum(spend * p) AS ar, count(*) FILTER (WHERE spend IS NOT NULL AND p IS NOT NULL) AS n
        FROM v GROUP BY programme_id),
top AS (SELECT list(programme_id ORDER BY ar DESC, programme_id ASC NULLS LAST) AS names
        FROM (SELECT * FROM per WHERE n > 0 ORDER BY ar DESC, programme_id ASC NULLS LAST LIMIT 3)),
tot AS (SELECT sum(spend * p) AS at_risk_spend, sum(spend) AS forecast_total FROM v)
SELECT at_risk_spend, forecast_total,
       CASE WHEN forecast_total > 0 THEN at_risk_spend / forecast_total END AS at_risk_share,
       coalesce(names, []) AS top_programmes
FROM tot, top
