-- Affordability state, risk-adjusted exposure, concentration and delivery gap.
WITH v AS (
  SELECT programme_id, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS spend,
         CASE WHEN isnan(actual_spend) THEN NULL ELSE actual_spend END AS actual
  FROM scored_forecasts),
k AS (SELECT count(*) AS n, avg(p) AS mean_p, sum(spend) AS f, sum(actual) AS a FROM v WHERE p IS NOT NULL),
per AS (SELECT programme_id, sum(spend * p) AS ar, count(*) FILTER (WHERE spend IS NOT NULL AND p IS NOT NULL) AS c
        FROM v GROUP BY programme_id),
top AS (SELECT list(programme_id ORDER BY ar DESC, programme_id ASC NULLS LAST) AS names
        FROM (SELECT * FROM per WHERE c > 0 ORDER BY ar DESC, programme_id ASC NULLS LAST LIMIT 3)),
e AS (SELECT sum(spend * p) AS ars, sum(spend) AS total FROM v)
SELECT CASE WHEN n = 0 THEN 'no_data' WHEN mean_p >= 0.55 THEN 'pressured' WHEN mean_p >= 0.35 THEN 'narrowing' ELSE 'intact' END AS state,
       CASE WHEN n > 0 THEN mean_p END AS mean_p,
       CASE WHEN n > 0 THEN ars END AS at_risk_spend,
       CASE WHEN n > 0 AND total > 0 THEN ars / total END AS at_risk_share,
       CASE WHEN n > 0 THEN coalesce(names, []) END AS top_programmes,
       CASE WHEN n > 0 THEN f END AS forecast_total,
       CASE WHEN n > 0 THEN a END AS actual_total,
       CASE WHEN n > 0 THEN coalesce(f > 0 AND (f - a) / f > 0.15, false) END AS delivery_gap
FROM k, top, e
