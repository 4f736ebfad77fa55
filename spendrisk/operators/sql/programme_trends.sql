-- The trend rule per programme over its monthly means.
WITH v AS (
  SELECT programme_id, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])')
              THEN CAST(forecast_period || '-01' AS DATE) END AS month
  FROM scored_forecasts),
m AS (SELECT programme_id, month, avg(p) AS mean_p FROM v
      WHERE p IS NOT NULL AND month IS NOT NULL AND programme_id IS NOT NULL GROUP BY programme_id, month),
r AS (SELECT programme_id, mean_p, row_number() OVER (PARTITION BY programme_id ORDER BY month DESC) AS rn FROM m),
a AS (SELECT programme_id, count(*) AS months, avg(mean_p) FILTER (WHERE rn <= 3) AS recent,
             avg(mean_p) FILTER (WHERE rn BETWEEN 4 AND 6) AS prev_long,
             avg(mean_p) FILTER (WHERE rn >= 2) AS prev_short FROM r GROUP BY programme_id),
b AS (SELECT programme_id, months, CASE WHEN months >= 2 THEN recent END AS recent,
             CASE WHEN months < 2 THEN NULL WHEN months > 3 THEN prev_long ELSE prev_short END AS previous FROM a)
SELECT programme_id, CAST(months AS INTEGER) AS months, recent AS recent_mean, previous AS previous_mean,
       recent - previous AS delta,
       CASE WHEN recent - previous IS NULL THEN NULL WHEN recent - previous > 0.05 THEN 'building'
            WHEN recent - previous < -0.05 THEN 'easing' ELSE 'stable' END AS direction
FROM b
