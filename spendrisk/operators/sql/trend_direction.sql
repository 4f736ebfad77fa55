-- Recent against earlier monthly means of the score (period months; the data always has them).
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])')
              THEN CAST(forecast_period || '-01' AS DATE) END AS month
  FROM scored_forecasts),
m AS (SELECT month, avg(p) AS mean_p FROM v WHERE p IS NOT NULL AND month IS NOT NULL GROUP BY month),
r AS (SELECT mean_p, row_number() OVER (ORDER BY month DESC) AS rn, count(*) OVER () AS months FROM m),
a AS (SELECT max(months) AS months, avg(mean_p) FILTER (WHERE rn <= 3) AS recent,
             avg(mean_p) FILTER (WHERE rn BETWEEN 4 AND 6) AS prev_long,
             avg(mean_p) FILTER (WHERE rn >= 2) AS prev_short FROM r),
b AS (SELECT months, recent, CASE WHEN months > 3 THEN prev_long ELSE prev_short END AS previous FROM a WHERE months >= 2)
SELECT 'forecast_period' AS source_column, CAST(months AS INTEGER) AS months, recent AS recent_mean,
       previous AS previous_mean, recent - previous AS delta,
       CASE WHEN recent - previous > 0.05 THEN 'building' WHEN recent - previous < -0.05 THEN 'easing' ELSE 'stable' END AS direction
FROM b
