-- The three named programmes with the highest mean score.
WITH v AS (
  SELECT programme_id, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
g AS (SELECT programme_id, avg(p) AS mean_p, count(*) AS rows FROM v
      WHERE p IS NOT NULL AND programme_id IS NOT NULL GROUP BY programme_id),
r AS (SELECT *, row_number() OVER (ORDER BY mean_p DESC, programme_id ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, programme_id, mean_p, rows FROM r WHERE rk <= 3
