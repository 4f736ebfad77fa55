-- Quartiles, 1.5 x IQR whiskers and outliers of the score per outcome.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL AND y IS NOT NULL),
q AS (SELECT y, count(*) AS rows, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
             quantile_cont(p, 0.75) AS q3 FROM l GROUP BY y),
w AS (SELECT q.y, q.rows, q1, median, q3,
             min(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(p) FILTER (WHERE p <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN l ON l.y = q.y GROUP BY q.y, q.rows, q1, median, q3)
SELECT CAST(w.y AS INTEGER) AS y, w.rows, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE p < lower_whisker OR p > upper_whisker) AS outliers
FROM w JOIN l ON l.y = w.y GROUP BY w.y, w.rows, q1, median, q3, lower_whisker, upper_whisker
