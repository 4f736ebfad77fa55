-- Actual against predicted failure at threshold 0.5; all four cells.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT y AS actual, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS predicted FROM v WHERE p IS NOT NULL AND y IN (0, 1)),
cells AS (SELECT a AS actual, b AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(a, b))
SELECT CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(count(l.actual) AS BIGINT) AS count
FROM cells c LEFT JOIN l ON l.actual = c.actual AND l.predicted = c.predicted
GROUP BY c.actual, c.predicted
