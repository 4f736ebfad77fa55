-- Decile buckets of the score (duplicate edges dropped): mean score, failure rate, rows.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT p, y FROM v WHERE p IS NOT NULL AND y IN (0, 1)),
q AS (SELECT list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM l),
edges AS (SELECT list_sort(e) AS e FROM q),
inner_edges AS (SELECT e, e[2:len(e) - 1] AS mids FROM edges),
b AS (SELECT 1 + len(list_filter(mids, lambda x: x < p)) AS bucket, p, y FROM l, inner_edges WHERE len(e) >= 2)
SELECT CAST(bucket AS INTEGER) AS bucket, avg(p) AS mean_p, avg(y) AS failure_rate, count(*) AS rows
FROM b GROUP BY bucket
