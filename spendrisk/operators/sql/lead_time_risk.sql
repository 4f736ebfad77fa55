-- Mean score in five right-closed lead-time buckets; empty buckets kept.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         days_before_period AS d
  FROM scored_forecasts),
l AS (SELECT p, d,
             CASE WHEN d <= 30 THEN 1 WHEN d <= 60 THEN 2 WHEN d <= 90 THEN 3 WHEN d <= 120 THEN 4 ELSE 5 END AS b
      FROM v WHERE p IS NOT NULL AND d IS NOT NULL),
buckets AS (SELECT * FROM (VALUES (1, '<=30d'), (2, '31-60d'), (3, '61-90d'), (4, '91-120d'), (5, '>120d')) AS t(o, label))
SELECT CAST(o AS INTEGER) AS bucket_order, label AS bucket, avg(p) AS mean_p, avg(p) * 100 AS risk_pct,
       CAST(count(l.p) AS BIGINT) AS rows
FROM buckets LEFT JOIN l ON l.b = buckets.o GROUP BY o, label
