-- Scores in 30 equal-width bins over [min, max], split by outcome.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT * FROM v WHERE p IS NOT NULL),
r AS (SELECT min(p) AS lo, max(p) AS hi FROM l),
b AS (SELECT y, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((p - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END AS bin,
             lo, hi FROM l, r)
SELECT CAST(bin AS INTEGER) AS bin, CAST(y AS INTEGER) AS y,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30) END AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS bin_high,
       count(*) AS count
FROM b GROUP BY bin, y, lo, hi
