-- Precision and recall per distinct score, then the end point, with the trapezoid area.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT p, y FROM v WHERE p IS NOT NULL AND y IN (0, 1)),
t AS (SELECT CAST(sum(y) AS DOUBLE) AS npos FROM l),
d AS (SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM l GROUP BY p),
c AS (SELECT p, CAST(sum(pos) OVER (ORDER BY p DESC) AS DOUBLE) AS tp,
             CAST(sum(neg) OVER (ORDER BY p DESC) AS DOUBLE) AS fp,
             row_number() OVER (ORDER BY p DESC) - 1 AS step FROM d),
pts AS (SELECT step, p AS threshold, tp / (tp + fp) AS precision, tp / npos AS recall FROM c, t WHERE npos > 0),
all_pts AS (
  SELECT step, threshold, precision, recall FROM pts
  UNION ALL
  SELECT (SELECT count(*) FROM pts), NULL, 1.0, 0.0 FROM t WHERE npos > 0),
ordered AS (
  SELECT recall, precision,
         lag(recall) OVER (ORDER BY (threshold IS NOT NULL), threshold DESC) AS r0,
         lag(precision) OVER (ORDER BY (threshold IS NOT NULL), threshold DESC) AS p0
  FROM all_pts),
area AS (SELECT sum((recall - r0) * (precision + p0) / 2) AS pr_area FROM ordered WHERE r0 IS NOT NULL)
SELECT CAST(step AS INTEGER) AS step, threshold, precision, recall, pr_area FROM all_pts, area
