-- ROC points of the failure score: (0, 0), then one point per distinct score, highest first.
WITH v AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l AS (SELECT p, y FROM v WHERE p IS NOT NULL AND y IN (0, 1)),
t AS (SELECT CAST(sum(y) AS DOUBLE) AS npos, CAST(count(*) - sum(y) AS DOUBLE) AS nneg FROM l),
d AS (SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM l GROUP BY p),
c AS (SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp,
             row_number() OVER (ORDER BY p DESC) AS step FROM d)
SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM t WHERE npos > 0 AND nneg > 0
UNION ALL
SELECT CAST(step AS INTEGER), p, fp / nneg, tp / npos FROM c, t WHERE npos > 0 AND nneg > 0
