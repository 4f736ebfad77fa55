-- Ranking, calibration error and threshold metrics per programme and overall.
WITH v AS (
  SELECT programme_id,
         CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         forecast_failed_flag AS y
  FROM scored_forecasts),
l0 AS (SELECT programme_id, p, y FROM v WHERE p IS NOT NULL AND y IN (0, 1)),
l AS (SELECT 'PROGRAMME' AS scope, programme_id, p, y FROM l0
      UNION ALL SELECT 'ALL', NULL, p, y FROM l0),
d AS (SELECT scope, programme_id, p, sum(y) AS pos, count(*) - sum(y) AS neg FROM l GROUP BY scope, programme_id, p),
c AS (SELECT scope, programme_id, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY scope, programme_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
             CAST(sum(pos) OVER (PARTITION BY scope, programme_id ORDER BY p DESC) AS DOUBLE) AS tp,
             CAST(sum(neg) OVER (PARTITION BY scope, programme_id ORDER BY p DESC) AS DOUBLE) AS fp FROM d),
g AS (SELECT scope, programme_id, count(*) AS rows, sum(y) AS positives, count(*) - sum(y) AS negatives,
             avg((p - y) * (p - y)) AS brier,
             CAST(count(*) FILTER (WHERE y = 1 AND p >= 0.5) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE y = 0 AND p >= 0.5) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE y = 1 AND p < 0.5) AS DOUBLE) AS fn,
             CAST(count(*) FILTER (WHERE y = 0 AND p < 0.5) AS DOUBLE) AS tn
      FROM l GROUP BY scope, programme_id),
r AS (SELECT c.scope, c.programme_id, sum(pos * (below + 0.5 * neg)) AS auc_sum,
             sum(pos * tp / (tp + fp)) AS ap_sum
      FROM c GROUP BY c.scope, c.programme_id),
m AS (SELECT g.*, r.auc_sum, r.ap_sum,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall_1
      FROM g JOIN r ON g.scope = r.scope AND g.programme_id IS NOT DISTINCT FROM r.programme_id)
SELECT scope, programme_id, rows, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN auc_sum / (CAST(positives AS DOUBLE) * negatives) END AS roc_auc,
       CASE WHEN positives > 0 THEN ap_sum / positives END AS average_precision,
       brier,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy,
       precision_1, recall_1,
       CASE WHEN precision_1 + recall_1 = 0 THEN 0.0 ELSE 2 * precision_1 * recall_1 / (precision_1 + recall_1) END AS f1_1
FROM m
