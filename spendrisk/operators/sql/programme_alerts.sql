-- The three alert families for every programme (null is a group).
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
s AS (SELECT programme_id, avg(CASE WHEN isnan(otif_pct) THEN NULL ELSE otif_pct END) AS otif, avg(avg_lead_time_days) AS lead,
             avg(quality_incidents_ytd) AS quality,
             avg(CASE WHEN isnan(forecast_stability_score) THEN NULL ELSE forecast_stability_score END) AS stability,
             avg(abs(CASE WHEN previous_forecast_spend IS NULL OR previous_forecast_spend = 0 THEN 0.0
                          ELSE forecast_change / previous_forecast_spend END)) AS change_pct,
             count(*) FILTER (WHERE forecast_change_direction = 'UP') AS ups,
             count(*) FILTER (WHERE forecast_change_direction = 'DOWN') AS downs,
             avg(programme_change_count) AS change_count,
             avg(CASE WHEN isnan(programme_scope_churn_index) THEN NULL ELSE programme_scope_churn_index END) AS churn,
             avg(CASE WHEN isnan(programme_change_impact_index) THEN NULL ELSE programme_change_impact_index END) AS impact
      FROM v WHERE p IS NOT NULL GROUP BY programme_id),
h AS (
  SELECT programme_id, 1 AS o, 'supplier_delay_risk' AS family,
         list_filter([CASE WHEN otif < 85 THEN 'otif' END, CASE WHEN lead > 30 THEN 'lead_time' END,
                      CASE WHEN quality > 2 THEN 'quality' END], lambda x: x IS NOT NULL) AS hits FROM s
  UNION ALL
  SELECT programme_id, 2, 'cost_volatility',
         list_filter([CASE WHEN stability < 0.5 THEN 'stability' END, CASE WHEN change_pct > 0.3 THEN 'change_pct' END,
                      CASE WHEN ups + downs > 0 AND greatest(ups, downs) / (ups + downs) < 0.6 THEN 'direction' END],
                     lambda x: x IS NOT NULL) FROM s
  UNION ALL
  SELECT programme_id, 3, 'demand_spike',
         list_filter([CASE WHEN change_count > 5 THEN 'change_count' END, CASE WHEN churn > 1.5 THEN 'scope_churn' END,
                      CASE WHEN impact > 1.5 THEN 'change_impact' END], lambda x: x IS NOT NULL) FROM s)
SELECT programme_id, family, len(hits) / 3.0 AS score,
       CASE WHEN len(hits) >= 2 THEN 'Red' WHEN len(hits) = 1 THEN 'Amber' ELSE 'Green' END AS status, hits
FROM h
