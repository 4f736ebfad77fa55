-- Exposure state, lead alert theme, best contract type and hotspots (one row).
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
s AS (SELECT avg(CASE WHEN isnan(otif_pct) THEN NULL ELSE otif_pct END) AS otif, avg(avg_lead_time_days) AS lead,
             avg(quality_incidents_ytd) AS quality,
             avg(CASE WHEN isnan(forecast_stability_score) THEN NULL ELSE forecast_stability_score END) AS stability,
             avg(abs(CASE WHEN previous_forecast_spend IS NULL OR previous_forecast_spend = 0 THEN 0.0
                          ELSE forecast_change / previous_forecast_spend END)) AS change_pct,
             count(*) FILTER (WHERE forecast_change_direction = 'UP') AS ups,
             count(*) FILTER (WHERE forecast_change_direction = 'DOWN') AS downs,
             avg(programme_change_count) AS change_count,
             avg(CASE WHEN isnan(programme_scope_churn_index) THEN NULL ELSE programme_scope_churn_index END) AS churn,
             avg(CASE WHEN isnan(programme_change_impact_index) THEN NULL ELSE programme_change_impact_index END) AS impact
      FROM v WHERE p IS NOT NULL),
h AS (
  SELECT 1 AS o, 'supplier_delay_risk' AS family,
         list_filter([CASE WHEN otif < 85 THEN 'otif' END, CASE WHEN lead > 30 THEN 'lead_time' END,
                      CASE WHEN quality > 2 THEN 'quality' END], lambda x: x IS NOT NULL) AS hits FROM s
  UNION ALL
  SELECT 2, 'cost_volatility',
         list_filter([CASE WHEN stability < 0.5 THEN 'stability' END, CASE WHEN change_pct > 0.3 THEN 'change_pct' END,
                      CASE WHEN ups + downs > 0 AND greatest(ups, downs) / (ups + downs) < 0.6 THEN 'direction' END],
                     lambda x: x IS NOT NULL) FROM s
  UNION ALL
  SELECT 3, 'demand_spike',
         list_filter([CASE WHEN change_count > 5 THEN 'change_count' END, CASE WHEN churn > 1.5 THEN 'scope_churn' END,
                      CASE WHEN impact > 1.5 THEN 'change_impact' END], lambda x: x IS NOT NULL) FROM s),
st AS (SELECT family, CASE WHEN len(hits) >= 2 THEN 'Red' WHEN len(hits) = 1 THEN 'Amber' ELSE 'Green' END AS status FROM h),
ev AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
el AS (SELECT * FROM ev WHERE p IS NOT NULL),
u AS (
  SELECT 'contract_type' AS dimension, coalesce(contract_type, 'Unknown') AS category, p FROM el
  UNION ALL SELECT 'supplier_profile', coalesce(supplier_profile, 'Unknown'), p FROM el
  UNION ALL SELECT 'commodity', coalesce(commodity, 'Unknown'), p FROM el),
g AS (SELECT dimension, category, avg(p) AS mean_p FROM u GROUP BY dimension, category),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_p DESC, category) AS rk FROM g)
        WHERE rk <= 8),
sm AS (SELECT supplier_id, avg(p) AS mean_p FROM el GROUP BY supplier_id),
x AS (SELECT * FROM (SELECT 'best_contract' AS item, category AS value, mean_p FROM top WHERE dimension = 'contract_type'
               ORDER BY mean_p ASC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst_contract', category, mean_p FROM top WHERE dimension = 'contract_type'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_profile', category, mean_p FROM top WHERE dimension = 'supplier_profile'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_commodity', category, mean_p FROM top WHERE dimension = 'commodity'
               ORDER BY mean_p DESC, category ASC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'riskiest_supplier', supplier_id, mean_p FROM sm
               ORDER BY mean_p DESC, supplier_id ASC NULLS LAST LIMIT 1)),
k AS (SELECT count(*) AS n, avg(p) AS mean_p FROM v WHERE p IS NOT NULL)
SELECT CASE WHEN n = 0 THEN 'no_data' WHEN mean_p >= 0.55 THEN 'elevated' WHEN mean_p >= 0.35 THEN 'uneven' ELSE 'contained' END AS state,
       CASE WHEN n > 0 THEN mean_p END AS mean_p,
       CASE WHEN n = 0 THEN NULL
            WHEN (SELECT status FROM st WHERE family = 'supplier_delay_risk') <> 'Green' THEN 'supplier_delay'
            WHEN (SELECT status FROM st WHERE family = 'cost_volatility') <> 'Green' THEN 'cost_volatility'
            ELSE 'none' END AS lead_theme,
       CASE WHEN n > 0 THEN (SELECT value FROM x WHERE item = 'best_contract') END AS best_contract,
       CASE WHEN n > 0 THEN (SELECT value FROM x WHERE item = 'riskiest_profile') END AS riskiest_profile,
       CASE WHEN n > 0 THEN (SELECT value FROM x WHERE item = 'riskiest_commodity') END AS riskiest_commodity,
       CASE WHEN n > 0 THEN (SELECT value FROM x WHERE item = 'riskiest_supplier') END AS riskiest_supplier
FROM k
