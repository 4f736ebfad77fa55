-- Control state, risk trend and the Red alert families (one row; no fitted model, so no driver).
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
st AS (SELECT o, family, CASE WHEN len(hits) >= 2 THEN 'Red' WHEN len(hits) = 1 THEN 'Amber' ELSE 'Green' END AS status FROM h),
tv AS (
  SELECT CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])')
              THEN CAST(forecast_period || '-01' AS DATE) END AS month
  FROM scored_forecasts),
tm AS (SELECT month, avg(p) AS mean_p FROM tv WHERE p IS NOT NULL AND month IS NOT NULL GROUP BY month),
tr AS (SELECT mean_p, row_number() OVER (ORDER BY month DESC) AS rn, count(*) OVER () AS months FROM tm),
ta AS (SELECT max(months) AS months, avg(mean_p) FILTER (WHERE rn <= 3) AS recent,
             avg(mean_p) FILTER (WHERE rn BETWEEN 4 AND 6) AS prev_long,
             avg(mean_p) FILTER (WHERE rn >= 2) AS prev_short FROM tr),
tb AS (SELECT months, recent, CASE WHEN months > 3 THEN prev_long ELSE prev_short END AS previous FROM ta WHERE months >= 2),
k AS (SELECT count(*) AS n, avg(CASE WHEN isnan(forecast_stability_score) THEN NULL ELSE forecast_stability_score END) AS mean_stability,
             avg(CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END) AS high_risk_share FROM v WHERE p IS NOT NULL)
SELECT CASE WHEN n = 0 THEN 'no_data' WHEN mean_stability < 0.45 THEN 'strained'
            WHEN high_risk_share >= 0.35 THEN 'mixed' ELSE 'steady' END AS state,
       CASE WHEN n > 0 THEN mean_stability END AS mean_stability,
       CASE WHEN n > 0 THEN high_risk_share END AS high_risk_share,
       CASE WHEN n > 0 THEN (SELECT CASE WHEN recent - previous > 0.05 THEN 'building' WHEN recent - previous < -0.05 THEN 'easing'
                                         ELSE 'stable' END FROM tb) END AS trend,
       CASE WHEN n > 0 THEN coalesce((SELECT list(family ORDER BY o) FROM st WHERE status = 'Red'), []) END AS red_alerts,
       CAST(NULL AS VARCHAR) AS first_driver
FROM k
