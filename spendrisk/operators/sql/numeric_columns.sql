-- Columns holding at least one number (text read after trimming), with the default target marked.
WITH c AS (
  SELECT 'programme_id' AS column_name, 1 AS position, count(*) FILTER (WHERE regexp_full_match(trim(programme_id, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'commodity' AS column_name, 2 AS position, count(*) FILTER (WHERE regexp_full_match(trim(commodity, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'supplier_id' AS column_name, 3 AS position, count(*) FILTER (WHERE regexp_full_match(trim(supplier_id, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_period' AS column_name, 4 AS position, count(*) FILTER (WHERE regexp_full_match(trim(forecast_period, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_version_date' AS column_name, 5 AS position, count(*) FILTER (WHERE regexp_full_match(trim(forecast_version_date, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_spend' AS column_name, 6 AS position, count(*) FILTER (WHERE forecast_spend IS NOT NULL AND NOT isnan(forecast_spend)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'actual_spend' AS column_name, 7 AS position, count(*) FILTER (WHERE actual_spend IS NOT NULL AND NOT isnan(actual_spend)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'variance' AS column_name, 8 AS position, count(*) FILTER (WHERE variance IS NOT NULL AND NOT isnan(variance)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'absolute_error' AS column_name, 9 AS position, count(*) FILTER (WHERE absolute_error IS NOT NULL AND NOT isnan(absolute_error)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_failed_flag' AS column_name, 10 AS position, count(*) FILTER (WHERE forecast_failed_flag IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_period_end_date' AS column_name, 11 AS position, count(*) FILTER (WHERE regexp_full_match(trim(forecast_period_end_date, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'revision_number' AS column_name, 12 AS position, count(*) FILTER (WHERE revision_number IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'previous_forecast_spend' AS column_name, 13 AS position, count(*) FILTER (WHERE previous_forecast_spend IS NOT NULL AND NOT isnan(previous_forecast_spend)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_change' AS column_name, 14 AS position, count(*) FILTER (WHERE forecast_change IS NOT NULL AND NOT isnan(forecast_change)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_change_direction' AS column_name, 15 AS position, count(*) FILTER (WHERE regexp_full_match(trim(forecast_change_direction, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'forecast_stability_score' AS column_name, 16 AS position, count(*) FILTER (WHERE forecast_stability_score IS NOT NULL AND NOT isnan(forecast_stability_score)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'days_before_period' AS column_name, 17 AS position, count(*) FILTER (WHERE days_before_period IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'confidence_band' AS column_name, 18 AS position, count(*) FILTER (WHERE regexp_full_match(trim(confidence_band, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'committed_spend' AS column_name, 19 AS position, count(*) FILTER (WHERE committed_spend IS NOT NULL AND NOT isnan(committed_spend)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'commitment_ratio' AS column_name, 20 AS position, count(*) FILTER (WHERE commitment_ratio IS NOT NULL AND NOT isnan(commitment_ratio)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'po_count' AS column_name, 21 AS position, count(*) FILTER (WHERE po_count IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'actual_minus_committed' AS column_name, 22 AS position, count(*) FILTER (WHERE actual_minus_committed IS NOT NULL AND NOT isnan(actual_minus_committed)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'programme_change_count' AS column_name, 23 AS position, count(*) FILTER (WHERE programme_change_count IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'programme_scope_churn_index' AS column_name, 24 AS position, count(*) FILTER (WHERE programme_scope_churn_index IS NOT NULL AND NOT isnan(programme_scope_churn_index)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'programme_change_impact_index' AS column_name, 25 AS position, count(*) FILTER (WHERE programme_change_impact_index IS NOT NULL AND NOT isnan(programme_change_impact_index)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'contract_type' AS column_name, 26 AS position, count(*) FILTER (WHERE regexp_full_match(trim(contract_type, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'supplier_profile' AS column_name, 27 AS position, count(*) FILTER (WHERE regexp_full_match(trim(supplier_profile, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'region' AS column_name, 28 AS position, count(*) FILTER (WHERE regexp_full_match(trim(region, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'payment_terms' AS column_name, 29 AS position, count(*) FILTER (WHERE regexp_full_match(trim(payment_terms, ' 	
' || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'otif_pct' AS column_name, 30 AS position, count(*) FILTER (WHERE otif_pct IS NOT NULL AND NOT isnan(otif_pct)) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'avg_lead_time_days' AS column_name, 31 AS position, count(*) FILTER (WHERE avg_lead_time_days IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'quality_incidents_ytd' AS column_name, 32 AS position, count(*) FILTER (WHERE quality_incidents_ytd IS NOT NULL) AS numeric_values FROM scored_forecasts
  UNION ALL
  SELECT 'predicted_failure_probability' AS column_name, 33 AS position, count(*) FILTER (WHERE predicted_failure_probability IS NOT NULL AND NOT isnan(predicted_failure_probability)) AS numeric_values FROM scored_forecasts),
q AS (SELECT * FROM c WHERE numeric_values > 0)
SELECT column_name, CAST(position AS INTEGER) AS position, numeric_values,
       CASE WHEN (SELECT count(*) FROM q WHERE column_name = 'forecast_failed_flag') > 0
            THEN column_name = 'forecast_failed_flag'
            ELSE position = (SELECT min(position) FROM q) END AS is_default_target
FROM q
