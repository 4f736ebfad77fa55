-- Median of each PCA feature over all prepared revisions.
WITH r AS (
  SELECT programme_id, commodity, regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS supplier_id,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])') THEN forecast_period END AS forecast_period,
         CASE WHEN regexp_full_match(forecast_version_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
                THEN TRY_CAST(substr(forecast_version_date, 1, 10) AS DATE)
              WHEN regexp_full_match(forecast_version_date, '\d{2}/\d{2}/\d{4}')
                THEN TRY_CAST(substr(forecast_version_date, 7, 4) || '-' || substr(forecast_version_date, 4, 2) || '-'
                              || substr(forecast_version_date, 1, 2) AS DATE) END AS forecast_version_date,
         CASE WHEN isnan(forecast_spend) THEN NULL ELSE forecast_spend END AS forecast_spend,
         CASE WHEN isnan(actual_spend) THEN NULL ELSE actual_spend END AS actual_spend,
         forecast_failed_flag,
         CASE WHEN regexp_full_match(forecast_period_end_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
                THEN TRY_CAST(substr(forecast_period_end_date, 1, 10) AS DATE)
              WHEN regexp_full_match(forecast_period_end_date, '\d{2}/\d{2}/\d{4}')
                THEN TRY_CAST(substr(forecast_period_end_date, 7, 4) || '-' || substr(forecast_period_end_date, 4, 2) || '-'
                              || substr(forecast_period_end_date, 1, 2) AS DATE) END AS forecast_period_end_date,
         confidence_band,
         CASE WHEN isnan(committed_spend) THEN NULL ELSE committed_spend END AS committed_spend,
         po_count, programme_change_count,
         CASE WHEN isnan(programme_scope_churn_index) THEN NULL ELSE programme_scope_churn_index END AS programme_scope_churn_index,
         CASE WHEN isnan(programme_change_impact_index) THEN NULL ELSE programme_change_impact_index END AS programme_change_impact_index,
         source_file, loaded_at
  FROM forecast_revisions),
k AS (SELECT programme_id || '|' || supplier_id || '|' || commodity || '|' || forecast_period AS event_id, *
      FROM r WHERE programme_id IS NOT NULL AND supplier_id IS NOT NULL AND commodity IS NOT NULL
        AND forecast_period IS NOT NULL AND forecast_version_date IS NOT NULL),
clean AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, forecast_version_date
                               ORDER BY loaded_at DESC, source_file DESC, forecast_spend DESC NULLS LAST,
                                        actual_spend DESC NULLS LAST, forecast_failed_flag DESC NULLS LAST,
                                        forecast_period_end_date DESC NULLS LAST, confidence_band DESC NULLS LAST,
                                        committed_spend DESC NULLS LAST, po_count DESC NULLS LAST,
                                        programme_change_count DESC NULLS LAST,
                                        programme_scope_churn_index DESC NULLS LAST,
                                        programme_change_impact_index DESC NULLS LAST) AS rn FROM k)
  WHERE rn = 1),
keyed_sup AS (SELECT *, regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS sid FROM supplier_attributes),
first_sup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY source_row) AS rn FROM keyed_sup WHERE sid <> '')
      WHERE rn = 1),
sup AS (SELECT sid AS supplier_id, contract_type, strategic_flag, new_supplier_flag, supplier_profile, region, payment_terms,
       CASE WHEN isnan(otif_pct) THEN NULL ELSE otif_pct END AS otif_pct, avg_lead_time_days, quality_incidents_ytd,
       TRY_CAST(nullif(regexp_extract(payment_terms, '(\d+)', 1), '') AS INTEGER) AS payment_terms_days,
       CAST(CASE WHEN strategic_flag = 'Yes' THEN 1 WHEN strategic_flag = 'No' THEN 0 END AS INTEGER) AS strategic_flag_num,
       CAST(CASE WHEN new_supplier_flag = 'Yes' THEN 1 WHEN new_supplier_flag = 'No' THEN 0 END AS INTEGER) AS new_supplier_flag_num
FROM first_sup),
h AS (SELECT *,
             CAST(row_number() OVER (PARTITION BY event_id ORDER BY forecast_version_date) AS INTEGER) AS revision_number,
             lag(forecast_spend) OVER (PARTITION BY event_id ORDER BY forecast_version_date) AS previous_forecast_spend
      FROM clean),
prepared AS (
  SELECT h.event_id, h.programme_id, h.supplier_id, h.commodity, h.forecast_period, h.forecast_version_date,
         h.forecast_spend, h.actual_spend, h.forecast_failed_flag, h.forecast_period_end_date, h.confidence_band,
         h.committed_spend, h.po_count, h.programme_change_count, h.programme_scope_churn_index,
         h.programme_change_impact_index, h.revision_number, h.previous_forecast_spend,
         h.forecast_spend - h.previous_forecast_spend AS forecast_change,
         CASE WHEN h.forecast_spend - h.previous_forecast_spend > 0 THEN 'UP'
              WHEN h.forecast_spend - h.previous_forecast_spend < 0 THEN 'DOWN'
              WHEN h.forecast_spend - h.previous_forecast_spend = 0 THEN 'FLAT' END AS forecast_change_direction,
         CASE WHEN h.forecast_spend IS NULL OR h.forecast_spend = 0 THEN NULL
              ELSE abs(h.forecast_spend - h.previous_forecast_spend) / h.forecast_spend END AS forecast_stability_score,
         last_day(CAST(h.forecast_period || '-01' AS DATE)) AS period_end_date,
         CAST(datediff('day', h.forecast_version_date, last_day(CAST(h.forecast_period || '-01' AS DATE))) AS INTEGER) AS days_before_period,
         CASE WHEN h.forecast_spend IS NULL OR h.forecast_spend = 0 THEN NULL ELSE h.committed_spend / h.forecast_spend END AS commitment_ratio,
         h.actual_spend - h.committed_spend AS actual_minus_committed,
         h.actual_spend - h.forecast_spend AS variance,
         abs(h.actual_spend - h.forecast_spend) AS absolute_error,
         CAST(month(h.forecast_version_date) AS INTEGER) AS forecast_version_month,
         CAST(quarter(h.forecast_version_date) AS INTEGER) AS forecast_version_quarter,
         CAST(month(CAST(h.forecast_period || '-01' AS DATE)) AS INTEGER) AS forecast_period_month,
         CASE WHEN h.previous_forecast_spend IS NULL OR h.previous_forecast_spend = 0 THEN 0.0
              ELSE (h.forecast_spend - h.previous_forecast_spend) / h.previous_forecast_spend END AS forecast_change_pct,
         CASE WHEN h.committed_spend IS NULL OR h.committed_spend = 0 THEN NULL
              ELSE h.forecast_spend / h.committed_spend END AS forecast_to_committed_ratio,
         sup.contract_type, sup.supplier_profile, sup.region, sup.payment_terms, sup.otif_pct, sup.avg_lead_time_days,
         sup.quality_incidents_ytd, sup.payment_terms_days, sup.strategic_flag_num, sup.new_supplier_flag_num
  FROM h LEFT JOIN sup ON h.supplier_id = sup.supplier_id),
l AS (
  SELECT 'forecast_spend' AS feature, CAST(forecast_spend AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'revision_number' AS feature, CAST(revision_number AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'previous_forecast_spend' AS feature, CAST(previous_forecast_spend AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_change' AS feature, CAST(forecast_change AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_stability_score' AS feature, CAST(forecast_stability_score AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'days_before_period' AS feature, CAST(days_before_period AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'committed_spend' AS feature, CAST(committed_spend AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'commitment_ratio' AS feature, CAST(commitment_ratio AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'po_count' AS feature, CAST(po_count AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'programme_change_count' AS feature, CAST(programme_change_count AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'programme_scope_churn_index' AS feature, CAST(programme_scope_churn_index AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'programme_change_impact_index' AS feature, CAST(programme_change_impact_index AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_version_month' AS feature, CAST(forecast_version_month AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_version_quarter' AS feature, CAST(forecast_version_quarter AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_period_month' AS feature, CAST(forecast_period_month AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_change_pct' AS feature, CAST(forecast_change_pct AS DOUBLE) AS v FROM prepared
  UNION ALL SELECT 'forecast_to_committed_ratio' AS feature, CAST(forecast_to_committed_ratio AS DOUBLE) AS v FROM prepared),
m AS (SELECT feature, count(v) AS non_null, median(v) AS median FROM l GROUP BY feature)
SELECT feature, non_null, median, non_null = 0 AS dropped FROM m
