-- Closing forecasts known when the period ended, and what later landings added or restated.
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
s AS (SELECT *, CAST(forecast_period || '-01' AS DATE) AS period_start FROM k),
landed AS (SELECT 'now' AS state, * FROM s
           UNION ALL SELECT 'then', * FROM s WHERE loaded_at < CAST(period_start + INTERVAL 1 MONTH AS TIMESTAMP)),
picked AS (SELECT * FROM landed
           QUALIFY row_number() OVER (PARTITION BY state, event_id, forecast_version_date
                                      ORDER BY loaded_at DESC, source_file DESC, forecast_spend DESC NULLS LAST) = 1),
e AS (SELECT programme_id, forecast_period, event_id,
             arg_max(forecast_spend, forecast_version_date) FILTER (state = 'then') AS known,
             arg_max(forecast_spend, forecast_version_date) FILTER (state = 'now') AS latest
      FROM picked WHERE forecast_spend IS NOT NULL AND forecast_version_date <= last_day(period_start) GROUP BY ALL)
SELECT programme_id, forecast_period, coalesce(sum(known), 0) AS reported,
       coalesce(sum(latest) FILTER (known IS NULL), 0) AS late,
       coalesce(sum(coalesce(latest, 0) - known) FILTER (known IS NOT NULL), 0) AS restated,
       coalesce(sum(latest), 0) AS current, count(*) FILTER (known IS NULL) AS late_events,
       count(*) FILTER (coalesce(latest, 0) <> known) AS restated_events
FROM e GROUP BY programme_id, forecast_period
