-- Raw revision rows that cannot be keyed, counted per reason (first failing check wins).
WITH r AS (
  SELECT programme_id, commodity, regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS supplier_id,
         CASE WHEN regexp_full_match(forecast_period, '\d{4}-(0[1-9]|1[0-2])') THEN forecast_period END AS period,
         CASE WHEN regexp_full_match(forecast_version_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
                THEN TRY_CAST(substr(forecast_version_date, 1, 10) AS DATE)
              WHEN regexp_full_match(forecast_version_date, '\d{2}/\d{2}/\d{4}')
                THEN TRY_CAST(substr(forecast_version_date, 7, 4) || '-' || substr(forecast_version_date, 4, 2) || '-'
                              || substr(forecast_version_date, 1, 2) AS DATE) END AS vdate,
         source_file, loaded_at
  FROM forecast_revisions),
q AS (SELECT CASE WHEN programme_id IS NULL THEN 'missing programme_id'
                  WHEN supplier_id IS NULL THEN 'missing supplier_id'
                  WHEN commodity IS NULL THEN 'missing commodity'
                  WHEN period IS NULL THEN 'invalid forecast_period'
                  WHEN vdate IS NULL THEN 'invalid forecast_version_date' END AS quarantine_reason,
             source_file, loaded_at FROM r)
SELECT quarantine_reason, count(*) AS rows, count(DISTINCT source_file) AS source_files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM q WHERE quarantine_reason IS NOT NULL GROUP BY quarantine_reason
