-- Sorted distinct values of the four filter columns.
WITH u AS (
  SELECT 'programme_id' AS column_name, programme_id AS value FROM scored_forecasts
  UNION SELECT 'region', region FROM scored_forecasts
  UNION SELECT 'contract_type', contract_type FROM scored_forecasts
  UNION SELECT 'supplier_profile', supplier_profile FROM scored_forecasts)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM u WHERE value IS NOT NULL
