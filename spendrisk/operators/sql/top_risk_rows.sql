-- The twenty rows with the highest score, labelled programme / supplier / period.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
r AS (SELECT *, row_number() OVER (ORDER BY p DESC, programme_id ASC NULLS LAST, supplier_id ASC NULLS LAST,
                                   forecast_period ASC NULLS LAST, commodity ASC NULLS LAST,
                                   revision_number ASC NULLS LAST) AS rk
      FROM v WHERE p IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS rank,
       coalesce(programme_id, 'NA') || ' / ' || coalesce(supplier_id, 'NA') || ' / ' || coalesce(forecast_period, 'NA') AS label,
       programme_id, supplier_id, commodity, forecast_period, revision_number, p
FROM r WHERE rk <= 20
