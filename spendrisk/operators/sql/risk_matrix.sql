-- Region by contract type mean risk, axes ordered by their mean cell risk.
WITH v AS (
  SELECT *, CASE WHEN isnan(predicted_failure_probability) THEN NULL ELSE predicted_failure_probability END AS p
  FROM scored_forecasts),
cells AS (SELECT region, contract_type, avg(p) * 100 AS risk_pct FROM v
          WHERE p IS NOT NULL AND region IS NOT NULL AND contract_type IS NOT NULL GROUP BY region, contract_type),
ro AS (SELECT region, row_number() OVER (ORDER BY avg(risk_pct) DESC, region ASC) AS region_order FROM cells GROUP BY region),
co AS (SELECT contract_type, row_number() OVER (ORDER BY avg(risk_pct) DESC, contract_type ASC) AS contract_order
       FROM cells GROUP BY contract_type)
SELECT c.region, c.contract_type, c.risk_pct, CAST(ro.region_order AS INTEGER) AS region_order,
       CAST(co.contract_order AS INTEGER) AS contract_order
FROM cells c JOIN ro ON c.region = ro.region JOIN co ON c.contract_type = co.contract_type
