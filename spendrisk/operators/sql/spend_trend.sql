-- Least-squares line of score on ln(1 + spend), one fitted value per distinct spend.
WITH v AS (
  SELECT forecast_spend AS spend, predicted_failure_probability AS p FROM scored_forecasts
  WHERE forecast_spend IS NOT NULL AND NOT isnan(forecast_spend) AND forecast_spend > -1
    AND predicted_failure_probability IS NOT NULL AND NOT isnan(predicted_failure_probability)),
f AS (SELECT count(*) AS n, count(DISTINCT spend) AS d, regr_slope(p, ln(1 + spend)) AS slope,
             regr_intercept(p, ln(1 + spend)) AS intercept, covar_pop(ln(1 + spend), p) AS cov,
             stddev_pop(ln(1 + spend)) AS sx, stddev_pop(p) AS sp FROM v),
g AS (SELECT *, CASE WHEN sx * sp > 0 THEN cov / (sx * sp) END AS correlation FROM f)
SELECT s.spend AS forecast_spend, least(greatest(intercept + slope * ln(1 + s.spend), 0.0), 1.0) AS trend_probability,
       slope, intercept, correlation,
       CASE WHEN correlation IS NULL THEN 'undefined' WHEN correlation >= 0.2 THEN 'positive'
            WHEN correlation <= -0.2 THEN 'negative' ELSE 'weak' END AS relation
FROM (SELECT DISTINCT spend FROM v) s, g WHERE n >= 2 AND d >= 2
