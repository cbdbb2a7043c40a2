-- The distinct delivered test rows with their ranks by forecast (r) and by outcome (ideal).
SELECT *, later_spend AS y, count(*) OVER peers AS n,
       row_number() OVER (peers ORDER BY forecast DESC, customer_id) AS r,
       row_number() OVER (peers ORDER BY later_spend DESC, customer_id) AS ideal
FROM (SELECT DISTINCT * FROM backtest_forecasts)
WHERE fold = 'test' AND forecast IS NOT NULL AND later_spend IS NOT NULL
WINDOW peers AS (PARTITION BY window_id, model_name)
