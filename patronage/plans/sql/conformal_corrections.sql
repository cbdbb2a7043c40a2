-- The correction of each calibration rule, interpolated in the sorted scores of a window and model.
WITH sorted AS (
    SELECT window_id, model_name, count(*) AS n,
           list_sort(list(greatest(raw_low - later_spend, later_spend - raw_high))) AS scores
    FROM (SELECT DISTINCT * FROM backtest_forecasts)
    WHERE fold = 'calibration' AND raw_low + raw_high + later_spend IS NOT NULL GROUP BY window_id, model_name
), rules AS (
    SELECT *, unnest(['raw', 'ceiling', 'scaled', 'higher']) AS method,
           unnest([NULL, least(1, ceil(0.95 * (n + 1)) / n) * (n - 1), least(1, 0.95 * (1 + 1 / n)) * (n - 1),
                   ceil(0.95 * (n - 1))]) AS p
    FROM sorted
)
SELECT window_id, model_name, method,
       coalesce(scores[floor(p)::INT + 1] * (1 - p + floor(p)) + scores[ceil(p)::INT + 1] * (p - floor(p)), 0) AS q_hat
FROM rules
