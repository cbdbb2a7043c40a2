WITH steps AS (
    SELECT *, (n_targeted - lag(n_targeted, 1, 0) OVER along) / 2 AS half_width,
           lag(qini, 1, 0) OVER along AS last_qini, lag(uplift_gain, 1, 0) OVER along AS last_gain
    FROM trial_curves WINDOW along AS (PARTITION BY model_name ORDER BY n_targeted)
), areas AS (
    SELECT model_name,
           sum(half_width * (qini + last_qini)) - max(n_targeted) * arg_max(qini, n_targeted) / 2 AS qini_area,
           sum(half_width * (uplift_gain + last_gain)) - max(n_targeted) * arg_max(uplift_gain, n_targeted) / 2
               AS gain_area
    FROM steps GROUP BY model_name
), tops AS (
    SELECT model_name,
           avg(y) FILTER (t = 1 AND r <= n // 10) - avg(y) FILTER (t = 0 AND r <= n // 10) AS uplift_10,
           avg(y) FILTER (t = 1 AND r <= n // 5) - avg(y) FILTER (t = 0 AND r <= n // 5) AS uplift_20,
           avg(y) FILTER (t = 1 AND r <= 3 * n // 10) - avg(y) FILTER (t = 0 AND r <= 3 * n // 10) AS uplift_30
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, client_id) AS r,
                 count(*) OVER (PARTITION BY model_name) AS n FROM trial_rankings)
    GROUP BY model_name
)
SELECT model_name,
       qini_area / (SELECT qini_area FROM areas WHERE model_name = 'ideal_qini' AND abs(qini_area) > 1e-9) AS qini_auc,
       gain_area / (SELECT gain_area FROM areas WHERE model_name = 'ideal_gain' AND abs(gain_area) > 1e-9) AS auuc,
       uplift_10, uplift_20, uplift_30
FROM areas JOIN tops USING (model_name)
WHERE model_name LIKE 'score%'
