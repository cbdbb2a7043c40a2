WITH points AS (
    SELECT model_name, score, sum(count(*)) OVER down::BIGINT AS n_targeted, sum(sum(t)) OVER down::BIGINT AS n_treated,
           sum(sum(1 - t)) OVER down::BIGINT AS n_control, sum(sum(y * t)) OVER down::BIGINT AS y_treated,
           sum(sum(y * (1 - t))) OVER down::BIGINT AS y_control
    FROM trial_rankings GROUP BY model_name, score WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT *, y_treated - if(n_control = 0, 0, y_control * n_treated / n_control) AS qini,
       (if(n_treated = 0, 0, y_treated / n_treated) - if(n_control = 0, 0, y_control / n_control)) * n_targeted
           AS uplift_gain
FROM points
