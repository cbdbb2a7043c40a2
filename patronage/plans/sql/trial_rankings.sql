-- One row per client and score: the four delivered models and the two ideal scores.
WITH clients AS (
    SELECT *, treatment_flg AS t, target_flg AS y,
           sum(target_flg * (1 - treatment_flg)) OVER () > sum(treatment_flg * (1 - target_flg)) OVER () AS by_outcome
    FROM trial_scores
)
SELECT client_id, t, y,
       unnest(['score_a', 'score_b', 'score_c', 'score_response', 'ideal_qini', 'ideal_gain']) AS model_name,
       unnest([score_a, score_b, score_c, score_response, y * (2 * t - 1), 2 * (y = t)::INT + if(by_outcome, y, t)])
           AS score
FROM clients
