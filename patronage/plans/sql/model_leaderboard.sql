WITH board AS (
    SELECT model_name, row_number() OVER (ORDER BY round(avg(norm_gini), 12) DESC, model_name)::INT AS model_rank,
           CASE WHEN regexp_matches(lower(model_name), 'mean predictor|monetary|rfm score') THEN 'Simple Baselines'
                WHEN regexp_matches(lower(model_name), 'bg/nbd') THEN 'Probabilistic'
                WHEN regexp_matches(lower(model_name), 'linear|ridge') THEN 'Linear'
                WHEN regexp_matches(lower(model_name), 'gbm|boost') THEN 'Gradient Boosting'
                WHEN regexp_matches(lower(model_name), 'hurdle') THEN 'Two-Stage (Hurdle)'
                WHEN regexp_matches(lower(model_name), 'ziln|optdist|mcd') THEN 'Deep Learning (ZILN-family)'
                WHEN regexp_matches(lower(model_name), 'drnn') THEN 'Deep Learning (Sequence)'
                ELSE 'Other' END AS category,
           count(*)::INT AS n_windows, avg(norm_gini) AS gini_mean, stddev_samp(norm_gini) AS gini_std,
           avg(capture_10) AS capture_10_mean, stddev_samp(capture_10) AS capture_10_std,
           avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std
    FROM forecast_ranking_metrics JOIN forecast_error_metrics USING (window_id, model_name) GROUP BY model_name
), baseline AS (SELECT * FROM board WHERE lower(model_name) LIKE '%monetary%' ORDER BY model_rank LIMIT 1)
SELECT model_name, model_rank, category, model_rank = min(model_rank) OVER (PARTITION BY category) AS best_in_category,
       * EXCLUDE (model_name, model_rank, category), gini_mean - (SELECT gini_mean FROM baseline) AS delta_gini,
       capture_10_mean - (SELECT capture_10_mean FROM baseline) AS delta_capture_10,
       mae_mean - (SELECT mae_mean FROM baseline) AS delta_mae
FROM board
