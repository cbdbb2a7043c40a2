WITH staged AS (
    SELECT *, (y > 0)::INT AS buyer, if(y > 0 AND buy_chance > 0, y, NULL) AS spend,
           forecast / buy_chance - spend AS miss,
           avg((y > 0)::INT) OVER (peers ORDER BY buy_chance DESC) AS precision_here,
           sum((y <= 0)::INT) OVER (peers ORDER BY buy_chance)
             - sum((y <= 0)::INT) OVER (PARTITION BY window_id, model_name, buy_chance) / 2 AS beaten
    FROM ranked_forecasts WHERE buy_chance IS NOT NULL WINDOW peers AS (PARTITION BY window_id, model_name)
)
SELECT window_id, model_name, count(*) AS n, sum(buyer)::BIGINT AS n_buyers, 1 - avg(buyer) AS zero_rate,
       avg(beaten) FILTER (buyer = 1) / nullif(sum(1 - buyer), 0) AS auc_roc,
       avg(precision_here) FILTER (buyer = 1) AS auc_pr,
       2 * sum(buyer * (buy_chance >= 0.5)::INT) / nullif(sum(buyer + (buy_chance >= 0.5)::INT), 0) AS f1,
       avg((buy_chance - buyer) ** 2) AS brier, avg(abs(miss)) AS spend_mae, sqrt(avg(miss ** 2)) AS spend_rmse,
       if(min(spend) < max(spend), 1 - avg(miss ** 2) / var_pop(spend), NULL) AS spend_r2,
       100 * avg(abs(miss) / spend) AS spend_mape
FROM staged
GROUP BY window_id, model_name
