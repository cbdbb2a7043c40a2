WITH customers AS (
    SELECT window_id, customer_id, actual_clv, monetary, fold != 'test' AS trains,
           (1 - recency / greatest(max(recency) FILTER (fold != 'test') OVER peers, 1)
              + frequency / greatest(max(frequency) FILTER (fold != 'test') OVER peers, 1)
              + monetary / greatest(max(monetary) FILTER (fold != 'test') OVER peers, 1)) / 3 AS score
    FROM walkforward_features JOIN walkforward_labels USING (window_id, customer_id)
    JOIN walkforward_split USING (window_id, customer_id)
    WHERE window_id <= 3
    WINDOW peers AS (PARTITION BY window_id)
), training AS (
    SELECT window_id, avg(actual_clv) AS mean_label, avg(score) AS mean_score,
           greatest(median(actual_clv), 1) / greatest(median(monetary), 1) AS ratio
    FROM customers WHERE trains GROUP BY window_id
)
SELECT window_id, customer_id, actual_clv, mean_label AS mean_forecast, monetary * ratio AS monetary_forecast,
       greatest(0, score * mean_label / if(mean_score > 0, mean_score, 1)) AS rfm_forecast
FROM customers JOIN training USING (window_id)
WHERE NOT trains
