-- History features of every campaign or trial client, 0 where undefined.
SELECT client_id, count(transaction_id) AS n_transactions,
       coalesce(round(sum(purchase_sum::DECIMAL(24, 8)), 2), 0)::DOUBLE AS monetary,
       coalesce(avg(purchase_sum), 0) AS avg_basket_value, coalesce(sum(total_quantity), 0) AS total_quantity,
       coalesce(sum(n_lines), 0)::BIGINT AS n_product_lines,
       coalesce(date_diff('microsecond', max(receipt_time), (SELECT max(receipt_time) FROM receipts)), 0)
           // 86400000000 AS recency_days,
       coalesce(date_diff('microsecond', min(receipt_time), max(receipt_time)), 0) // 86400000000 AS tenure_days,
       coalesce(sum(regular_points_received), 0) + coalesce(sum(express_points_received), 0) AS points_received,
       coalesce(sum(regular_points_spent), 0) + coalesce(sum(express_points_spent), 0) AS points_spent,
       ln(1 + greatest(monetary, 0)) AS log_monetary, ln(1 + n_transactions) AS log_frequency
FROM (SELECT client_id FROM campaign_outcomes UNION SELECT client_id FROM trial_scores)
LEFT JOIN receipts USING (client_id)
GROUP BY client_id
