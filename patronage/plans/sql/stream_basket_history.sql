SELECT client_id, count(*) AS n_transactions,
       round(sum(coalesce(purchase_sum, 0)::DECIMAL(24, 8)), 2)::DOUBLE AS total_purchase_sum,
       sum(n_lines)::BIGINT AS n_product_lines, sum(total_quantity) AS total_quantity,
       min(receipt_time) AS first_receipt, max(receipt_time) AS last_receipt
FROM receipts
GROUP BY client_id
