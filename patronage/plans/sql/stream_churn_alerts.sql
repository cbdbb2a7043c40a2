SELECT customer_id, sale_date AS last_purchase, sale_date + 91 AS alert_date,
       lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS returned_on,
       coalesce(returned_on, max(sale_date) OVER () + 1) - sale_date AS silent_days
FROM (SELECT DISTINCT customer_id, sale_date FROM clean_lines)
QUALIFY silent_days > 90
