WITH usual AS (
    SELECT customer_id, country FROM clean_lines WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT customer_id, DATE '2011-12-10' - max(sale_date) AS recency, count(DISTINCT invoice) AS frequency,
       round(sum(revenue), 2)::DOUBLE AS monetary, monetary / frequency AS avg_order_value,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase, max(usual.country) AS country
FROM clean_lines LEFT JOIN usual USING (customer_id)
GROUP BY customer_id
