WITH vocabulary AS (
    SELECT scope, product_id FROM scoped_lines WHERE observed GROUP BY ALL HAVING count(DISTINCT basket_id) >= 5
), shares AS (
    SELECT scope AS context, customer_id,
           round(sum(amount), 2) / sum(round(sum(amount), 2)) OVER (PARTITION BY scope, customer_id) AS p
    FROM scoped_lines JOIN vocabulary USING (scope, product_id)
    WHERE observed GROUP BY scope, customer_id, product_id HAVING round(sum(amount), 2) > 0
)
SELECT context, customer_id, count(p) AS n_products, coalesce(exp(-sum(p * ln(p))), 0) AS taste_diversity
FROM context_rfm_labels LEFT JOIN shares USING (context, customer_id)
GROUP BY context, customer_id
