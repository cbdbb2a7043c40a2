WITH known AS (SELECT * FROM grocery_lines WHERE household_key IS NOT NULL AND day_no IS NOT NULL),
items AS (
    SELECT basket_id, product_id FROM known WHERE day_no <= 546 + (SELECT min(day_no) FROM known)
    GROUP BY basket_id, product_id QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_count
    FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.product_id != b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, sum(co_count) OVER (PARTITION BY product_a)::BIGINT AS mass_a,
       sum(co_count) OVER (PARTITION BY product_b)::BIGINT AS mass_b,
       ln(co_count * sum(co_count) OVER () / (mass_a * mass_b)) AS ppmi
FROM pairs
QUALIFY ppmi > 0
