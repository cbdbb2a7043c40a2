WITH items AS (
    SELECT invoice, stock_code, min(line_no) AS line_no FROM clean_lines WHERE sale_date <= DATE '2011-05-31'
    GROUP BY invoice, stock_code QUALIFY count(*) OVER (PARTITION BY stock_code) >= 5
), baskets AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, count(DISTINCT invoice) OVER () AS n
    FROM (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY line_no, stock_code) <= 60)
)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS co_count, a.holders AS baskets_a,
       b.holders AS baskets_b, greatest(0, ln(count(*) * a.n / (a.holders * b.holders) + 1e-9)) AS ppmi
FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code != b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, a.n
HAVING count(*) >= 3
