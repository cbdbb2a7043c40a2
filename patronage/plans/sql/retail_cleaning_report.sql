WITH steps AS (
    SELECT 0 AS step_no, 'raw' AS step_name, count(*) AS n_remaining FROM invoice_lines
    UNION ALL SELECT 1, 'missing_customer', count(customer_id) FROM invoice_lines
    UNION ALL SELECT 2, 'invalid_quantity_or_price', count(*) FROM clean_lines
)
SELECT step_no, step_name, coalesce(lag(n_remaining) OVER (ORDER BY step_no) - n_remaining, 0) AS n_removed,
       n_remaining, coalesce(100 - 100 * n_remaining / nullif(max(n_remaining) OVER (), 0), 0) AS removed_pct
FROM steps
