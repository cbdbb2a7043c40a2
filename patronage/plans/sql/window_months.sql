-- One row per window, customer and observed month, numbered from 0 among the window's m months.
WITH calendar AS (
    SELECT *, unnest(range(m)) AS month_no
    FROM (SELECT DISTINCT window_id, customer_id, date_diff('month', DATE '2009-12-01', cutoff) AS m
          FROM window_lines WHERE observed)
), sales AS (
    SELECT customer_id, date_diff('month', DATE '2009-12-01', year_month) AS month_no,
           round(sum(revenue), 2)::DOUBLE AS amount, count(DISTINCT invoice) AS invoices
    FROM clean_lines GROUP BY ALL
)
SELECT calendar.*, coalesce(amount, 0) AS amount, coalesce(invoices, 0) AS invoices
FROM calendar LEFT JOIN sales USING (customer_id, month_no)
