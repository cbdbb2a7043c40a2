-- The order lines that count, with exact decimal revenue.
SELECT *, quantity * price::DECIMAL(20, 8) AS revenue, invoice_date::DATE AS sale_date,
       date_trunc('month', invoice_date)::DATE AS year_month
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
