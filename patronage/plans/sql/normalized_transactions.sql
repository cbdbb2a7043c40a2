SELECT 'retail' AS context, customer_id, invoice AS basket_id, invoice_date AS purchase_time, stock_code AS product_id,
       quantity::DOUBLE AS quantity, quantity * price AS revenue
FROM clean_lines
UNION ALL
SELECT 'grocery', household_key, basket_id::VARCHAR, (DATE '2000-01-01' + day_no)::TIMESTAMP, product_id::VARCHAR,
       quantity, sales_value
FROM grocery_lines
WHERE household_key IS NOT NULL AND day_no IS NOT NULL
