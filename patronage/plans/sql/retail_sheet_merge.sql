SELECT invoice, line_no, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS total_price, min(sheet_name) AS first_sheet
FROM clean_lines
WHERE invoice NOT LIKE 'C%'
GROUP BY ALL
