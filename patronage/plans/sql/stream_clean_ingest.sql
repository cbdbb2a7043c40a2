SELECT invoice_date::DATE AS sale_date,
       CASE WHEN customer_id IS NULL THEN 'missing_customer' WHEN quantity > 0 AND price > 0 THEN 'kept'
            ELSE 'invalid_quantity_or_price' END AS outcome,
       count(*) AS n_lines,
       if(outcome = 'kept', round(sum(quantity * price::DECIMAL(20, 8)), 2)::DOUBLE, NULL) AS revenue
FROM invoice_lines
GROUP BY sale_date, outcome
