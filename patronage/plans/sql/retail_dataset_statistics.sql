WITH invoices AS (SELECT sum(revenue)::DOUBLE AS amount FROM clean_lines GROUP BY invoice),
customers AS (
    SELECT count(DISTINCT invoice) AS n_orders, sum(revenue)::DOUBLE AS spend FROM clean_lines GROUP BY customer_id
)
SELECT count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT stock_code) AS n_products, count(DISTINCT country) AS n_countries,
       min(sale_date) AS first_date, max(sale_date) AS last_date, sum(revenue)::DOUBLE AS total_revenue,
       avg(revenue) AS line_mean, median(revenue::DOUBLE) AS line_median, max(revenue)::DOUBLE AS line_max,
       avg(quantity) AS quantity_mean, max(quantity) AS quantity_max,
       (SELECT avg(amount) FROM invoices) AS invoice_mean, (SELECT median(amount) FROM invoices) AS invoice_median,
       (SELECT avg(n_orders) FROM customers) AS orders_mean, (SELECT median(n_orders) FROM customers) AS orders_median,
       (SELECT avg(spend) FROM customers) AS spend_mean, (SELECT median(spend) FROM customers) AS spend_median,
       count(*) - count(description) AS null_descriptions, count(*) - count(country) AS null_countries
FROM clean_lines
